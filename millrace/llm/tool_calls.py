"""Format chat logs as canonical JSON, with tool calls linked to their results, ordered and validated.

A turn has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, a JSON array of
``{"id", "name", "arguments", "depends_on"}`` where the arguments are an object or a JSON string,
or a ``tool_call_id``, which marks its text as the result of that call. No UDFs are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    asc,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)

from millrace.functions.jsons import (
    as_string,
    as_text,
    elements,
    get_field,
    eval_once,
    parse_value,
)
from millrace.llm.columns import index_range
from millrace.llm.frames import with_rank
from millrace.llm.json_schema import find_violations
from millrace.operators.joins import salted_join
from millrace.session import materialize

ROLES = ("system", "user", "assistant", "tool")
MAX_MESSAGES_PER_PART = 1024
_CALL_KEY = ["conv_id", "call_id"]
_MESSAGE_KEY = ["conv_id", "message"]
_CALL, _NEED, _RESULT = range(3)


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` and ``message`` with its sort key ``place``, canonical ``json`` and ``problems``.

    The calls in a turn are sorted topologically, with ties broken by log order. Their results follow
    immediately in the same order, regardless of where they were logged. Arguments are validated
    against the JSON Schema in the tool's ``parameters``, looked up by ``name``. Canonical JSON has
    sorted keys, no extra whitespace and no null message fields.

    Only exact duplicate rows are dropped. The first call and first result for each id are linked;
    later ones, and any other invalid rows, are retained and flagged in ``problems``. Null text is
    treated as empty, null turns sort first, and rows within a turn are ordered by content hash.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns no rows. If a tool has several schemas, the lexicographically greatest is used.
    """
    messages = _normalise_messages(turns)
    return _serialise_messages(
        _build_fragments(messages, materialize(messages.drop("text")), tools)
    )


def format_conversations(
    turns: DataFrame, tools: DataFrame, part_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Combine the output of :func:`link_tool_calls` into one ``chat`` string, ``{"messages":[...]}``, per conversation.

    Conversations longer than ``part_messages`` are split into several rows, numbered by ``part``,
    to bound row and task size. A result is always in the same part as its call. The text of all
    other conversations is shuffled once and never materialized.

    Returns:
        ``conv_id``, ``part``, ``n_messages``, ``n_calls``, ``valid``, ``problems`` (sorted and
        comma-separated) and ``chat``.
    """
    messages = _normalise_messages(turns)
    metadata = materialize(messages.drop("text"))
    fragments = _build_fragments(messages, metadata, tools)
    long_conv_ids = materialize(
        metadata.groupBy("conv_id")
        .count()
        .where(col("count") > part_messages)
        .drop("count")
    )
    # Repartition once so that the aggregations by message and by part share a single shuffle.
    short_conv_messages = _serialise_messages(
        _among(fragments, long_conv_ids, "left_anti").repartition("conv_id")
    )
    chats = _aggregate_chats(
        short_conv_messages.withColumn("part", lit(0).cast("bigint"))
    )
    if long_conv_ids.isEmpty():
        return chats
    return chats.union(
        _aggregate_chats(
            _assign_parts(
                _serialise_messages(_among(fragments, long_conv_ids, "left_semi")),
                part_messages,
            )
        )
    )


def _build_fragments(
    messages: DataFrame, metadata: DataFrame, tools: DataFrame
) -> DataFrame:
    """Build partial rows for each message: its content (``logged``), tool calls (``made``) and sort key (``place``).

    All but the content rows are derived from ``metadata``, the materialized messages without their text.
    """
    calls = materialize(_validate_calls(metadata, tools))
    has_calls = isnotnull("tool_calls")
    message_problems = _flag_problems(
        unknown_role=isnull("role") | ~col("role").isin(*ROLES),
        missing_turn=isnull("message.turn"),
        malformed_calls=has_calls & elements(parse_value(col("tool_calls"))).isNull(),
        misplaced_calls=has_calls & (_is_result() | (col("role") != "assistant")),
    )
    message_fields = struct(
        col("text").alias("content"), "role", col("call_id").alias("tool_call_id")
    )
    content_rows = messages.select(
        *_MESSAGE_KEY,
        message_fields.alias("logged"),
        message_problems.alias("problems"),
    )
    call_rows = calls.select(
        *_MESSAGE_KEY, struct("rank", "json").alias("made"), "problems"
    )
    link_rows = materialize(_join_calls_to_results(calls, metadata.where(_is_result())))
    return content_rows.unionByName(call_rows, allowMissingColumns=True).unionByName(
        link_rows, allowMissingColumns=True
    )


def _join_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each call id reference to its first call and result, returning each linked result's ``place`` and any ``problems``."""
    is_call, is_dependency, is_result = (
        col("use") == ref_type for ref_type in (_CALL, _NEED, _RESULT)
    )
    references = (
        calls.select(*_MESSAGE_KEY, "call_id", "rank", lit(_CALL).alias("use"))
        .union(calls.select(*_MESSAGE_KEY, explode("depends_on"), "rank", lit(_NEED)))
        .union(results.select(*_MESSAGE_KEY, "call_id", lit(None), lit(_RESULT)))
    )
    position = struct("message", "rank")
    links = materialize(
        references.where(isnotnull("call_id") & ~is_dependency)
        .groupBy(*_CALL_KEY)
        .agg(
            F.min(when(is_call, position)).alias("call"),
            F.min(when(is_result, col("message"))).alias("result"),
        )
    )
    is_first_result = col("result") == col("message")
    problems = _flag_problems(
        duplicate_call=is_call & (col("call") != position),
        missing_result=is_call & isnull("result"),
        unknown_dependency=is_dependency & isnull("call"),
        later_dependency=is_dependency & (col("call.message") > col("message")),
        orphan_result=is_result & isnull("call"),
        duplicate_result=is_result & isnotnull("call") & ~is_first_result,
    )
    return (
        salted_join(
            references,
            links.hint("shuffle_hash"),
            _CALL_KEY,
            "left",
            spread_by=["message"],
            null_safe=True,
        )
        .select(
            *_MESSAGE_KEY,
            when(is_result & is_first_result, col("call")).alias("place"),
            problems.alias("problems"),
        )
        .where(isnotnull("place") | (size("problems") > 0))
    )


def _among(df: DataFrame, conversations: DataFrame, how: str) -> DataFrame:
    return salted_join(
        df, conversations, ["conv_id"], how, spread_by=["message"], null_safe=True
    )


def _assign_parts(messages: DataFrame, part_size: int) -> DataFrame:
    """Assign each message a ``part``, using a distributed ranking across all conversations."""
    ranked = with_rank(messages, asc("conv_id"), asc("place"))
    start_ranks = ranked.groupBy("conv_id").agg(F.min("rank").alias("start"))
    caller_rank = F.min("rank").over(Window.partitionBy("conv_id", "place.message"))
    return _among(ranked, start_ranks, "inner").withColumn(
        "part", floor((caller_rank - col("start")) / part_size)
    )


def _aggregate_chats(messages: DataFrame) -> DataFrame:
    ordered_json = array_join(
        sort_array(collect_list(struct("place", "json")))["json"], ","
    )
    return messages.groupBy("conv_id", "part").agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        (size(_collect_problems()) == 0).alias("valid"),
        array_join(_collect_problems(), ",").alias("problems"),
        concat(lit('{"messages":['), ordered_json, lit("]}")).alias("chat"),
    )


def _collect_problems() -> Column:
    return sort_array(array_distinct(flatten(collect_set("problems"))))


def _is_result() -> Column:
    return col("role").eqNullSafe("tool") | isnotnull("call_id")


def _flag_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _normalise_messages(turns: DataFrame) -> DataFrame:
    def get_optional_column(name: str) -> Column:
        return (col(name) if name in turns.columns else lit(None)).cast("string")

    content = {
        "role": lower(trim("role")),
        "text": coalesce("text", lit("")),
        "tool_calls": get_optional_column("tool_calls"),
        "call_id": get_optional_column("tool_call_id"),
    }
    content_columns = [value.alias(name) for name, value in content.items()]
    content_hash = xxhash64(to_json(array(*content)))
    message_id = struct(
        col("turn").cast("bigint").alias("turn"), content_hash.alias("hash")
    )
    return turns.select("conv_id", "turn", *content_columns).select(
        "conv_id", message_id.alias("message"), *content
    )


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its ``rank`` in the message, its ``json`` and the ``problems`` found before linking."""

    def parse_call(call: Column) -> Column:
        raw_arguments = get_field(call, "arguments")
        arguments = coalesce(
            parse_value(as_string(raw_arguments)), raw_arguments, parse_json(lit("{}"))
        )
        dependencies = coalesce(
            transform(elements(get_field(call, "depends_on")), as_text), array()
        )
        return struct(
            as_text(get_field(call, "id")).alias("call_id"),
            as_string(get_field(call, "name")).alias("name"),
            arguments.alias("arguments"),
            sort_array(array_distinct(array_compact(dependencies))).alias("depends_on"),
        )

    sorted_calls = eval_once(
        transform(elements(parse_value(col("tool_calls"))), parse_call),
        _topological_sort,
    )
    calls = (
        messages.where(isnotnull("tool_calls") & ~_is_result())
        .select(*_MESSAGE_KEY, posexplode(sorted_calls).alias("rank", "call"))
        .select(*_MESSAGE_KEY, "rank", "call.*")
    )
    schemas = tools.groupBy("name").agg(
        coalesce(F.max("parameters"), lit("{}")).alias("parameters")
    )
    schemas = materialize(schemas).withColumn("schema", parse_value(col("parameters")))
    is_json_object = to_json("arguments").startswith("{")
    violations = when(
        is_json_object, find_violations(col("arguments"), col("schema"))
    ).otherwise(array())
    problems = _flag_problems(
        missing_call_id=isnull("call_id"),
        unknown_tool=isnull("parameters"),
        malformed_schema=isnotnull("parameters") & isnull("schema"),
        malformed_arguments=~is_json_object,
        dependency_cycle=col("cyclic"),
    )
    depends_on = when(size("depends_on") > 0, col("depends_on")).alias("depends_on")
    return salted_join(calls, schemas, ["name"], "left", spread_by=_MESSAGE_KEY).select(
        *_CALL_KEY,
        "message",
        "rank",
        "depends_on",
        to_json(
            struct("arguments", depends_on, col("call_id").alias("id"), "name")
        ).alias("json"),
        concat(problems, violations).alias("problems"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls level by level with Kahn's algorithm. Calls blocked by a cycle come last, flagged ``cyclic``.

    Calls from earlier turns already sort first, so only dependencies within this turn can block a call.
    """

    def process_level(state: Column, _: Column) -> Column:
        def split_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return arrays_overlap(call["depends_on"], pending_ids)

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            blocked = F.filter(state["waiting"], is_blocked)
            return struct(
                concat(state["done"], ready).alias("done"), blocked.alias("waiting")
            )

        return eval_once(array_compact(state["waiting"]["call_id"]), split_ready_calls)

    def with_cyclic_flag(call_array: Column, cyclic: bool) -> Column:
        return transform(call_array, lambda call: call.withField("cyclic", lit(cyclic)))

    return aggregate(
        index_range(size(calls)),
        struct(F.slice(calls, 1, 0).alias("done"), calls.alias("waiting")),
        process_level,
        lambda state: concat(
            with_cyclic_flag(state["done"], False),
            with_cyclic_flag(state["waiting"], True),
        ),
    )


def _serialise_messages(fragments: DataFrame) -> DataFrame:
    """Merge fragments into one JSON row per message. Duplicate rows have identical fragments, which are deduplicated."""
    merged = fragments.groupBy(*_MESSAGE_KEY).agg(
        any_value("logged", True).alias("logged"),
        any_value("place", True).alias("place"),
        sort_array(collect_set("made"))["json"].alias("made"),
        _collect_problems().alias("problems"),
    )
    calls = when(size("made") > 0, transform("made", lambda call: parse_json(call)))
    return merged.select(
        *_MESSAGE_KEY,
        coalesce("place", struct("message", lit(-1).alias("rank"))).alias("place"),
        to_json(
            col("logged").withField("tool_calls", calls), {"ignoreNullFields": "true"}
        ).alias("json"),
        size("made").alias("n_calls"),
        "problems",
    )
