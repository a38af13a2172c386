"""Audits of a document collection's CDC events; see ``documents`` for how the events are applied."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_keys,
    size,
    split,
    struct,
    transform,
    try_subtract,
    when,
)

from millrace.functions.jsons import as_integer, as_string, get_field, parse_document
from millrace.functions.leaves import json_leaves
from millrace.functions.times import utc_date
from millrace.operators.documents import (
    CREATE,
    DELETE,
    ID,
    READ,
    SET,
    UNSET,
    UPDATE,
    document_id,
    existence_write,
    has_op,
    document_sequencing,
    parse_patch,
    patch_keys,
    filter_readable_events,
    replacement_document,
)
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    number_block,
    with_running_aggregates,
)
from millrace.schemas import RAW_KEY
from millrace.session import materialize

# Within an event, the n-th assignment clears its path in step 2n and writes in step 2n + 1. A
# full document replacement is assignment 0, and $unset is applied after all assignments.
_UNSET_STEP = 2**31 - 1


def _with_existed_flag(events: DataFrame) -> DataFrame:
    """Add an ``existed`` flag indicating whether the document existed immediately before each event."""
    previous_existence = RunningAggregate(F.max, existence_write(), with_this_row=False)
    annotated = with_running_aggregates(
        events, document_sequencing(), existed=previous_existence
    )
    return annotated.withColumn("existed", coalesce("existed.value", lit(False)))


def find_sequence_anomalies(events: DataFrame) -> DataFrame:
    """Return the distinct events that can't be applied or that indicate lost or redelivered events.

    ``problem`` is bad_op, no_id, create_existing, update_missing, delete_missing or bad_patch.
    """
    is_tombstone = col("value").isNull() & col("op").isNull()
    distinct_events = materialize(
        events.where(~is_tombstone)
        .select(
            *RAW_KEY,
            "op",
            document_id().alias(ID),
            patch_keys().isNull().alias("no_patch"),
        )
        .distinct()
    )
    is_known_op = has_op(CREATE, READ, UPDATE, DELETE)
    existed = col("existed")
    malformed = distinct_events.where(col(ID).isNull()).select(
        *RAW_KEY, ID, when(is_known_op, "no_id").otherwise("bad_op").alias("problem")
    )
    out_of_sequence = _with_existed_flag(
        distinct_events.where(col(ID).isNotNull())
    ).select(
        *RAW_KEY,
        ID,
        when(has_op(CREATE) & existed, "create_existing")
        .when(has_op(UPDATE) & ~existed, "update_missing")
        .when(has_op(DELETE) & ~existed, "delete_missing")
        .when(has_op(UPDATE) & col("no_patch"), "bad_patch")
        .alias("problem"),
    )
    return malformed.unionByName(out_of_sequence.where(col("problem").isNotNull()))


def _subtree_scope(path: Column) -> Column:
    """Return a scope covering the path and all its descendants."""
    return struct(path.alias("path"), lit(True).alias("with_children"))


def _leaf_scope(path: Column) -> Column:
    """Return a scope covering only the leaf at this exact path."""
    return struct(path.alias("path"), lit(False).alias("with_children"))


def _ancestor_paths(path: Column) -> Column:
    """Return all proper prefixes of the path, including the empty root path."""
    return transform(path, lambda _, depth: F.slice(path, 1, depth))


def _build_clear_operations(scopes: Column, step: Column) -> Column:
    return transform(
        scopes, lambda scope: struct(scope.alias("scope"), step.alias("step"))
    )


def _compute_event_effects(events: DataFrame) -> DataFrame:
    """Return the ``leaves`` that each applicable event writes and the scopes that it ``clears``."""
    replacement = col("whole")
    patch = col("patch")
    set_keys = map_keys(patch[SET])
    unset_keys = map_keys(patch[UNSET])

    def split_path(name: Column) -> Column:
        return split(name, r"\.")

    def build_leaf_write(leaf: Column) -> Column:
        path, name = leaf["path"], get(leaf["path"], 1)
        target_path = concat(split_path(name), F.slice(path, 3, size(path)))
        assignment_index = when(replacement.isNotNull(), 0).otherwise(
            array_position(set_keys, name) - 1
        )
        return struct(
            when(replacement.isNotNull(), path)
            .when(patch.isNotNull() & (path[0] == SET), target_path)
            .alias("path"),
            leaf["text"].alias("text"),
            (2 * assignment_index + 1).cast("int").alias("step"),
        )

    def build_assignment_clears(name: Column, assignment_index: Column) -> Column:
        # Assigning a.b clears the subtree at a.b and replaces a scalar at a with an object.
        scopes = array_append(
            transform(_ancestor_paths(split_path(name)), _leaf_scope),
            _subtree_scope(split_path(name)),
        )
        return _build_clear_operations(scopes, 2 * assignment_index)

    clear_all = _build_clear_operations(
        array(_subtree_scope(array().cast("array<string>"))), lit(0)
    )
    clear_operations = array(
        when(replacement.isNotNull() | has_op(DELETE), clear_all),
        flatten(transform(set_keys, build_assignment_clears)),
        _build_clear_operations(
            transform(unset_keys, lambda name: _subtree_scope(split_path(name))),
            lit(_UNSET_STEP),
        ),
    )
    effects = (
        filter_readable_events(events)
        .select(ID, *RAW_KEY, "op", patch, replacement_document().alias("whole"))
        .distinct()
        .withColumns(
            {
                "leaves": json_leaves(
                    coalesce(replacement, when(has_op(UPDATE), patch))
                ),
                "patch": parse_patch(),
            }
        )
        .select(
            ID,
            *RAW_KEY,
            "op",
            F.filter(
                transform("leaves", build_leaf_write),
                lambda leaf: leaf["text"].isNotNull() & (leaf["path"] != lit([ID])),
            ).alias("leaves"),
            flatten(array_compact(clear_operations)).alias("clears"),
        )
    )
    return _with_existed_flag(materialize(effects)).where(
        col("existed") | ~has_op(UPDATE)
    )


def compute_field_changes(events: DataFrame) -> DataFrame:
    """Return the old and new value of each leaf field that an event adds, updates or removes, at any depth.

    A written value is valid until the next event that clears its path or an ancestor. Each write is
    exploded to its few enclosing scopes, and a reverse scan per scope finds the next clear. The starts
    and ends of these validity intervals are then pivoted into new and old values per event and field.
    """
    effects = materialize(_compute_event_effects(events))

    def explode_steps(array_column: str, *columns: Column | str) -> DataFrame:
        position = struct("offset", "partition", "step", "op").alias("at")
        return effects.select(ID, *RAW_KEY, "op", inline(array_column)).select(
            ID, position, *columns
        )

    path = col("leaf.path")
    scopes = concat(
        transform(_ancestor_paths(path), _subtree_scope),
        array(_subtree_scope(path), _leaf_scope(path)),
    )
    writes = explode_steps("leaves", struct("path", "text").alias("leaf")).withColumn(
        "scope", explode(scopes)
    )
    clears = explode_steps("clears", "scope")
    validity_intervals = (
        with_running_aggregates(
            writes.unionByName(clears, allowMissingColumns=True),
            Sequencing([ID, "scope"], [desc("at")], -number_block("at.offset")),
            ended=RunningAggregate(F.min, when(col("leaf").isNull(), col("at"))),
        )
        .where(col("leaf").isNotNull())
        .groupBy(ID, "leaf", col("at").alias("began"))
        .agg(F.min("ended").alias("ended"))
        .withColumns(
            {bound: col(bound).dropFields("step") for bound in ("began", "ended")}
        )
        .where(~col("began").eqNullSafe(col("ended")))
    )
    interval_bounds = create_map(lit("new_value"), "began", lit("old_value"), "ended")
    value_columns = [
        F.max(when(col("side") == side, col("leaf.text"))).alias(side)
        for side in ("old_value", "new_value")
    ]
    return (
        validity_intervals.select(
            ID, "leaf", explode(interval_bounds).alias("side", "event")
        )
        .where(col("event").isNotNull())
        .groupBy(
            "event.partition",
            "event.offset",
            array_join(path, ".").alias("field"),
            ID,
            "event.op",
        )
        .agg(*value_columns)
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def summarize_source_transactions(events: DataFrame) -> DataFrame:
    """Summarize source database transactions by grouping distinct events on their transaction ID.

    ``gapless`` indicates whether the events' ``total_order`` values are exactly 1 to ``changes``.
    """
    transaction = col("transaction")
    total_order = col("total_order")
    transaction_events = (
        events.where(transaction.isNotNull())
        .withColumn("transaction", parse_document(transaction))
        .select(
            *RAW_KEY,
            "key",
            "ts_ms",
            as_string(get_field(transaction, "id")).alias("source_transaction_id"),
            as_integer(get_field(transaction, "total_order")).alias("total_order"),
        )
        .where(col("source_transaction_id").isNotNull())
    )
    change_count = count_distinct(total_order)
    return transaction_events.groupBy("source_transaction_id").agg(
        count_distinct(*RAW_KEY).alias("messages"),
        change_count.alias("changes"),
        count_distinct("key").alias("documents"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
        (F.min(total_order).eqNullSafe(1) & (F.max(total_order) == change_count)).alias(
            "gapless"
        ),
    )


def compute_replication_lag(events: DataFrame) -> DataFrame:
    """Compute distinct change counts and CDC lag per replica set and day."""
    source = col("source")
    changes = (
        events.where(has_op(CREATE, UPDATE, DELETE))
        .withColumn("source", parse_document(source))
        .select(
            *RAW_KEY,
            "op",
            as_string(get_field(source, "rs")).alias("replica_set"),
            utc_date("timestamp").alias("change_date"),
            try_subtract("ts_ms", as_integer(get_field(source, "ts_ms"))).alias("lag"),
        )
        .distinct()
    )
    return changes.groupBy("replica_set", "change_date").agg(
        count_if(has_op(CREATE)).alias("creates"),
        count_if(has_op(UPDATE)).alias("updates"),
        count_if(has_op(DELETE)).alias("deletes"),
        count_if(col("lag").isNull()).alias("unknown_lag"),
        avg("lag").alias("mean_lag_ms"),
        F.max("lag").alias("max_lag_ms"),
    )
