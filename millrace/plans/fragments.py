"""DuckDB SQL fragments shared by the plans' cross-check queries."""

from __future__ import annotations

from collections.abc import Mapping

# Payment events deduplicated by event ID, keeping the first occurrence.
DEDUPLICATED_EVENTS = """(
    SELECT * FROM (SELECT DISTINCT * FROM refined_transaction)
    QUALIFY transaction_eventId IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_eventId ORDER BY _kafka_partition, _kafka_offset)
)"""

CENTS = """(CASE WHEN abs(transaction_homeAmount) < 1e15 THEN transaction_homeAmount ELSE 0 END
    )::VARCHAR::DECIMAL(38, 2)"""


def day_of(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def as_json(expr: str) -> str:
    """Build SQL that casts a string to JSON, yielding null if it is malformed."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def extract_typed(document: str, path: str, json_types: str, target_type: str) -> str:
    """Build SQL that extracts and casts the value at a path if it has one of the space-separated JSON types."""
    quoted_types = ", ".join(f"'{name}'" for name in json_types.split())
    return f"""(CASE WHEN json_type({document}, '{path}') IN ({quoted_types})
        THEN try_cast(json_extract_string({document}, '{path}') AS {target_type}) END)"""


def extract_integer(document: str, path: str, target_type: str = "BIGINT") -> str:
    return extract_typed(document, path, "BIGINT UBIGINT", target_type)


def extract_number(document: str, path: str, target_type: str = "DOUBLE") -> str:
    return extract_typed(document, path, "BIGINT UBIGINT DOUBLE", target_type)


def extract_string(document: str, path: str) -> str:
    return extract_typed(document, path, "VARCHAR", "VARCHAR")


def parse_iso_timestamp(expr: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""try_cast(CASE WHEN regexp_full_match({expr}, '{iso_pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{iso_pattern}(Z|[+-]\d\d:\d\d)') THEN {expr} END AS TIMESTAMPTZ)"""


def live_rows_sql(feed: str, key: str, condition: str = "true") -> str:
    """Build SQL for a table's live rows after applying the feed's changes that match the condition."""
    return f"""(
    SELECT * FROM {feed} WHERE {condition}
    QUALIFY _change_type IN ('insert', 'update_postimage') AND 1 = row_number() OVER (
        PARTITION BY {key} ORDER BY _commit_version DESC,
            _change_type = 'update_postimage' DESC, _change_type = 'insert' DESC)
)"""


def live_refined_sql(condition: str = "true") -> str:
    return live_rows_sql(
        "refined_transaction_feed", "_kafka_partition, _kafka_offset", condition
    )


def live_raw_sql(condition: str = "true") -> str:
    return live_rows_sql("raw_transaction_feed", 'partition, "offset"', condition)


def cdc_envelopes_sql(condition: str) -> str:
    """Build SQL that parses the topic log's CDC messages matching the condition into raw CDC rows."""
    payload_columns = ", ".join(
        f"json_extract_string(j, '$.payload.{name}') AS \"{name}\""
        for name in ("after", "patch", "filter", "source", "op")
    )
    return f"""(
    SELECT decode(key) AS key, decode(value) AS value, topic, partition, "offset", timestamp,
        timestampType, json_extract_string(j, '$.schema') AS schema, {payload_columns},
        {extract_integer("j", "$.payload.ts_ms")} AS ts_ms,
        json_extract_string(j, '$.payload.transaction') AS "transaction"
    FROM (SELECT *, {as_json("decode(value)")} AS j FROM topic_log WHERE {condition})
)"""


DOCUMENT_ID = extract_string(
    as_json(
        """CASE WHEN op IN ('c', 'r') THEN after WHEN op IN ('u', 'd') THEN "filter" END"""
    ),
    "$._id",
)


def _field_after_sql(name: str, path: str) -> str:
    parent, _, child = path.rpartition(".")
    patch_paths = [(path, ""), (parent, f".{child}")] if parent else [(path, "")]
    unset_condition = " OR ".join(
        f"""json_exists(p, '$."$unset"."{patch_key}"')"""
        for patch_key, _ in patch_paths
    )
    set_clauses = " ".join(
        f"""WHEN json_exists(p, '$."$set"."{patch_key}"')
        THEN [json_extract_string(p, '$."$set"."{patch_key}"{subpath}')]"""
        for patch_key, subpath in patch_paths
    )
    return f"""(last_value(CASE WHEN whole IS NOT NULL THEN [json_extract_string(whole, '$.{path}')]
        WHEN {unset_condition} THEN [NULL] {set_clauses} END IGNORE NULLS) OVER applied)[1] AS {name}"""


def document_states_sql(events: str, fields: Mapping[str, str]) -> str:
    """Build SQL for the document's ``id``, existence flag and field values after each parseable CDC event."""
    patch = as_json("CASE WHEN op = 'u' THEN patch END")
    return f"""(
    SELECT id, partition, "offset", timestamp,
        coalesce(last_value(CASE WHEN op <> 'u' THEN op <> 'd' END IGNORE NULLS) OVER applied, false)
            AS present,
        {", ".join(_field_after_sql(name, path) for name, path in fields.items())}
    FROM (
        SELECT DISTINCT partition, "offset", timestamp, op, {DOCUMENT_ID} AS id, {patch} AS p,
            CASE WHEN op IN ('c', 'r') THEN {as_json("after")}
                WHEN json_type(p) = 'OBJECT'
                    AND len([k FOR k IN json_keys(p) IF starts_with(k, '$')]) = 0 THEN p END AS whole
        FROM {events})
    WHERE id IS NOT NULL
    WINDOW applied AS (PARTITION BY id ORDER BY "offset", partition)
)"""


def current_documents_sql(events: str, fields: Mapping[str, str]) -> str:
    """Build SQL for the documents that exist after applying all CDC events."""
    return f"""(
    SELECT * FROM {document_states_sql(events, fields)}
    QUALIFY present AND 1 = row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC)
)"""


CLIENT_FIELDS = {
    "name": "name",
    "tier": "tier",
    "status": "status",
    "parent_id": "parentId",
    "city": "address.city",
}
CLIENT_STATES = document_states_sql("raw_cdc_client", CLIENT_FIELDS)
CURRENT_CLIENTS = current_documents_sql("raw_cdc_client", CLIENT_FIELDS)
