"""Incident recovery: repair a raw table from its topic, and the refined table from the raw table.

Stop both tables' streams first. Each table is repaired in a single write, which publishes the
repairs to its change feed; a run that finds no discrepancies writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sha2,
    when,
)

from millrace.functions.conversions import is_non_empty
from millrace.functions.jsons import to_lossless_json
from millrace.functions.quoting import quote_identifier
from millrace.jobs.ingest import EventIngestor, is_accepted
from millrace.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_TYPE,
    DELETE,
    INSERT,
    POSTIMAGE,
    PREIMAGE,
    change_order,
    change_sign,
    is_upsert,
)
from millrace.operators.decode import select_record_columns
from millrace.operators.flatten import conform_to_schema
from millrace.operators.joins import semi_join, anti_join, salted_join
from millrace.operators.ranking import get_max_wide_rows, get_min_rows
from millrace.operators.refine import refine_rows
from millrace.schemas import RAW_KEY, TENANT_COLUMN
from millrace.session import materialize
from millrace.tables.table import Table

UPDATE, DEDUPE = "update", "dedupe"


def restore_table(table: Table, changes: DataFrame) -> None:
    """Populate a new table and its change feed from a change history, preserving duplicate row counts."""
    key = list(table.spec.key)
    copy_counts = changes.groupBy(*key).agg(
        F.sum(change_sign()).cast("int").alias("_copies")
    )
    latest = get_max_wide_rows(changes.where(is_upsert()), key, change_order())
    latest_with_counts = latest.join(
        materialize(copy_counts.where("_copies != 1")), key, "left"
    )
    exploded_copies = explode(array_repeat(lit(0), coalesce("_copies", lit(1))))
    table.restate(
        conform_to_schema(
            latest_with_counts.withColumn("_copies", exploded_copies), table.spec.schema
        )
    )
    table.feed.publish(changes)


def repair_raw(ingestor: EventIngestor, messages: DataFrame) -> DataFrame:
    """Insert accepted messages that never reached the raw table, and deduplicate its rows.

    Rows no longer in the topic are retained. Deleted messages stay deleted only while the change feed
    still records them, so repair before they are vacuumed. Returns the result of :func:`mend`.
    """
    table = ingestor.table
    stored = table.read()
    seen_keys = stored.select(*RAW_KEY).union(table.feed.read().select(*RAW_KEY))
    missing_keys = materialize(anti_join(messages.select(*RAW_KEY), seen_keys, RAW_KEY))
    missing_rows = select_record_columns(
        ingestor.decode(semi_join(messages, missing_keys, RAW_KEY)).where(is_accepted())
    )
    duplicates = semi_join(
        stored,
        materialize(stored.groupBy(*RAW_KEY).count().where("count > 1")),
        RAW_KEY,
    )
    wanted = duplicates.dropDuplicates(list(RAW_KEY)).unionByName(
        missing_rows, allowMissingColumns=True
    )
    return mend(table, duplicates, materialize(wanted))


def repair_refined(raw: Table, refined: Table) -> DataFrame:
    """Reconcile a refined table with the raw rows that have a client id. Returns the result of :func:`mend`.

    A rewritten row takes its lineage from the first insert of its message.
    """
    upserts = raw.feed.read().where(is_upsert()).select(*RAW_KEY, *CHANGE_COLUMNS)
    lineage = get_min_rows(upserts, RAW_KEY, change_order())
    # Avoid skew: a large client's few files hold much of the table, and parsing a row costs far more than shuffling it.
    raw_rows = (
        raw.read_evenly().where(is_non_empty(col(TENANT_COLUMN))).repartition(*RAW_KEY)
    )
    return mend(
        refined,
        refined.read_evenly(),
        refine_rows(raw_rows.join(lineage, list(RAW_KEY), "left")),
    )


def mend(table: Table, actual: DataFrame, wanted: DataFrame) -> DataFrame:
    """Reconcile the table rows in ``actual`` with ``wanted``, leaving one per key and changing only mismatches.

    Rows are compared by a hash of their columns excluding the ``_raw`` lineage, so only mismatched rows
    are shuffled in full. Returns their keys with the ``action`` taken and the ``copies_before``.
    """
    key = table.spec.key
    schema = table.spec.accepting(wanted.schema).schema
    actual = conform_to_schema(actual, schema)
    wanted = conform_to_schema(wanted, schema)
    repairs = materialize(_plan_repairs(actual, wanted, key))
    if repairs.isEmpty():
        return repairs

    def with_action(df: DataFrame) -> DataFrame:
        return materialize(
            salted_join(
                df, repairs.select(*key, "action"), key, "inner", key, null_safe=True
            )
        )

    def as_change(df: DataFrame, change_type: Column) -> DataFrame:
        return df.withColumn(CHANGE_TYPE, change_type).drop("action", "_copy")

    action = col("action")
    to_delete = with_action(actual.withColumn("_copy", monotonically_increasing_id()))
    first_copies = get_min_rows(to_delete, key, ["_copy"])
    upserts = with_action(
        semi_join(wanted, repairs.where(action.isin(INSERT, UPDATE)), key)
    )
    to_insert = upserts.unionByName(first_copies.where(action == DEDUPE).drop("_copy"))
    # Delete all copies of a duplicated row and reinsert one. Deleting only the extra copies
    # would make a consumer that applies changes by key treat the row as deleted.
    changes = (
        as_change(first_copies, when(action == UPDATE, PREIMAGE).otherwise(DELETE))
        .unionByName(
            as_change(anti_join(to_delete, first_copies, ["_copy"]), lit(DELETE))
        )
        .unionByName(
            as_change(to_insert, when(action == UPDATE, POSTIMAGE).otherwise(INSERT))
        )
    )
    partitions = table.partitions_of(to_delete)
    unchanged = anti_join(
        conform_to_schema(table.read_evenly(partitions), schema), repairs, key
    )
    table.restate(unchanged.unionByName(to_insert.drop("action")), partitions, changes)
    return repairs


def _plan_repairs(
    actual: DataFrame, wanted: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    compared_columns = ", ".join(
        quote_identifier(name) for name in wanted.columns if not name.startswith("_raw")
    )
    row_hash = sha2(to_lossless_json(expr(f"struct({compared_columns})")), 256)
    copy_count = count("stored")
    wanted_hash = F.max("wanted")
    action = (
        when(copy_count == 0, INSERT)
        .when(wanted_hash.isNull(), DELETE)
        .when(
            (F.min("stored") != wanted_hash) | (F.max("stored") != wanted_hash), UPDATE
        )
        .when(copy_count > 1, DEDUPE)
    )
    return (
        actual.select(*key, row_hash.alias("stored"))
        .unionByName(
            wanted.select(*key, row_hash.alias("wanted")), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(action.alias("action"), copy_count.alias("copies_before"))
        .where(isnotnull("action"))
    )
