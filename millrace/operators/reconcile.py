"""Reconcile messages across the Kafka topic, the raw table and the refined table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from millrace.operators.changes import change_sign
from millrace.schemas import RAW_KEY, REFINED_KEY

ACCEPTED = "accepted"
REJECTED = "rejected"
ABSENT = "absent"
OK = "ok"
LOST = "lost"
DOUBLED = "doubled"
STRAY = "stray"


def reconcile(
    decoded_df: DataFrame,
    is_accepted: Column,
    raw_changes: DataFrame,
    refined_changes: DataFrame,
) -> DataFrame:
    """Return messages that are missing from a zone, duplicated in it, or present with no upstream record.

    A message's row count in a table is its added row images minus its removed ones, floored at zero.
    Messages deleted from the raw table are not reported as lost. All three inputs are combined in
    a single shuffle on partition and offset.
    """
    topic_status = col("in_topic")
    raw_count = col("raw_copies")
    refined_count = col("refined_copies")
    occurrences = (
        decoded_df.select(
            *RAW_KEY,
            when(is_accepted, ACCEPTED).otherwise(REJECTED),
            lit(None),
            lit(None),
        )
        .union(raw_changes.select(*RAW_KEY, lit(None), change_sign(), lit(None)))
        .union(
            refined_changes.select(*REFINED_KEY, lit(None), lit(None), change_sign())
        )
        .toDF(*RAW_KEY, "topic", "raw", "refined")
    )
    counts = occurrences.groupBy(*RAW_KEY).agg(
        coalesce(F.max("topic"), lit(ABSENT)).alias("in_topic"),
        *(
            greatest(F.sum(zone), lit(0)).alias(f"{zone}_copies")
            for zone in ("raw", "refined")
        ),
        (count("raw") == 0).alias("never_landed"),
    )
    findings = {
        "raw_finding": when(raw_count > 1, DOUBLED)
        .when((topic_status == ACCEPTED) & col("never_landed"), LOST)
        .when((topic_status == ABSENT) & (raw_count == 1), STRAY)
        .otherwise(OK),
        "refined_finding": when((refined_count > 0) & (raw_count == 0), STRAY)
        .when((raw_count > 0) & (refined_count == 0), LOST)
        .when(refined_count > 1, DOUBLED)
        .otherwise(OK),
    }
    has_discrepancy = (col("raw_finding") != OK) | (col("refined_finding") != OK)
    return counts.withColumns(findings).where(has_discrepancy).drop("never_landed")
