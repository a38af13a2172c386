"""Streaming monitors over refined payment rows: volumes, alerts, sessions and late arrivals.

Each takes a stream of the refined table's changes, or of plain rows. None uses a watermark. Payment
events arrive days late and producer clocks can be a year ahead, so a watermark would either drop
late rows or advance past all rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode_outer,
    floor,
    isnull,
    lit,
    rank,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import HOUR, time_bucket_index, utc_date
from millrace.marts import cards, customers, payments, sketches, spending
from millrace.operators import lateness
from millrace.operators.changes import as_changes, change_sign
from millrace.operators.events import in_state
from millrace.operators.joins import semi_join, anti_join
from millrace.schemas import (
    AUTHORIZED,
    CARD_ID_COLUMN,
    CUSTOMER_KEY,
    REFINED_KEY,
    REFINED_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.session import materialize
from millrace.sources.literals import create_empty_df
from millrace.streaming.incremental import (
    FactSpec,
    FactStream,
    BatchUpdate,
    adjust_totals,
    maintain_materialized_view,
    recompute_groups,
)
from millrace.streaming.ledgers import event_facts, live_row_facts
from millrace.streaming.sinks import (
    COMPLETE,
    DEFAULT_TRIGGER,
    UPDATE,
    start_foreach_batch,
    write_stream,
)
from millrace.streaming.state import batch_cache_scope, maintain_aggregate, replacing
from millrace.tables.keyed import DELETED
from millrace.tables.lake import Lake
from millrace.tables.spec import TableSpec

_TIME_BUCKET = customers.TIME_BUCKET
# If a batch has more time ranges than this, its scan is filtered by a single range spanning them all.
_MAX_FILTER_RANGES = 100
_BUCKETS_PER_RANGE = 4


def maintain_card_totals(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.card_total",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain running totals per card; each batch writes only the cards that it changed."""
    return maintain_aggregate(
        lake,
        name,
        [CARD_ID_COLUMN],
        refined,
        cards.card_totals,
        REFINED_TRANSACTION.name,
        trigger,
    )


def maintain_scoreboard(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.scoreboard",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain ranked live row counts by card network, funding source and state, overwritten each batch.

    ``last_seen`` is the group's latest Kafka timestamp, even if that row has since been deleted.
    """
    counts = (
        as_changes(refined)
        .groupBy(
            "paymentSource_paymentSourceNetwork",
            "paymentSource_paymentFundingSource",
            "transaction_state",
        )
        .agg(
            F.sum(change_sign()).alias("messages"),
            F.max("_kafka_timestamp").alias("last_seen"),
        )
        .where(col("messages") > 0)
    )

    def with_rank(df: DataFrame) -> DataFrame:
        # An unpartitioned window is safe: there is one row per combination of three low-cardinality columns.
        return df.withColumn("place", rank().over(Window.orderBy(desc("messages"))))

    table = lake.table(
        TableSpec(name, with_rank(create_empty_df(lake.spark, counts.schema)).schema)
    )
    return start_foreach_batch(
        counts,
        lambda batch, _: table.restate(with_rank(batch)),
        lake.checkpoint(name),
        trigger,
        COMPLETE,
    )


def maintain_hourly_volume(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.hourly_volume",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain authorizations and declines per client and hour; a late event updates its event-time window."""
    fact_spec = event_facts(TENANT_COLUMN, "transaction_time", "transaction_homeAmount")
    hour_column = "window_start"
    key = [TENANT_COLUMN, hour_column]
    return maintain_materialized_view(
        lake,
        name,
        key,
        refined,
        fact_spec,
        spending.hourly_volume,
        adjust_totals,
        hour_column,
        trigger,
    )


def maintain_velocity_alerts(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.velocity_alert",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain alerts for cards with many payment attempts in a window of a few minutes."""
    window_key = card_column, start_column = CARD_ID_COLUMN, "window_start"
    attempt_key = [card_column, start_column, "transaction_id"]
    fact_spec = FactSpec(
        cards.windowed_attempts,
        attempt_key,
        [col("declined")],
        start_column,
        REFINED_TRANSACTION.name,
    )
    update_view = recompute_groups(*window_key)
    return maintain_materialized_view(
        lake,
        name,
        window_key,
        refined,
        fact_spec,
        cards.high_velocity_windows,
        update_view,
        start_column,
        trigger,
    )


def maintain_limit_alerts(
    lake: Lake,
    refined: DataFrame,
    card_exports: Callable[[], DataFrame],
    name: str = "curated.limit_alert",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain, per card and day, the event at which spending first exceeded the daily limit.

    ``card_exports`` is called for every batch. The limits are recomputed when its input files
    change, and a new export applies only to days updated after that.
    """
    date_column = "alert_date"
    alert_date = utc_date("transaction_time").alias(date_column)
    fact_spec = event_facts(
        CARD_ID_COLUMN,
        alert_date,
        "transaction_time",
        "transaction_homeAmount",
        sorted_by=date_column,
    )
    known_files, limits = None, None

    def compute_alerts(events: DataFrame) -> DataFrame:
        nonlocal known_files, limits
        exports = card_exports()
        if (files := set(exports.inputFiles())) != known_files:
            known_files, limits = files, materialize(cards.daily_limits(exports))
        return cards.limit_crossings(events, limits)

    return maintain_materialized_view(
        lake,
        name,
        [CARD_ID_COLUMN, date_column],
        refined,
        fact_spec,
        compute_alerts,
        recompute_groups(CARD_ID_COLUMN, date_column),
        date_column,
        trigger,
    )


def _explode_time_buckets(
    df: DataFrame, first_bucket: Column, last_bucket: Column
) -> DataFrame:
    return df.withColumn(
        _TIME_BUCKET, explode_outer(sequence(first_bucket, last_bucket))
    )


def _overlaps_time_buckets(
    buckets: DataFrame, bucket_seconds: int, start_column: str, end_column: str
) -> Column:
    """Build a pushdown predicate matching at least the rows that overlap a bucket or have a null start time."""
    range_index = floor(col(_TIME_BUCKET) / _BUCKETS_PER_RANGE)
    ranges = (
        buckets.select(range_index.alias("first"), range_index.alias("last"))
        .dropna()
        .distinct()
        .take(_MAX_FILTER_RANGES + 1)
    )
    if len(ranges) > _MAX_FILTER_RANGES:
        ranges = buckets.agg(F.min(range_index), F.max(range_index)).collect()

    def get_range_start(index: int) -> Column:
        return timestamp_seconds(lit(index * _BUCKETS_PER_RANGE * bucket_seconds))

    overlap_conditions = (
        (col(end_column) >= get_range_start(first))
        & (col(start_column) < get_range_start(last + 1))
        for first, last in ranges
    )
    return reduce(or_, overlap_conditions, isnull(start_column))


def _update_clearings(revision: BatchUpdate) -> DataFrame:
    """Rejoin authorizations in a changed event's time bucket and the previous one to clearings up to one bucket later."""
    bucket_key = [*payments.PAYMENT_KEY, _TIME_BUCKET]
    bucket = col(_TIME_BUCKET)
    bucket_seconds = payments.CLEARING_WINDOW_SECONDS
    affected_buckets = revision.hold(
        _explode_time_buckets(revision.touched, bucket - 1, bucket)
        .select(*bucket_key)
        .distinct()
    )

    def filter_affected(pairs: DataFrame) -> DataFrame:
        return semi_join(
            pairs.withColumn(
                _TIME_BUCKET, time_bucket_index("auth_time", bucket_seconds)
            ),
            affected_buckets,
            bucket_key,
        ).drop(_TIME_BUCKET)

    stored = revision.stored(
        affected_buckets,
        payments.PAYMENT_KEY,
        _overlaps_time_buckets(
            affected_buckets, bucket_seconds, "auth_time", "auth_time"
        ),
    )
    recomputed = revision.compute(
        revision.facts(
            _explode_time_buckets(affected_buckets, bucket, bucket + 1), bucket_key
        )
    )
    return revision.replacing(filter_affected(stored), filter_affected(recomputed))


def maintain_clearings(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.clearing",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a join of authorizations to their clearings, regardless of arrival order."""
    bucket = time_bucket_index(
        "transaction_time", payments.CLEARING_WINDOW_SECONDS
    ).alias(_TIME_BUCKET)
    fact_spec = event_facts(
        *payments.PAYMENT_KEY,
        bucket,
        "transaction_time",
        "transaction_homeAmount",
        sorted_by=_TIME_BUCKET,
    )
    key = ["auth_partition", "auth_offset", "clear_partition", "clear_offset"]
    compute_pairs = payments.join_authorizations_to_clearings
    return maintain_materialized_view(
        lake,
        name,
        key,
        refined,
        fact_spec,
        compute_pairs,
        _update_clearings,
        "auth_time",
        trigger,
    )


def _update_sessions(revision: BatchUpdate) -> DataFrame:
    """Recompute only the sessions adjacent to a changed row, rather than the customer's full history."""
    bucket_key = [*CUSTOMER_KEY, _TIME_BUCKET]
    bucket = col(_TIME_BUCKET)
    bounds = ("session_start", "session_end")

    def explode_session_buckets(sessions: DataFrame) -> DataFrame:
        return _explode_time_buckets(
            sessions,
            *(time_bucket_index(bound, customers.SESSION_GAP) for bound in bounds),
        )

    changed_buckets = revision.hold(revision.touched.select(*bucket_key).distinct())
    affected_buckets = _explode_time_buckets(changed_buckets, bucket - 1, bucket + 1)
    stored = revision.stored(
        changed_buckets,
        CUSTOMER_KEY,
        _overlaps_time_buckets(affected_buckets, customers.SESSION_GAP, *bounds),
    )
    stale = revision.hold(
        explode_session_buckets(stored)
        .join(affected_buckets, bucket_key, "left_semi")
        .select(*CUSTOMER_KEY, *bounds)
        .distinct()
    )
    facts = revision.facts(
        changed_buckets.union(explode_session_buckets(stale).select(*bucket_key)),
        bucket_key,
    )
    return revision.replacing(stale, revision.compute(facts))


def maintain_sessions(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.session",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain each customer's shopping sessions; a late row can merge two sessions, and a delete can split one."""
    event_time = col("transaction_time")
    bucket = time_bucket_index(event_time, customers.SESSION_GAP).alias(_TIME_BUCKET)
    is_visit = (
        in_state(AUTHORIZED)
        & col("clientCustomerId").isNotNull()
        & event_time.isNotNull()
    )
    counted_columns = ("transaction_id", "paymentStore_storeId")
    fact_spec = live_row_facts(
        *CUSTOMER_KEY,
        bucket,
        event_time,
        *counted_columns,
        sorted_by=_TIME_BUCKET,
        where=is_visit,
    )
    key = [*CUSTOMER_KEY, "session_start"]
    return maintain_materialized_view(
        lake,
        name,
        key,
        refined,
        fact_spec,
        customers.sessionize,
        _update_sessions,
        key[-1],
        trigger,
    )


def route_late_events(
    lake: Lake,
    refined: DataFrame,
    name: str = "refined.late_event",
    allowed_seconds: int = HOUR,
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Write rows to a side table when their event time lags too far behind their partition's progress.

    Rows that arrive in offset order only need to be compared with that progress. A backfilled, corrected
    or deleted row can change which subsequent rows are late, so its whole partition is re-evaluated.
    """
    partition_key = [lateness.PARTITION]
    columns = lateness.COLUMNS[len(REFINED_KEY) :]
    fact_stream = FactStream(
        lake, name, refined, live_row_facts(*columns, sorted_by=lateness.PARTITION)
    )
    progress = lake.keyed(f"{name}_progress", lateness.PROGRESS_SCHEMA, partition_key)
    empty_df = lateness.with_progress(
        fact_stream.ledger.table.empty(), progress.empty()
    )
    table = lake.keyed(
        name, lateness.filter_late_rows(empty_df, allowed_seconds).schema, REFINED_KEY
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with batch_cache_scope() as cache:
            added, retracted = fact_stream.admit(batch, batch_id, cache)
            added = lateness.with_progress(added, progress.read(before=batch_id))
            backfilled = added.where(col(lateness.OFFSET) <= col("last_offset"))
            invalidated_partitions = cache(
                backfilled.select(*partition_key)
                .union(retracted.select(*partition_key))
                .distinct()
            )
            recomputed = lateness.with_progress(
                fact_stream.ledger.table.look_up(invalidated_partitions, partition_key),
                progress.empty(),
            )
            candidates = cache(
                anti_join(added, invalidated_partitions, partition_key).union(
                    recomputed
                )
            )
            stale = table.look_up(
                invalidated_partitions, partition_key, before=batch_id
            )
            table.upsert(
                replacing(
                    stale,
                    lateness.filter_late_rows(candidates, allowed_seconds),
                    REFINED_KEY,
                ),
                batch_id,
            )
            progress.upsert(
                replacing(
                    invalidated_partitions,
                    lateness.compute_partition_progress(candidates),
                    partition_key,
                ),
                batch_id,
            )

    return start_foreach_batch(
        fact_stream.leaders, write_batch, lake.checkpoint(name), trigger, UPDATE
    )


def maintain_active_customers(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.active_customer",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain approximate distinct customer and card counts per client and month, using fixed-size sketches."""
    estimates = sketches.estimate_monthly_actives(refined)
    key = [TENANT_COLUMN, "month_start"]
    estimates = estimates.withColumn(DELETED, col("live_rows") == 0).drop("live_rows")
    return write_stream(
        estimates, lake, name, output_mode=UPDATE, trigger=trigger, key=key
    )


def maintain_heavy_hitter_stores(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.heavy_store",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the stream's heavy-hitter stores, using a single fixed-size sketch as the only state."""
    return write_stream(
        sketches.find_heavy_hitter_stores(refined),
        lake,
        name,
        output_mode=COMPLETE,
        trigger=trigger,
    )
