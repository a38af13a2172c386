"""A merge-on-read table that one stream upserts into by key. Write cost scales with batch size, not table size.

Parquet can't update rows in place, and a batch of cards or payments touches every file. So each batch
is stored as a delta alongside the base, a view returns the latest row per key, and once the deltas
grow large they are compacted into a new base. Directory layout:

    rows/<batch>/base/                 snapshot of all rows after that batch
    rows/<batch>/recent/_batch=<n>/    rows upserted or deleted by a later batch
    changes/                           the change feed, if any; versions are batch ids
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.quoting import quoted_col, quote_identifier
from millrace.operators.changes import CHANGE_TYPE, DELETE, INSERT, diff_snapshots
from millrace.operators.flatten import conform_to_schema
from millrace.operators.joins import semi_join, salted_join
from millrace.sources.literals import create_empty_df
from millrace.tables.feed import ChangeFeed
from millrace.tables.locations import Location
from millrace.tables.spec import TableSpec

DELETED = "_deleted"
_BATCH = "_batch"
_RowFilter = Callable[[DataFrame], DataFrame]

# Compacting only once the deltas reach a fraction of the base size bounds write amplification:
# total rewrites stay proportional to the incoming data.
FOLD_CHECK_BATCHES = 8
COMPACTION_BASE_RATIO = 0.25
# Every lookup lists the delta directories, so cap them at one day's worth at the default trigger interval.
COMPACTION_BATCH_THRESHOLD = 5760

# Lookups with more values than this filter the scan by min/max range instead of an IN list.
_MAX_DATA_SKIPPING_VALUES = 1000
# Collect dates and timestamps as epoch values, since Python datetimes lose the repeated hour of a DST transition.
_EPOCH_CONVERTERS = {
    TimestampType(): (unix_micros, timestamp_micros),
    DateType(): (unix_date, date_from_unix_date),
}

# A stored row is current unless a later batch contains the same key.
_CURRENT_ROWS_SQL = """
SELECT {columns}
FROM (
    SELECT {columns}, -1 AS _batch FROM {{base}}
    UNION ALL
    SELECT {columns}, _batch FROM {{recent}} WHERE NOT _deleted
) AS old
LEFT ANTI JOIN (SELECT {key}, max(_batch) AS _batch FROM {{later}} GROUP BY {key}) AS new
    ON {same_key} AND old._batch < new._batch
"""


def _among(wanted: DataFrame, name: str) -> Column:
    """Build a pushdown predicate that matches at least the values of column ``name`` in ``wanted``."""
    encode, decode = _EPOCH_CONVERTERS.get(wanted.schema[name].dataType, (col, lit))
    encoded_df = wanted.select(encode(name).alias("value"))
    values = [
        value for (value,) in encoded_df.distinct().take(_MAX_DATA_SKIPPING_VALUES + 1)
    ]
    if len(values) > _MAX_DATA_SKIPPING_VALUES:
        lower, upper = (
            decode(lit(value))
            for value in encoded_df.agg(F.min("value"), F.max("value")).first()
        )
        return col(name).between(lower, upper) | col(name).isNull()
    in_predicate = col(name).isin(
        [decode(lit(value)) for value in values if value is not None]
    )
    return in_predicate | col(name).isNull() if None in values else in_predicate


class KeyedTable:
    """A table with one row per key; get one from :meth:`millrace.tables.lake.Lake.keyed`."""

    def __init__(
        self, spark: SparkSession, spec: TableSpec, catalog_name: str, folder: Location
    ):
        self.spark = spark
        self.spec = spec
        self.folder = folder
        self._catalog_name = catalog_name
        self._rows = folder / "rows"
        self._flagged = StructType(
            [*spec.schema.fields, StructField(DELETED, BooleanType())]
        )
        self._view: str | None = None

    @property
    def feed(self) -> ChangeFeed:
        return ChangeFeed.of_table(self.spark, self.spec, self.folder)

    def is_new(self, batch_id: int) -> bool:
        """Return True if no earlier batch has written to the table."""
        return not any(generation < batch_id for generation in self._rows.numbers())

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_empty_df(self.spark, self.spec.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as they were before the given batch.

        A batch that passes its own id as ``before`` computes the same result when it is replayed.
        """
        return self._current(before, lambda df: df, lambda df: df)

    def look_up(
        self,
        wanted: DataFrame,
        on: Sequence[str],
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the rows that match ``wanted`` on the given columns (null-safe) and satisfy ``where``.

        Stored rows are filtered during the scan, before any shuffle, and nothing is read if ``wanted``
        is empty. If the join columns include the table's sort column, the scan also skips
        Parquet pages that can't match.
        """
        if self._state(before)[0] is None or wanted.isEmpty():
            return self.empty()
        wanted, key = wanted.select(*on).distinct(), set(self.spec.key)
        scan_predicate = (
            _among(wanted, self.spec.sorted_by)
            if self.spec.sorted_by in on
            else lit(True)
        )

        def filter_matches(df: DataFrame) -> DataFrame:
            if key - {self.spec.sorted_by} <= set(on):
                return semi_join(df.where(scan_predicate), wanted, on)
            return salted_join(
                df.where(scan_predicate),
                wanted,
                on,
                "left_semi",
                self.spec.key,
                null_safe=True,
            )

        def filter_by_key(df: DataFrame) -> DataFrame:
            if set(on) <= key:
                return filter_matches(df)
            return df.where(scan_predicate) if self.spec.sorted_by in key else df

        return self._current(
            before,
            lambda df: filter_matches(df if where is None else df.where(where)),
            filter_by_key,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Read the rows written by a batch, with ``_deleted`` set to true for deletes."""
        reader = self.spark.read.schema(self._flagged)
        df = reader.parquet(str(self._folder_of(batch_id)))
        return df.withColumn(DELETED, coalesce(DELETED, lit(False)))

    def upsert(
        self, df: DataFrame, batch_id: int, known_keys_df: DataFrame | None = None
    ) -> None:
        """Upsert a batch with at most one row per key; a row with ``_deleted`` set to true deletes its key.

        Replaying the last batch is idempotent. If the caller knows which keys may already exist, it can
        pass them as ``known_keys_df``, and the change feed then looks up old rows for those keys only.
        """
        self._check_writer(batch_id)
        generation, _ = self._state(None)
        is_deleted = coalesce(DELETED, lit(False))
        df = conform_to_schema(df, self._flagged).withColumn(DELETED, is_deleted)
        if self.is_new(batch_id):
            df = df.where(~is_deleted).drop(DELETED)
        # Evaluate replayed batches too, since a stateful stream commits its state only when the batch is computed.
        with self.folder.draft() as staging_dir:
            self._save(df, staging_dir / "base")
            if generation is None:
                staging_dir.move_to(self._rows / batch_id)
            elif not self._folder_of(batch_id).exists():
                (staging_dir / "base").move_to(self._folder_of(batch_id))
        if self.spec.change_feed:
            self.feed.publish(
                self.feed.stamp(self._changes_of(batch_id, known_keys_df), batch_id),
                batch_id,
            )
        self._fold_if_due()
        self.register()

    def fold(self) -> None:
        """Compact the current rows into a new base. Change feed consumers are unaffected."""
        _, batch_ids = self._state(None)
        if batch_ids:
            with self.folder.draft() as staging_dir:
                df = self.read()
                if self.spec.sorted_by:
                    df = df.repartitionByRange(self.spec.sorted_by, *self.spec.key)
                self._save(df, staging_dir / "base")
                staging_dir.move_to(self._rows / batch_ids[-1])
            self.register()

    def register(self) -> None:
        """Create or update the table's SQL view so that it reads the current directories."""
        generation, batch_ids = self._state(None)
        if generation is None:
            return
        base, deltas = (
            f"parquet.{quote_identifier(str(self._rows / generation / subdir))}"
            for subdir in ("base", "recent")
        )
        template = self._current_rows_sql() if batch_ids else "SELECT * FROM {base}"
        view_sql = template.format(base=base, recent=deltas, later=deltas)
        if view_sql != self._view:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self._catalog_name} AS {view_sql}")
            self._view = view_sql

    @staticmethod
    def unused_folders(folder: Location) -> list[Location]:
        """Return the generation directories not needed by new readers or a replay of the last batch."""
        return [
            folder / "rows" / generation
            for generation in (folder / "rows").numbers()[:-2]
        ]

    def _current(
        self, before: int | None, row_filter: _RowFilter, key_filter: _RowFilter
    ) -> DataFrame:
        """Return the current rows that pass ``row_filter``. ``key_filter`` must keep every version of their keys."""
        generation, batch_ids = self._state(before)
        if generation is None:
            return self.empty()
        base_df = row_filter(
            self.spark.read.schema(self.spec.schema).parquet(
                str(self._rows / generation / "base")
            )
        )
        if not batch_ids:
            return base_df
        delta_schema = StructType(
            [*self._flagged.fields, StructField(_BATCH, LongType())]
        )
        deltas_df = self.spark.read.schema(delta_schema).parquet(
            str(self._rows / generation / "recent")
        )
        deltas_df = deltas_df.where(col(_BATCH) <= batch_ids[-1])
        return self.spark.sql(
            self._current_rows_sql(),
            base=base_df,
            recent=row_filter(deltas_df),
            later=key_filter(deltas_df),
        )

    def _check_writer(self, batch_id: int) -> None:
        """Reject writes from another checkpoint, whose batch ids restart and would be mistaken for replays."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        generation, batch_ids = self._state(None)
        is_stale_batch = generation is not None and batch_id < max(
            [generation, *batch_ids]
        )
        if (
            is_stale_batch
            or (self.folder / "writer.json").remember(lambda: query_id) != query_id
        ):
            raise ValueError(f"{self.spec.name} was written from another checkpoint")

    def _save(self, df: DataFrame, target: Location) -> None:
        if self.spec.sorted_by:
            df = df.sortWithinPartitions(self.spec.sorted_by)
        df.write.parquet(str(target))

    def _state(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the latest generation and the batch ids of its deltas."""

        def filter_earlier(batch_ids: list[int]) -> list[int]:
            return [
                batch_id
                for batch_id in batch_ids
                if before is None or batch_id < before
            ]

        generation = max(filter_earlier(self._rows.numbers()), default=None)
        if generation is None:
            return None, []
        return generation, filter_earlier(
            (self._rows / generation / "recent").numbers(f"{_BATCH}=")
        )

    def _folder_of(self, batch_id: int) -> Location:
        generation, _ = self._state(batch_id)
        if generation is None:
            return self._rows / batch_id / "base"
        return self._rows / generation / "recent" / f"{_BATCH}={batch_id}"

    def _changes_of(self, batch_id: int, known_keys_df: DataFrame | None) -> DataFrame:
        batch_df = self.written_by(batch_id)
        new_df = batch_df.where(~col(DELETED)).drop(DELETED)
        if self.is_new(batch_id):
            return new_df.withColumn(CHANGE_TYPE, lit(INSERT))
        key = self.spec.key
        old_df = self.look_up(
            batch_df if known_keys_df is None else known_keys_df, key, before=batch_id
        )
        changes_df = diff_snapshots(old_df, new_df, key)
        if not self.spec.retracted_by:
            return changes_df
        # A delete may come from a purge, and purged data must not be copied into the feed again.
        redacted_columns = set(self.spec.schema.names) - set(
            self.spec.retraction_columns()
        )
        return changes_df.withColumns(
            {
                name: when(col(CHANGE_TYPE) != DELETE, quoted_col(name))
                for name in redacted_columns
            }
        )

    def _fold_if_due(self) -> None:
        generation, batch_ids = self._state(None)
        if batch_ids and self._view is None and self._has_gained_columns(generation):
            # The view infers its schema from the files, so they must all contain the new columns.
            self.fold()
        elif batch_ids and len(batch_ids) % FOLD_CHECK_BATCHES == 0:
            generation_dir = self._rows / generation
            ratio_reached = (
                generation_dir / "recent"
            ).size() >= COMPACTION_BASE_RATIO * (generation_dir / "base").size()
            if ratio_reached or len(batch_ids) >= COMPACTION_BATCH_THRESHOLD:
                self.fold()

    def _has_gained_columns(self, generation: int) -> bool:
        if len((self.folder / "definitions").numbers()) == 1:
            return False
        file_schema = self.spark.read.parquet(
            str(self._rows / generation / "base")
        ).schema
        return file_schema.simpleString() != self.spec.schema.simpleString()

    def _current_rows_sql(self) -> str:
        columns = [quote_identifier(name) for name in self.spec.schema.names]
        key = [quote_identifier(name) for name in self.spec.key]
        return _CURRENT_ROWS_SQL.format(
            columns=", ".join(columns),
            key=", ".join(key),
            same_key=" AND ".join(f"old.{name} <=> new.{name}" for name in key),
        )
