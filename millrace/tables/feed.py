"""A change data feed: a table's row-level changes, stored for other jobs to consume as a stream.

Directory layout:

    commits/<version>/        Parquet files of one or more commits, the last of which is <version>
    kept/<n>/<version>/       changes retained by the n-th vacuum from all commits up to <version>

Each commit is published with a single rename, so consumers never see a partial commit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, zeroifnull
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from millrace.functions.times import timestamp_literal
from millrace.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
    INSERT,
    get_changes_since,
    get_live_rows,
    apply_retention,
    with_change_fields,
)
from millrace.operators.flatten import conform_to_schema
from millrace.sources.files import stream_files
from millrace.sources.literals import create_empty_df
from millrace.sources.table_changes import (
    LATEST,
    STARTING_TIMESTAMP,
    STARTING_VERSION,
    starting_options,
)
from millrace.tables.locations import Location
from millrace.tables.spec import TableSpec

_BEFORE_FIRST_VERSION = -1
# Each change records the table's field count at write time, so consumers can detect that their schema is stale.
FIELD_COUNT = "_commit_field_count"
_SCHEMA_CHANGED_MESSAGE = (
    "the followed table has gained columns; restart the stream to receive them"
)


def is_schema_change_error(error: Exception) -> bool:
    """Return whether a consumer failed, before processing the batch, because columns were added to its source."""
    return _SCHEMA_CHANGED_MESSAGE in str(error)


def _count_fields(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return sum(1 + _count_fields(field.dataType) for field in data_type)
    inner_type = getattr(data_type, "elementType", None) or getattr(
        data_type, "valueType", None
    )
    return _count_fields(inner_type) if inner_type else 0


def _glob_numbers_from(start: int) -> str:
    """Build a glob that matches integers greater than or equal to ``start``."""
    digits = str(start)
    same_length_patterns = (
        f"{digits[:i]}[{int(digit) + 1}-9]{'?' * (len(digits) - i - 1)}"
        for i, digit in enumerate(digits)
        if digit != "9"
    )
    return (
        "{"
        + ",".join([digits, *same_length_patterns, f"[1-9]{'?' * len(digits)}*"])
        + "}"
    )


class ChangeFeed:
    """A change feed for rows of one schema, identified by the ``key`` columns."""

    def __init__(
        self, spark: SparkSession, path: str, row_schema: StructType, key: Sequence[str]
    ):
        self.spark = spark
        self.key = tuple(key)
        self.schema = with_change_fields(row_schema)
        self._folder = Location(spark, path)
        self._commits = self._folder / "commits"

    @classmethod
    def of_table(
        cls, spark: SparkSession, spec: TableSpec, table_dir: Location
    ) -> ChangeFeed:
        if not spec.change_feed or spec.left_to_spark:
            raise ValueError(
                f"{spec.name} doesn't publish its changes, or only through its format"
            )
        return cls(spark, str(table_dir / "changes"), spec.schema, spec.key)

    def latest_version(self) -> int:
        """Return the latest commit version, or -1 if there are no commits."""
        return max([self._vacuumed()[1], *self._commits.numbers()])

    def next_version(self) -> int:
        return self.latest_version() + 1

    def read(self) -> DataFrame:
        """Read all stored changes."""
        return self._read_through(self.latest_version())

    @staticmethod
    def stamp(changes_df: DataFrame, version: int) -> DataFrame:
        """Add commit metadata (the given version and the current time) to rows that have a change type."""
        now = timestamp_literal(datetime.now(timezone.utc))
        return changes_df.withColumns(
            {COMMIT_VERSION: lit(version).cast("bigint"), COMMIT_TIME: now}
        )

    def publish(self, changes_df: DataFrame, last_version: int | None = None) -> None:
        """Publish one or more versions of changes with commit metadata, skipping versions already published.

        If the highest version is known, pass it as ``last_version`` to avoid a scan.
        """
        published_version = self.latest_version()
        if last_version is not None and last_version <= published_version:
            return
        with self._folder.draft() as staging_dir:
            unpublished_df = changes_df.where(col(COMMIT_VERSION) > published_version)
            staged_df = self.write(unpublished_df, staging_dir / "changes")
            if last_version is None:
                last_version = staged_df.agg(F.max(COMMIT_VERSION)).first()[0]
            if last_version is not None:
                self.adopt(staging_dir / "changes", last_version)

    def write(self, changes_df: DataFrame, staging_dir: Location) -> DataFrame:
        """Write changes with commit metadata to a staging directory outside the feed, and read them back."""
        output_df = conform_to_schema(changes_df, self.schema).withColumn(
            FIELD_COUNT, lit(_count_fields(self.schema))
        )
        output_df.write.parquet(str(staging_dir))
        return self._parquet(staging_dir)

    def adopt(self, staging_dir: Location, last_version: int) -> None:
        """Publish a directory staged by :meth:`write` by moving it into the feed."""
        staging_dir.move_to(self._commits / last_version)

    def follow(
        self,
        checkpoint: str,
        starting_version: int | str | None = None,
        starting_timestamp: str | datetime | None = None,
    ) -> DataFrame:
        """Stream changes starting from a version or timestamp, both inclusive.

        ``starting_version`` is an integer, a numeric string or ``"latest"`` (future commits only).
        Without a starting position, the stream begins with a snapshot of the table, as inserts at
        the current version. The position is resolved once and saved in the consuming query's
        ``checkpoint``, so a restart neither changes it nor replays the snapshot.

        Commits before the starting position are not read. If a column is added to the table, the
        stream fails before emitting a row without it; see :func:`is_schema_change_error`.
        """
        options = starting_options(starting_version, starting_timestamp)
        # A query may consume several feeds, so each saves its starting position under its table's name.
        start_dir = (
            Location(self.spark, checkpoint)
            / "start"
            / ".".join(str(self._folder).split("/")[-3:])
        )

        def resolve_start() -> dict:
            version = options.get(STARTING_VERSION)
            latest = self.latest_version()
            if not options:
                return {
                    "backlog": str(self._snapshot(latest, start_dir)),
                    "after": latest,
                }
            if version == LATEST:
                return {"after": latest}
            retained_dir, vacuumed_version = self._vacuumed()
            lower_bounds = {
                "version": version and int(version),
                "time": options.get(STARTING_TIMESTAMP),
            }
            return {
                "backlog": retained_dir and str(retained_dir),
                "after": vacuumed_version,
                **lower_bounds,
            }

        start = (start_dir / "changes.json").remember(resolve_start)
        self._commits.make_folder()
        first_version = max(start["after"] + 1, start.get("version") or 0)
        stream_df = self._stream(
            self._commits / _glob_numbers_from(first_version)
        ).where(col(COMMIT_VERSION) > start["after"])
        if start.get("backlog"):
            # Use a glob so the stream can still restart after the directory has been cleaned up.
            stream_df = self._stream(f"{start['backlog']}/part-*").unionByName(
                stream_df
            )
        return get_changes_since(stream_df, start.get("version"), start.get("time"))

    def vacuum(self, cutoff: str | datetime) -> None:
        """Drop changes older than the cutoff that no longer describe a live row.

        Retained changes are written to a new directory, which streaming consumers don't monitor and
        readers use only once it is complete. Commits entirely after the cutoff are not rewritten.
        """
        expired_df = self.read().where(col(COMMIT_TIME) < timestamp_literal(cutoff))
        last_expired_version = expired_df.agg(F.max(COMMIT_VERSION)).first()[0]
        if last_expired_version is None:
            return
        vacuumed_version = self._vacuumed()[1]
        end_versions = (vacuumed_version, *self._commits.numbers())
        end_version = min(
            version
            for version in end_versions
            if version >= max(last_expired_version, vacuumed_version)
        )
        retained_root = self._folder / "kept"
        with self._folder.draft() as staging_dir:
            retained_df = apply_retention(
                self._read_through(end_version), self.key, timestamp_literal(cutoff)
            )
            retained_df.write.parquet(str(staging_dir / end_version))
            staging_dir.move_to(
                retained_root / (max(retained_root.numbers(), default=0) + 1)
            )

    def unused_folders(self) -> list[Location]:
        """Return the directories superseded by a vacuum. A lagging consumer may still need them."""
        retained_root = self._folder / "kept"
        vacuumed_version = self._vacuumed()[1]
        commit_dirs = [
            self._commits / version
            for version in self._commits.numbers()
            if version <= vacuumed_version
        ]
        return commit_dirs + [
            retained_root / vacuum_id for vacuum_id in retained_root.numbers()[:-1]
        ]

    def _vacuumed(self) -> tuple[Location | None, int]:
        """Return the latest vacuum's output directory and the last version it covers."""
        retained_root = self._folder / "kept"
        if not (vacuum_ids := retained_root.numbers()):
            return None, _BEFORE_FIRST_VERSION
        (end_version,) = (retained_root / vacuum_ids[-1]).numbers()
        return retained_root / vacuum_ids[-1] / end_version, end_version

    def _stream(self, pattern: Location | str) -> DataFrame:
        file_schema = StructType(
            [*self.schema.fields, StructField(FIELD_COUNT, IntegerType())]
        )
        stream_df = stream_files(
            self.spark, str(pattern), file_schema, recursiveFileLookup="true"
        )
        schema_check = assert_true(
            zeroifnull(FIELD_COUNT) <= _count_fields(self.schema),
            _SCHEMA_CHANGED_MESSAGE,
        )
        return stream_df.where(schema_check.isNull()).drop(FIELD_COUNT)

    def _parquet(self, *paths: Location) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(str, paths))

    def _read_through(self, version: int) -> DataFrame:
        retained_dir, vacuumed_version = self._vacuumed()
        commit_dirs = [
            self._commits / n
            for n in self._commits.numbers()
            if vacuumed_version < n <= version
        ]
        return self._parquet(*([retained_dir] if retained_dir else []), *commit_dirs)

    def _snapshot(self, version: int, parent_dir: Location) -> Location:
        """Write a snapshot of the live rows as of a version, as inserts at that version."""
        snapshot_dir = parent_dir / f"rows-at-{version}"
        if not snapshot_dir.exists():
            history_df = self._read_through(version)
            commit_time_df = history_df.where(col(COMMIT_VERSION) == version).agg(
                F.max(COMMIT_TIME)
            )
            insert_metadata = {
                CHANGE_TYPE: lit(INSERT),
                COMMIT_VERSION: lit(version).cast("bigint"),
                COMMIT_TIME: commit_time_df.scalar(),
            }
            with parent_dir.draft() as staging_dir:
                get_live_rows(history_df, self.key).withColumns(
                    insert_metadata
                ).write.parquet(str(staging_dir))
                staging_dir.move_to(snapshot_dir)
        return snapshot_dir
