"""An external table with exactly-once appends and partition overwrites.

Directory layout:

    rows/                  data files; see ``layout``
    changes/               the change feed, if enabled
    pending/<write id>/    a fully staged write that is being published
    receipts/<write id>/   a commit marker used to detect replays, plus any files replaced by compaction
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from millrace.functions.conversions import is_non_empty
from millrace.functions.quoting import quoted_col, quote_literal, quote_identifier
from millrace.operators.changes import CHANGE_TYPE, INSERT
from millrace.operators.flatten import conform_to_schema
from millrace.operators.joins import is_broadcastable
from millrace.tables.catalog import CatalogEntry, parse_partition_values
from millrace.tables.compaction import (
    TARGET_FILE_BYTES,
    SmallFiles,
    is_small_file,
    find_small_files,
)
from millrace.tables.feed import ChangeFeed
from millrace.tables.layout import Layout
from millrace.tables.locations import Location, make_dirs, move_all
from millrace.tables.spec import ConstraintViolationError, TableSpec

PartitionValues = tuple[str | None, ...]

_SMALL_WRITE_TASKS = 32
_PARTITIONS_PER_MERGE = 1000
_TINY_FILE_BYTES = 512 * 1024


def _rebalance_by_partition(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Cluster rows by partition to reduce the file count, splitting large partitions across tasks."""
    if is_broadcastable(df):
        # File creation dominates the cost of a small write, and rebalancing would run it all in one task.
        return df.repartition(
            min(df.sparkSession.sparkContext.defaultParallelism, _SMALL_WRITE_TASKS),
            *partition_by,
        )
    return df.hint("rebalance", *partition_by)


class Table:
    """A table in a zone; get one from :meth:`millrace.tables.lake.Lake.table`."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        catalog_name: str,
        table_dir: Location,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = table_dir
        self._entry = CatalogEntry(spark, catalog_name, spec.partition_by)
        self._layout = Layout(table_dir / "rows", len(spec.partition_by))
        root = self._entry.root()
        if root is not None and not root.startswith(f"{self._layout.root}/"):
            raise ValueError(
                f"the catalog's {catalog_name} is not the table in {table_dir}"
            )
        if not self._layout.root.exists():
            self._layout.next_generation().make_folder()
        # Upper bound on the small-file count of each partition this writer has touched.
        self._small_files: dict[str, int] = {}
        self._register(spec)
        if root is not None:
            self._repoint()

    @property
    def feed(self) -> ChangeFeed:
        return ChangeFeed.of_table(self.spark, self.spec, self.folder)

    def read(
        self,
        partitions: Collection[PartitionValues] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        """Read the given partitions (default: all), with the columns in their declared order.

        ``with_files`` adds the path and size of each row's file as ``_file`` and ``_bytes``.
        """
        columns = [quote_identifier(name) for name in self.spec.schema.names]
        if with_files:
            columns += ["_metadata.file_path AS _file", "_metadata.file_size AS _bytes"]
        df = self.spark.table(self._entry.name).selectExpr(*columns)
        return df if partitions is None else df.where(self.within(partitions))

    def read_evenly(
        self, partitions: Collection[PartitionValues] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but balance tasks for expensive per-row work on skewed partitions.

        Many tiny files inflate Spark's maximum split size, and Spark packs the largest files first,
        so one task would get most rows. Scanning large files separately spreads them across tasks.
        """
        df = self.read(partitions, with_files=True)
        is_tiny = col("_bytes") < _TINY_FILE_BYTES
        return df.where(~is_tiny).union(df.where(is_tiny)).drop("_file", "_bytes")

    def files(self) -> DataFrame:
        """Return one row per data file with its partition values, ``_file`` and ``_bytes``."""
        return (
            self.read(with_files=True)
            .select(*self.spec.partition_by, "_file", "_bytes")
            .distinct()
        )

    def file_counts(self) -> DataFrame:
        """Return the number of data files per partition in a ``files`` column."""
        return (
            self.files()
            .groupBy(*self.spec.partition_by)
            .agg(F.count("*").alias("files"))
        )

    def partitions_of(self, df: DataFrame) -> set[PartitionValues]:
        """Collect the distinct partition values in ``df``. The result is no larger than what the catalog stores."""
        partition_rows = df.selectExpr(*self._spelled_values()).distinct().collect()
        return {tuple(value or None for value in values) for values in partition_rows}

    def within(self, partitions: Collection[PartitionValues]) -> Column:
        """Build a predicate that matches the given partitions and prunes all others."""
        if not partitions or not self.spec.partition_by:
            return lit(bool(partitions))
        # Encode each partition as one string for a hash lookup; length prefixes keep the values unambiguous.
        concat_args = ", ".join(
            f"char_length({value}), ':', {value}" for value in self._spelled_values()
        )
        keys = (
            "".join(f"{len(value or '')}:{value or ''}" for value in values)
            for values in partitions
        )
        # The metastore can only prune on simple single-column predicates, so those come first.
        filters = [
            *map(self._among, self.spec.partition_by, zip(*partitions, strict=True))
        ]
        return expr(
            " AND ".join(
                [
                    *filters,
                    f"concat({concat_args}) IN ({', '.join(map(quote_literal, keys))})",
                ]
            )
        )

    def has_taken(self, write_id: str | None) -> bool:
        """Finish any interrupted write, then return whether ``write_id`` has been committed."""
        self.finish_pending()
        return write_id is not None and (self.folder / "receipts" / write_id).exists()

    def append(
        self, df: DataFrame, write_id: str | None = None, merge_schema: bool = True
    ) -> None:
        """Append rows and publish them as inserts. Replaying a committed write id is a no-op.

        New columns are added to the table unless ``merge_schema`` is False. A rejected write raises
        ``SchemaMismatchError`` or ``ConstraintViolationError`` and leaves the table unchanged. A
        partition is compacted once its small-file count reaches the table's ``compact_at``.
        """
        if self.has_taken(write_id):
            return
        spec = self.spec.accepting(df.schema, merge_schema)
        with self._draft() as staging_dir:
            if spec.change_feed:
                inserts_df = self._fitted(df, spec).withColumn(CHANGE_TYPE, lit(INSERT))
                df = self._draft_changes(inserts_df, spec, staging_dir)
            self._draft_rows(df, spec, staging_dir / "appended")
            if self._holds_rows(staging_dir / "appended"):
                self._commit(staging_dir, spec, write_id)
        if 0 < spec.compact_at <= max(self._small_files.values(), default=0):
            # Include partitions at half the threshold, so that a different one doesn't trigger compaction every batch.
            self.compact(
                partitions=[
                    name
                    for name, count in self._small_files.items()
                    if 2 * count >= spec.compact_at
                ]
            )

    def compact(
        self, target_bytes: int = TARGET_FILE_BYTES, partitions: list[str] | None = None
    ) -> int:
        """Compact files under half the target size and return the number of partitions compacted.

        Rows are unchanged, so nothing is published to the change feed. A partition with only small
        files is overwritten atomically. Otherwise, full-size files stay in place and the compacted
        files are added before the small ones are removed, so a concurrent query must be retried.
        """
        self.finish_pending()
        num_compacted = 0
        for batch in batched(
            self._layout.homes(partitions).items(), _PARTITIONS_PER_MERGE
        ):
            groups = find_small_files(self.spark, dict(batch), target_bytes)
            to_compact = [group for group in groups if len(group.names) > group.needed]
            if all_small := [group for group in to_compact if group.are_all]:
                self.restate(
                    self._merged(all_small, target_bytes),
                    {g.values for g in all_small},
                    rebalance=False,
                )
            if mixed := [group for group in to_compact if not group.are_all]:
                with self._draft() as staging_dir:
                    self._draft_rows(
                        self._merged(mixed, target_bytes),
                        self.spec,
                        staging_dir / "appended",
                        False,
                    )
                    (staging_dir / "leaving.json").write_json(
                        {group.partition: group.names for group in mixed}
                    )
                    self._commit(staging_dir, self.spec, None)
            self._small_files |= {name: 0 for name, _ in batch} | {
                group.partition: 1 for group in groups
            }
            num_compacted += len(to_compact)
        return num_compacted

    def restate(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValues] | None = None,
        changes_df: DataFrame | None = None,
        write_id: str | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the given partitions, or the entire table, with ``df``.

        An overwritten partition with no new rows is dropped. Rows for other partitions are appended,
        leaving their existing files in place. Only ``changes_df`` is published to the change feed.
        Set ``rebalance`` to False if ``df`` is already partitioned into well-sized tasks.
        """
        if self.has_taken(write_id):
            return
        spec = self.spec.accepting(df.schema)
        with self._draft() as staging_dir:
            if spec.change_feed and changes_df is not None:
                self._draft_changes(changes_df, spec, staging_dir)
            overwrite_filter = (
                lit(True) if partitions is None else self.within(partitions)
            )
            if partitions is None or partitions:
                self._draft_rows(
                    df.where(overwrite_filter),
                    spec,
                    staging_dir / "restated",
                    rebalance,
                )
                self._mark_emptied(partitions, staging_dir / "restated")
            if partitions is not None and () not in partitions:
                self._draft_rows(
                    df.where(~overwrite_filter), spec, staging_dir / "appended"
                )
            self._commit(staging_dir, spec, write_id)

    def finish_pending(self) -> None:
        """Publish any fully staged writes. Every step is idempotent, so it is safe to retry after a crash."""
        for write_id in (self.folder / "pending").find():
            pending_dir = self.folder / "pending" / write_id
            if (pending_dir / "restated").exists():
                (pending_dir / "restated").move_to(self._layout.next_generation())
            self._repoint()
            self._move_in(pending_dir / "appended")
            if (pending_dir / "leaving.json").exists():
                self._move_out(
                    (pending_dir / "leaving.json").read_json(), pending_dir / "replaced"
                )
            for version in (pending_dir / "changes").numbers():
                self.feed.adopt(pending_dir / "changes" / version, version)
            self._entry.refresh()
            pending_dir.move_to(self.folder / "receipts" / write_id)

    @staticmethod
    def unused_folders(spec: TableSpec, table_dir: Location) -> list[Location]:
        """Return superseded data directories and the commit markers of batches whose successor has committed."""
        unused = Layout(table_dir / "rows", len(spec.partition_by)).replaced()
        committed_ids = set((table_dir / "receipts").find())
        for write_id in sorted(committed_ids):
            writer_id, _, batch_id = write_id.rpartition("-")
            if (
                batch_id.isdigit()
                and f"{writer_id}-{int(batch_id) + 1}" in committed_ids
            ):
                unused.append(table_dir / "receipts" / write_id)
        return unused + [
            table_dir / "receipts" / path
            for path in (table_dir / "receipts").find("*/replaced")
        ]

    def _among(self, name: str, values: Collection[str | None]) -> str:
        dtype = self.spec.schema[name].dataType.simpleString()
        in_list = ", ".join(
            f"cast({quote_literal(value)} AS {dtype})"
            for value in sorted(set(filter(None, values)))
        )
        return f"{quote_identifier(name)} IN ({in_list})" if all(values) else "true"

    def _merged(self, groups: list[SmallFiles], target_bytes: int) -> DataFrame:
        """Read the small files and spread each partition's rows evenly over one task per output file."""
        task_offsets = [*accumulate((group.needed for group in groups), initial=0)]
        map_entries = (
            f"array({', '.join(quote_literal(value or '') for value in group.values)}), struct({start}, {group.needed})"
            for group, start in zip(groups, task_offsets, strict=False)
        )
        tasks = expr(
            f"map({', '.join(map_entries)})[array({', '.join(self._spelled_values())})]"
        )
        return (
            self.read({group.values for group in groups}, with_files=True)
            .where(is_small_file("_bytes", target_bytes))
            .withColumn(
                "_task",
                (tasks["col1"] + monotonically_increasing_id() % tasks["col2"]).cast(
                    "int"
                ),
            )
            .repartitionById(task_offsets[-1], "_task")
            .drop("_file", "_bytes", "_task")
        )

    def _spelled_values(self) -> list[str]:
        # Partition directory names don't distinguish empty strings from null, so treat them as equal.
        return [
            f"coalesce(cast({quote_identifier(name)} AS string), '')"
            for name in self.spec.partition_by
        ]

    def _violation(self, name: str) -> str:
        return f"column {name} of {self.spec.name} is required but a row has no value"

    def _fitted(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        def require_non_empty(name: str) -> Column:
            has_value = is_non_empty(quoted_col(name).cast("string"))
            return when(has_value, quoted_col(name)).otherwise(
                raise_error(self._violation(name))
            )

        return conform_to_schema(df, spec.schema).withColumns(
            {n: require_non_empty(n) for n in spec.required}
        )

    @contextmanager
    def _draft(self) -> Iterator[Location]:
        """Yield a staging directory, re-raising required-column failures as ``ConstraintViolationError``."""
        try:
            with self.folder.draft() as staging_dir:
                yield staging_dir
        except Exception as error:
            for message in map(self._violation, self.spec.required):
                if message in str(error):
                    raise ConstraintViolationError(message) from error
            raise

    def _draft_changes(
        self, changes_df: DataFrame, spec: TableSpec, staging_dir: Location
    ) -> DataFrame:
        feed = ChangeFeed.of_table(self.spark, spec, self.folder)
        version = feed.next_version()
        return feed.write(
            feed.stamp(changes_df, version), staging_dir / "changes" / version
        )

    def _draft_rows(
        self, df: DataFrame, spec: TableSpec, target: Location, rebalance: bool = True
    ) -> None:
        df = self._fitted(df, spec)
        if spec.partition_by and rebalance:
            df = _rebalance_by_partition(df, spec.partition_by)
        df.write.format(spec.storage_format).partitionBy(*spec.partition_by).save(
            str(target)
        )

    def _mark_emptied(
        self, partitions: Collection[PartitionValues] | None, root: Location
    ) -> None:
        if self.spec.partition_by:
            for name in set(self._entry.partitions()) - set(
                self._layout.partitions_in(root)
            ):
                if partitions is None or parse_partition_values(name) in partitions:
                    (root / name).make_folder()

    def _holds_rows(self, root: Location) -> bool:
        if self.spec.partition_by:
            return bool(root.find("*=*"))
        reader = self.spark.read.schema(self.spec.schema).format(
            self.spec.storage_format
        )
        return not reader.load(str(root)).isEmpty()

    def _commit(
        self, staging_dir: Location, spec: TableSpec, write_id: str | None
    ) -> None:
        if spec != self.spec:
            self._register(spec)
            spec.store(self.folder)
            self.spec = spec
        if self._layout.is_untouched() and not (staging_dir / "restated").exists():
            # Publish a table's first write by renaming the directory instead of each file.
            (staging_dir / "appended").move_to(staging_dir / "restated")
        staging_dir.move_to(self.folder / "pending" / (write_id or uuid.uuid4().hex))
        self.finish_pending()

    def _register(self, spec: TableSpec) -> None:
        self._entry.declare(spec, self._layout.generations()[-1])
        if spec.partition_by:
            self._entry.add_partitions(self._layout.homes())

    def _repoint(self) -> None:
        """Sync the catalog to the latest generation; the table location records the last one applied."""
        last_applied = int(self._entry.root().rpartition("/")[2])
        for generation in self._layout.generations(after=last_applied):
            files = self._layout.files_in(generation)
            self._small_files |= {name: len(names) for name, names in files.items()}
            if self.spec.partition_by:
                registered = set(self._entry.partitions())
                self._entry.add_partitions(
                    {name: generation / name for name in files.keys() - registered}
                )
                self._entry.repoint_partitions(
                    {name: generation / name for name in files.keys() & registered}
                )
                self._entry.drop_partitions(
                    set(self._layout.partitions_in(generation)) - files.keys()
                )
            self._entry.repoint(generation)

    def _move_in(self, source_dir: Location) -> None:
        if not (files := self._layout.files_in(source_dir)):
            return
        paths = self._layout.homes(list(files))
        # Create new partition directories in parallel; the catalog would create them sequentially.
        untracked = {
            name: path for name, path in paths.items() if name not in self._small_files
        }
        self._small_files.update(
            zip(untracked, make_dirs(untracked.values(), "part-*"), strict=True)
        )
        if self.spec.partition_by:
            self._entry.add_partitions(paths)
        for partition, names in files.items():
            self._small_files[partition] += len(names)
        move_all(
            (source_dir / part / name, paths[part] / name)
            for part, names in files.items()
            for name in names
        )

    def _move_out(self, files: dict[str, list[str]], target_dir: Location) -> None:
        paths = self._layout.homes(list(files))
        moves = (
            (paths[part] / name, target_dir / part / name)
            for part, names in files.items()
            for name in names
        )
        move_all((source, target) for source, target in moves if source.exists())
