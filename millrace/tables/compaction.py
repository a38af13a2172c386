"""Find the small files left by streaming appends, using only a table's file listing."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    col,
    collect_list,
    regexp_replace,
    size,
    substring_index,
    when,
)

from millrace.tables.catalog import parse_partition_values
from millrace.tables.locations import Location

TARGET_FILE_BYTES = 128 * 1024 * 1024


class SmallFiles(NamedTuple):
    """A partition's small files, how many target-size files they compact into, and whether all its files are small."""

    partition: str
    names: list[str]
    needed: int
    are_all: bool

    @property
    def values(self) -> tuple[str | None, ...]:
        return parse_partition_values(self.partition) if self.partition else ()


def is_small_file(size_column: str, target_bytes: int = TARGET_FILE_BYTES) -> Column:
    """Return a predicate that is true for files under half the target size."""
    return col(size_column) < target_bytes // 2


def find_small_files(
    spark: SparkSession, locations: Mapping[str, Location], target_bytes: int
) -> list[SmallFiles]:
    """Return the small files of each given partition that has any, without opening the files."""
    partition_by_path = {str(path): name for name, path in locations.items()}
    is_small = is_small_file("length", target_bytes)
    small_files_df = (
        spark.read.load(list(partition_by_path), "binaryFile", recursiveFileLookup=True)
        .groupBy(regexp_replace("path", "/[^/]*$", ""))
        .agg(
            collect_list(when(is_small, substring_index("path", "/", -1))).alias(
                "names"
            ),
            ceil(F.sum(when(is_small, col("length"))) / target_bytes),
            bool_and(is_small),
        )
        .where(size("names") > 0)
    )
    return [
        SmallFiles(partition_by_path[path], *stats)
        for path, *stats in small_files_df.collect()
    ]
