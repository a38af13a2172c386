"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet has no statistics for the default timestamp encoding, so time filters can't skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile larger methods, and whole-stage codegen over 92 columns is 3x this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One batch of an incremental job generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Column names can come from producers, so any ${...} in them must not be substituted.
    "spark.sql.variable.substitute": "false",
    # Capturing a call site per expression dominates planning time for 92-column projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Streams keep state per card, payment or document, which outgrows executor heaps at cluster scale.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOCAL_FS_CONF = {
    # Listing local files is faster in a single thread than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # Without its native library, Hadoop spawns a process for every local file it creates or
    # renames. These settings avoid the checksum files and the renames.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
_MIN_LISTING_TASKS = 32


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's default config. The master comes from ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    return SparkSession.builder.appName("millrace").config(map=conf).getOrCreate()


def build_local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for the given number of cores."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **_LOCAL_FS_CONF,
            **(extra_conf or {}),
        }
    )


def apply_table_tuning(spark: SparkSession) -> None:
    """Tune an existing session for wide, heavily partitioned tables.

    These settings don't affect results, and explicitly configured values are preserved.
    """
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    # By default Spark runs one listing task per partition directory whenever a table is read after a write.
    listing_tasks = max(2 * spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    tuning_conf = {
        method_limit_key: DEFAULT_SPARK_CONF[method_limit_key],
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    for key, value in tuning_conf.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/millrace/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "rows")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
