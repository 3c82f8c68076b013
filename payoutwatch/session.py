"""Session-level helpers: shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from measured sizes, splits
# skewed join partitions and coalesces small shuffle partitions.  Lookup tables (types,
# metric definitions, rule parameters) are joined without hints: Spark broadcasts a side
# only when its measured size is under spark.sql.autoBroadcastJoinThreshold, at planning
# time from file sizes and again at run time from actual shuffle sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Falls back to the SQL warehouse folder, which suits a single machine; a cluster must
    name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the configured shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/payoutwatch-rdd")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder of this library."""
    return "/".join([checkpoint_root(spark), "payoutwatch", *parts])


def dataset_tag(tables_dir: str | Mapping[str, str]) -> str:
    """A short stable tag for the input tables, so stores of different data never mix."""
    if isinstance(tables_dir, str):
        located = _located(tables_dir)
    else:
        located = "\n".join(
            f"{name}={_located(place) if '/' in place else place}" for name, place in sorted(tables_dir.items())
        )
    return hashlib.sha1(located.encode()).hexdigest()[:12]


def _located(path: str) -> str:
    return (path if re.match(r"[a-zA-Z][\w+.-]*:/", path) else os.path.abspath(path)).rstrip("/")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared work folder."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute once and cut lineage with a reliable checkpoint in the shared folder.

    A lost executor then re-reads the checkpoint instead of recomputing the plan, and
    several writes fed by one result see exactly the same rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write once as Parquet to the shared work folder and read back.

    Unlike ``materialize`` it computes the plan a single time and stores columns, which
    suits large results read by several later steps.  The files stay until the owner of
    the folder clears it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    release_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now.

    Spark deletes them once its driver's garbage collection finds that nothing refers to
    them.  A driver with memory to spare rarely collects, so they would pile up on disk.
    """
    spark._jvm.System.gc()


@contextmanager
def scratch(df: DataFrame, name: str = "scratch") -> Iterator[DataFrame]:
    """As ``staged``, for a table that nothing reads after the block: its files go then.

    Results that outlive the block must be written before it ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        release_shuffles(spark)


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Tables directly under a folder whose writing came to its end."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or ())
