"""Where jobs keep the tables they write, and how they write them."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the session's checkpoint folder.

    On a cluster spark.checkpoint.dir names storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder of its own, which
    is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_SETTING, None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written to a new folder under the work root and read back."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job needs only while it runs: `with Scratch(spark) as scratch: ...`.

    They are written to new folders under the work root, which are removed at the end. What
    is derived from them must be written by then.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self._paths = spark, []

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """df written to a new folder and read back."""
        path = fresh_folder(self.spark, name)
        self._paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        for path in self._paths:
            remove_folder(self.spark, path)


def publish_view(df: DataFrame, layer: str, name: str) -> str:
    """Make df queryable from Spark SQL as the temporary view <layer>_<name>.

    Nothing is stored; the view is resolved again by every query that reads it.
    """
    view = f"{layer}_{name}"
    df.createOrReplaceTempView(view)
    return view


def empty_relation(spark: SparkSession, schema) -> DataFrame:
    """A typed relation with no rows, e.g. the mart before its first refresh."""
    return spark.createDataFrame([], schema)


def balanced(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    The rebalance hint lets adaptive execution merge small groups (few files per
    partition) and split an oversized partition over several tasks, so a month holding
    a large share of the rows is never written by a single task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write df as the whole new content of the Parquet table at path."""
    writer = balanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Overwrite only the partitions present in df; all other partitions stay as they are."""
    (
        balanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop's Path, and the file system it belongs to: any that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, files = _file_system(spark, path)
    return files.exists(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made in the same run."""
    where, files = _file_system(spark, path)
    files.delete(where, True)


def subfolders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Names of the folders under parent that match a glob pattern, in order."""
    where, files = _file_system(spark, os.path.join(parent, pattern))
    return sorted(f.getPath().getName() for f in files.globStatus(where) or [])


def committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Names of the folders under parent whose write has been committed, in order.

    Spark puts a _SUCCESS file into a folder only when the whole write is complete, so
    what a crash left half-written is not listed.
    """
    where, files = _file_system(spark, os.path.join(parent, "*", "_SUCCESS"))
    return sorted(f.getPath().getParent().getName() for f in files.globStatus(where) or [])
