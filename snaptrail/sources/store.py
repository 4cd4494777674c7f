"""Parquet tables written by jobs, and reading them back with their schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snaptrail.session import work_root


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite",
                dynamic: bool = False, gather: bool = True) -> None:
    """Write ``df`` as Parquet. ``dynamic`` replaces only the partitions present
    in ``df`` (idempotent per partition), which is how runs append. Without
    ``gather`` rows stay in their tasks, for data where each has few partitions."""
    if partition_by and gather:
        # Rows of a partition meet first, so that not every task writes a file for each.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the writer's schema and column order
    (partition columns keep their types, e.g. ``timestamp_ntz``)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file through the cluster file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stored(df: DataFrame, purpose: str = "metadata") -> DataFrame:
    """``df`` written to a fresh folder under the cluster's shared one and read back.

    Later uses read the files instead of computing ``df`` again. Spark knows their
    size, and so broadcasts the table in a join only where it is small enough."""
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return read_back(df.sparkSession, path, df)
