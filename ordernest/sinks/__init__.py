"""Table writers.

A Spark overwrite deletes the old data before the new data is committed, so a
failed overwrite would leave nothing behind. :func:`write_table` therefore
writes the new version beside the current one and switches only after the
write succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def write_table(
    df: DataFrame,
    path: str | None = None,
    table: str | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    compression: str | None = None,
) -> None:
    """Create the table if needed and replace its contents with ``df``.

    With ``table`` the result is saved in the catalog (``saveAsTable``); with
    ``path`` it is written to ``path`` through a staging folder: the data is
    written to a staging folder beside ``path``; only when that succeeded is
    the current version moved aside to ``<path>.previous-<id>`` (kept for
    rollback, never deleted here) and the staging folder renamed to ``path``.
    On object stores the renames are copies, so the switch is not atomic there.
    ``compression`` names the codec of the files (default: the format's own).
    """
    if (path is None) == (table is None):
        raise ValueError("give exactly one of path and table")
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    if table is not None:
        writer.saveAsTable(table)
        return
    spark = df.sparkSession
    stamp = uuid.uuid4().hex
    staging, previous = f"{path}.staging-{stamp}", f"{path}.previous-{stamp}"
    writer.save(staging)
    fs, target, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    if fs.exists(target) and not fs.rename(target, jvm.org.apache.hadoop.fs.Path(previous)):
        raise OSError(f"could not move {path} aside to {previous}")
    if not fs.rename(staged, target):
        raise OSError(f"could not move {staging} to {path}")


def write_text(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one nested record per line as JSON Lines (NULL fields omitted),
    replacing the table at ``path`` as :func:`write_table` does. Every record repeats
    the field names, so the files are compressed; ``none`` leaves them plain."""
    write_table(df, path=path, fmt="json", compression=compression)


def write_partitioned(df: DataFrame, path: str, column: str | list[str] = "orderdate", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by the values of ``column``, one or more (one folder per day
    for a date column), so filters on it skip whole folders.

    Rows are first clustered by the partition column, so each task writes few
    files instead of one per partition value it happens to hold. Adaptive execution
    splits a value with much data over several tasks and files. The table at
    ``path`` is replaced as :func:`write_table` does.
    """
    columns = [column] if isinstance(column, str) else list(column)
    write_table(df.hint("rebalance", *[F.col(c) for c in columns]), path=path, fmt=fmt, partition_by=columns)


def stage_partitions(df: DataFrame, path: str, column: str) -> str:
    """Write ``df`` beside the table at ``path``, one folder per value of ``column``, and
    return where; :func:`publish_partitions` moves the folders into the table.

    Rows are written where they are: cluster ``df`` by ``column`` before.
    """
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    df.write.partitionBy(column).parquet(staging)
    return staging


def publish_partitions(spark: SparkSession, staging: str, path: str) -> None:
    """Move staged partitions into the table at ``path``; its other partitions stay untouched.

    No data is written again. Partitions that are replaced are moved aside to
    ``<path>.previous-<id>`` first (kept for rollback, never deleted here). After a failure
    the same call moves what is left.
    """
    fs, target, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)

    def move(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"could not move {source} to {destination}")

    if not fs.exists(target):
        move(staged, target)
        return
    if not fs.exists(staged):
        return  # it became the table itself in an earlier call
    previous = jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{staging.rsplit('-', 1)[-1]}")
    for found in fs.listStatus(staged):
        if found.isDirectory():
            name = found.getPath().getName()
            current = jvm.org.apache.hadoop.fs.Path(target, name)
            if fs.exists(current):
                fs.mkdirs(previous)
                move(current, jvm.org.apache.hadoop.fs.Path(previous, name))
            move(found.getPath(), current)
