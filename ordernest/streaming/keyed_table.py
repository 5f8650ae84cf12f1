"""Keyed Parquet tables maintained by micro-batches.

A keyed table is Parquet partitioned by a hash bucket of its key. Merging a
micro-batch rewrites only the buckets the batch touches: the rows of those
buckets whose key the batch does not carry are kept, the batch's rows are
added, and the buckets are replaced with a dynamic partition overwrite. The
merged buckets are checkpointed (reliably, in the cluster's checkpoint folder)
before the overwrite, so the write never reads the files it replaces.

Merging is idempotent - applying the same batch twice gives the same table -
so a micro-batch replayed after a failure neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.operators.joins import first_per_key

BUCKET = "_bucket"
# Marker rows keep emptied buckets in the overwrite; readers skip them.
MARKER = "_marker"
DEFAULT_BUCKETS = 64
# A batch that touches every bucket rewrites the table, one task or more per
# bucket, so large tables get more buckets.
TARGET_BUCKET_BYTES = 512 * 1024 * 1024
MAX_BUCKETS = 10_000


def buckets_for(table_bytes: int) -> int:
    """The number of buckets for a table expected to grow to ``table_bytes``.
    It stays the same for the life of the table."""
    return min(MAX_BUCKETS, max(DEFAULT_BUCKETS, -(-table_bytes // TARGET_BUCKET_BYTES)))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a committed bucket exists (a dynamic overwrite moves buckets in
    only when its job commits)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path, f"{BUCKET}=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def bucket_of(keys: Sequence[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a keyed table (without its bookkeeping columns), or
    None if nothing has been written yet."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).where(~F.col(MARKER)).drop(BUCKET, MARKER)


def merge_buckets(current: DataFrame | None, incoming: DataFrame, removed_keys: DataFrame | None,
                  keys: Sequence[str], bucket_keys: Sequence[str], buckets: int) -> DataFrame:
    """The new contents of the buckets touched by ``incoming`` or ``removed_keys``.

    Rows of ``current`` in those buckets survive unless their ``keys`` occur in
    ``incoming`` (replaced) or their ``bucket_keys`` occur in ``removed_keys``
    (deleted). Every touched bucket also gets one marker row, so a bucket
    emptied by deletions is still rewritten. ``buckets`` must be the number that
    ``current`` was written with; another one fails the merge.
    """
    incoming = incoming.withColumn(BUCKET, bucket_of(bucket_keys, buckets)).withColumn(MARKER, F.lit(False))
    touched = incoming.select(BUCKET)
    if removed_keys is not None:
        removed_keys = removed_keys.select(*bucket_keys).distinct()
        touched = touched.unionByName(removed_keys.select(bucket_of(bucket_keys, buckets).alias(BUCKET)))
    touched = touched.distinct()
    markers = touched.withColumn(MARKER, F.lit(True))
    if current is None:
        return incoming.unionByName(markers, allowMissingColumns=True)
    kept = current.where(~F.col(MARKER)).join(F.broadcast(touched), BUCKET, "left_semi")
    kept = kept.withColumn(BUCKET, F.when(F.col(BUCKET) == bucket_of(bucket_keys, buckets), F.col(BUCKET)).otherwise(
        F.raise_error(F.lit(f"the table was not written with {buckets} buckets")).cast("int")))
    kept = kept.join(incoming.select(*keys), list(keys), "left_anti")
    if removed_keys is not None:
        kept = kept.join(removed_keys, list(bucket_keys), "left_anti")
    return kept.unionByName(incoming).unionByName(markers, allowMissingColumns=True)


def write_buckets(merged: DataFrame, path: str) -> None:
    """Replace the buckets present in ``merged`` at ``path``; others stay.

    Rows are clustered by bucket first, so a bucket gets few files per batch;
    adaptive execution splits a large bucket over several tasks.
    """
    stable = merged.checkpoint(eager=True)
    (stable.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))


def upsert(batch: DataFrame, path: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS,
           latest_by: Sequence[str] = ()) -> None:
    """Merge ``batch`` into the keyed table at ``path``: a row whose key is
    present replaces that row, others are inserted. Several batch rows with one
    key are cut to one: the last by the ``latest_by`` columns, which are not
    stored, or without them the first by all columns."""
    spark = batch.sparkSession
    latest = [F.col(c).desc_nulls_last() for c in latest_by] or None
    incoming = first_per_key(batch, list(keys), latest).drop(*latest_by)
    current = spark.read.parquet(path) if _exists(spark, path) else None
    write_buckets(merge_buckets(current, incoming, None, keys, keys, buckets), path)
