"""Structured Streaming jobs over line-item and order files as they arrive.

Each job reads new files of a folder in arrival order (``maxFilesPerTrigger``
files per micro-batch), keeps its progress and state in a checkpoint folder
and merges every micro-batch into a keyed table (see
:mod:`ordernest.streaming.keyed_table`). Restarting a job with the same
checkpoint resumes after the last committed batch; a batch that was running
when the job stopped is replayed, and the idempotent merge makes the replay
harmless. With ``once=True`` a job processes what has arrived and returns the
result table; with ``once=False`` it keeps running, starting a micro-batch
every ``interval``, and returns the running ``StreamingQuery``.

Aggregations run as Spark's stateful streaming aggregation in update mode:
only the keys a batch changes are emitted and merged. Their state is keyed by
day or by supplier, so it is bounded by the calendar or the supplier count
and needs no watermark; rows arriving far out of date order are still
counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordernest.functions.dates import delivery_delay, parse_date
from ordernest.plans.sqltext import ymd
from ordernest.schemas import LINEITEM, ORDER
from ordernest.session import input_bytes, scratch_path
from ordernest.streaming.keyed_table import (
    BUCKET, DEFAULT_BUCKETS, bucket_of, buckets_for, merge_buckets, read_keyed_table, upsert, write_buckets,
)

LINE_ID = ["_file", "_row"]
# When a row arrived: its file's time, then the file, then the place in it.
ARRIVAL = ["_arrived", *LINE_ID]
# Files a micro-batch takes at most; the next batch goes on with the rest.
FILES_PER_BATCH = 1000
# Micro-batches whose order keys share files.
MERGED_BATCHES = 16


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its result table.

    ``buckets`` is the number of parts that the table is kept in; see
    :func:`ordernest.streaming.keyed_table.buckets_for`.
    """

    checkpoint: str
    table: str
    buckets: int = DEFAULT_BUCKETS

    @classmethod
    def fresh(cls, spark: SparkSession, name: str, source_dir: str | None = None) -> StreamPaths:
        """New folders for one run of job ``name``; the files of ``source_dir`` set the number of buckets."""
        root = scratch_path(spark, name)
        buckets = buckets_for(input_bytes(spark, source_dir)) if source_dir else DEFAULT_BUCKETS
        return cls(checkpoint=f"{root}/checkpoint", table=f"{root}/table", buckets=buckets)


def read_file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Rows of the ``<table>*.parquet`` files of ``folder`` as a stream, oldest file first.
    A folder of that name counts with all its files, whatever they are called.

    Each row carries its file and row position (``_file``, ``_row``), which
    identify it across replays, and the time of its file (``_arrived``).
    """
    schema = {"dss_lineitem": LINEITEM, "dss_order": ORDER}[table]
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
    )
    return stream.select("*", F.col("_metadata.file_modification_time").alias("_arrived"),
                         F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_row"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _result(spark: SparkSession, paths: StreamPaths, schema: StructType) -> DataFrame:
    """The result table; without rows, if none has arrived."""
    table = read_keyed_table(spark, paths.table)
    return spark.createDataFrame([], schema) if table is None else table


def _start(stream: DataFrame, sink, paths: StreamPaths, mode: str, once: bool,
           interval: str = "1 minute") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def late_lines_by_receipt_day(spark: SparkSession, folder: str, paths: StreamPaths,
                              files_per_batch: int = FILES_PER_BATCH, once: bool = True,
        interval: str = "1 minute") -> DataFrame | StreamingQuery:
    """Keep ``receipt_day, lines, late_lines`` up to date as line-item files arrive."""
    lines = read_file_stream(spark, folder, "dss_lineitem", files_per_batch)
    counts = lines.groupBy(parse_date("l_receiptdate").alias("receipt_day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(parse_date("l_commitdate") < parse_date("l_receiptdate"), F.lit(False)).cast("long"))
        .alias("late_lines"))
    query = _start(counts, lambda df, _: upsert(df, paths.table, ["receipt_day"], paths.buckets), paths, "update", once, interval)
    if not once:
        return query
    _run(query)
    return _result(spark, paths, counts.schema)


def supplier_delay_totals(spark: SparkSession, folder: str, paths: StreamPaths,
                          files_per_batch: int = FILES_PER_BATCH, once: bool = True,
        interval: str = "1 minute") -> DataFrame | StreamingQuery:
    """Keep ``suppkey, lines, late_lines, total_delay`` up to date as line-item files arrive."""
    lines = read_file_stream(spark, folder, "dss_lineitem", files_per_batch).where(F.col("suppkey").isNotNull())
    commit, receipt = parse_date("l_commitdate"), parse_date("l_receiptdate")
    totals = lines.groupBy("suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(commit < receipt, F.lit(False)).cast("long")).alias("late_lines"),
        F.sum(delivery_delay(commit, receipt)).alias("total_delay"))
    query = _start(totals, lambda df, _: upsert(df, paths.table, ["suppkey"], paths.buckets), paths, "update", once, interval)
    if not once:
        return query
    _run(query)
    return _result(spark, paths, totals.schema)


def order_upserts(spark: SparkSession, folder: str, paths: StreamPaths,
                  files_per_batch: int = FILES_PER_BATCH, once: bool = True,
        interval: str = "1 minute") -> DataFrame | StreamingQuery:
    """Merge streamed order rows into a table keyed by ``orderkey``; a re-sent
    or corrected order replaces the earlier version, also within a file."""
    orders = read_file_stream(spark, folder, "dss_order", files_per_batch)
    typed = orders.withColumn("orderdate", parse_date("orderdate"))
    query = _start(typed, lambda df, _: upsert(df, paths.table, ["orderkey"], paths.buckets, ARRIVAL), paths, "append", once, interval)
    if not once:
        return query
    _run(query)
    return _result(spark, paths, typed.drop(*ARRIVAL).schema)


def quarantine_orphan_lines(spark: SparkSession, folder: str, paths: StreamPaths,
                            files_per_batch: int = FILES_PER_BATCH, once: bool = True,
        interval: str = "1 minute") -> DataFrame | StreamingQuery:
    """Divert streamed line items whose order has not arrived into a quarantine
    table, and release them when their order arrives later.

    Orders and lines come in as one stream, so each micro-batch sees both in
    one consistent step. The batch's order keys are recorded (see
    :func:`record_keys`); its lines are checked against the recorded keys of
    their buckets only; lines without a
    known order join the quarantine, keyed by file and row so a replay cannot
    add them twice; lines of orders in the batch leave it.
    """
    lines = read_file_stream(spark, folder, "dss_lineitem", files_per_batch)
    orders = read_file_stream(spark, folder, "dss_order", files_per_batch).select("orderkey")
    line_cols = [f.name for f in LINEITEM.fields]
    both = lines.select(F.lit(False).alias("_is_order"), *line_cols, *LINE_ID).unionByName(
        orders.select(F.lit(True).alias("_is_order"), "orderkey"), allowMissingColumns=True)
    seen = f"{paths.table}_order_keys"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_keys = batch.where("_is_order").select("orderkey").distinct()
        record_keys(new_keys, seen, batch_id, paths.buckets)
        new_lines = batch.where(~F.col("_is_order")).select(*line_cols, *LINE_ID)
        # only the buckets of this batch's lines are read back (at most paths.buckets values)
        buckets = [r[0] for r in new_lines.select(bucket_of(["orderkey"], paths.buckets)).distinct().collect()]
        known = (_order_keys(spark, seen).where(F.col(BUCKET).isin(buckets) & (F.col("_batch") <= batch_id))
                 .select("orderkey").distinct())
        orphans = new_lines.join(known, "orderkey", "left_anti")
        current = spark.read.parquet(paths.table) if _has_table(spark, paths.table) else None
        merged = merge_buckets(current, orphans, new_keys, LINE_ID, ["orderkey"], paths.buckets)
        write_buckets(merged, paths.table)
        batch.unpersist()

    query = _start(both, merge, paths, "append", once, interval)
    if not once:
        return query
    _run(query)
    return _result(spark, paths, LINEITEM).select(*line_cols)


def record_keys(new_keys: DataFrame, path: str, batch_id: int, buckets: int) -> None:
    """Add a micro-batch's order keys to those recorded at ``path``.

    Keys are kept by bucket and by run of ``MERGED_BATCHES`` batches. A batch
    rewrites only its own run's part of the buckets it touches, so neither the
    files nor the work per batch grow with all that came before, and a replayed
    batch changes nothing.
    """
    first = batch_id - batch_id % MERGED_BATCHES
    added = new_keys.select("orderkey", bucket_of(["orderkey"], buckets).alias(BUCKET))
    recorded = _order_keys(new_keys.sparkSession, path).where(F.col("_batch") == first).select("orderkey", BUCKET)
    touched = recorded.join(F.broadcast(added.select(BUCKET).distinct()), BUCKET, "left_semi")  # one row per bucket
    merged = added.unionByName(touched).distinct().withColumn("_batch", F.lit(first)).checkpoint(eager=True)
    (merged.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET, "_batch").parquet(path))


def _order_keys(spark: SparkSession, path: str) -> DataFrame:
    """Order keys recorded so far (none before the first batch with orders)."""
    schema = f"orderkey bigint, {BUCKET} int, _batch int"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _has_table(spark: SparkSession, path: str) -> bool:
    return read_keyed_table(spark, path) is not None


def stream_late_lines_by_receipt_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the receipt-day stream over the line-item files of ``source_dir`` to the end."""
    return late_lines_by_receipt_day(spark, source_dir, StreamPaths.fresh(spark, "late_lines_by_receipt_day", source_dir))


def stream_supplier_delay_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the supplier-totals stream over the line-item files of ``source_dir`` to the end."""
    return supplier_delay_totals(spark, source_dir, StreamPaths.fresh(spark, "supplier_delay_totals", source_dir))


def stream_order_upserts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the order upsert stream over the order files of ``source_dir`` to the end."""
    return order_upserts(spark, source_dir, StreamPaths.fresh(spark, "order_upserts", source_dir))


def stream_quarantine_orphan_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the orphan-line quarantine stream over the files of ``source_dir`` to the end."""
    return quarantine_orphan_lines(spark, source_dir, StreamPaths.fresh(spark, "quarantine_orphan_lines", source_dir))


_LATE = f"(CASE WHEN {ymd('l_commitdate')} < {ymd('l_receiptdate')} THEN 1 ELSE 0 END)"

STREAM_LATE_LINES_BY_RECEIPT_DAY_SQL = f"""
SELECT {ymd('l_receiptdate')} AS receipt_day, count(*) AS lines, sum({_LATE}) AS late_lines
FROM dss_lineitem GROUP BY 1
"""

STREAM_SUPPLIER_DELAY_TOTALS_SQL = f"""
SELECT suppkey, count(*) AS lines, sum({_LATE}) AS late_lines,
       sum(datediff('day', {ymd('l_receiptdate')}, {ymd('l_commitdate')})) AS total_delay
FROM dss_lineitem WHERE suppkey IS NOT NULL GROUP BY 1
"""

STREAM_QUARANTINE_ORPHAN_LINES_SQL = """
SELECT * FROM dss_lineitem WHERE orderkey NOT IN (SELECT orderkey FROM dss_order WHERE orderkey IS NOT NULL)
"""
