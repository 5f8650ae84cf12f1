"""Session helpers: recommended runtime settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings the jobs are planned for. All of them can be changed on a
# live session, so a job can apply them to a session it did not create.
RECOMMENDED_SQL_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, turn joins whose
    # measured side is small into broadcast joins, split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join on (partkey, suppkey) reuse a partitioning on partkey alone, so
    # line items cross one exchange for the part and part-supplier joins.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Date arithmetic and datetime rendering must not depend on the host zone.
    "spark.sql.session.timeZone": "UTC",
    # Only replace the partitions a write touches (used by keyed upserts).
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state in RocksDB (off the JVM heap), checkpointed as changelogs.
    # Applies to streams started from a new checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_SQL_CONF` to ``spark`` and return it."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    master: str = "local[*]",
    app_name: str = "ordernest",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, ``spark-submit`` supplies the master and resources; this
    helper is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


# Bytes of input per shuffle partition the jobs are sized for, and the most
# partitions a shuffle gets (map tasks x partitions is the number of shuffle
# blocks, which must stay manageable).
TARGET_PARTITION_BYTES = 512 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 50_000


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (from the file system, no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def size_shuffle_partitions(spark: SparkSession, total_bytes: int,
                            target_bytes: int = TARGET_PARTITION_BYTES,
                            max_partitions: int = MAX_SHUFFLE_PARTITIONS) -> int:
    """Set ``spark.sql.shuffle.partitions`` so that shuffling ``total_bytes``
    gives partitions of about ``target_bytes``, at least the cluster's cores
    and at most ``max_partitions``. Adaptive execution coalesces partitions
    that turn out small and splits skewed ones, but it never raises the
    count, so the starting number has to come from the input size: 100 TB
    gets the cap of 50,000 partitions (about 2 GB of input each, which sorts
    and aggregates spill). Returns the number set.
    """
    cores = spark.sparkContext.defaultParallelism
    partitions = max(cores, min(max_partitions, -(-total_bytes // target_bytes)))
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or from the directory already set on the
    SparkContext. Jobs never invent one: on a cluster a machine-local folder
    would be lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/ordernest/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Like ``checkpoint()`` it cuts the lineage and survives lost executors, but
    it computes ``df`` in one job and later reads fetch only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
