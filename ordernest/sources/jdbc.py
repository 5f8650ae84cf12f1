"""Extract source tables straight from a relational database over JDBC.

The read is split into ``num_partitions`` range queries on a numeric column, so
each task pulls one slice in parallel; filters written as DataFrame predicates
(equality, ranges) are pushed into each slice's ``WHERE`` clause. Credentials
come from the caller, never from this module.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` over JDBC, in parallel slices when a partition column is given.

    The bounds only decide how the key range is cut; rows outside them are still
    read, by the first and last slice.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("partitioned reads need lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def extract_orders(
    spark: SparkSession,
    url: str,
    table: str = "dss_order",
    properties: dict[str, str] | None = None,
    since: dt.date | str | None = None,
    custkey: int | None = None,
    date_column: str = "orderdate",
    key_range: tuple[int, int] | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Orders extracted from the database, optionally only one customer's and/or
    only those dated on or after ``since``.

    Both predicates are plain comparisons on columns of the source table, so
    Spark sends them to the database rather than filtering after transfer
    (``explain()`` lists them under ``PushedFilters``). The date column must be
    a DATE column in the database for the range to push down.
    """
    lo, hi = key_range if key_range is not None else (None, None)
    df = scan_jdbc(
        spark, url, table, properties,
        partition_column="orderkey" if key_range is not None else None,
        lower_bound=lo, upper_bound=hi, num_partitions=num_partitions if key_range is not None else None,
    )
    if custkey is not None:
        df = df.where(F.col("custkey") == F.lit(custkey))
    if since is not None:
        cutoff = F.lit(since).cast("date") if isinstance(since, str) else F.lit(since)
        df = df.where(F.col(date_column) >= cutoff)
    return df
