"""A small but complete delivery for development: some orders with everything they refer to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.operators.joins import aggregate_by_key
from ordernest.schemas import SOURCE_TABLES
from ordernest.session import scratch_path, stored
from ordernest.sources.delimited import scan_delimited, write_delimited
from ordernest.sources.tables import load_star_schema

FRACTION = 0.01
# A table of the drop gets one file for each so many rows.
ROWS_PER_FILE = 5_000_000


def development_drop(tables: dict[str, DataFrame], fraction: float = FRACTION, seed: int = 0) -> dict[str, DataFrame]:
    """The source tables cut down to a random ``fraction`` of the order keys.

    An order key is kept with all its rows and lines or not at all, chosen by a hash of the
    key and ``seed``. Customers, parts, suppliers and offers are kept if a kept order or line
    names them; nations and regions are kept whole. NULL keys refer to nothing.
    """
    chosen = F.pmod(F.xxhash64("orderkey", F.lit(seed)), F.lit(1 << 53)) < int(fraction * (1 << 53))
    orders = tables["dss_order"].where(chosen)
    lines = tables["dss_lineitem"].where(chosen).join(aggregate_by_key(orders, "orderkey"), "orderkey", "left_semi")
    drop = dict(tables) | {"dss_order": stored(orders, "orders"), "dss_lineitem": stored(lines.select(*tables["dss_lineitem"].columns), "lines")}
    for name, source, keys in (
        ("dss_customer", "dss_order", ["custkey"]), ("dss_part", "dss_lineitem", ["partkey"]),
        ("dss_supplier", "dss_lineitem", ["suppkey"]), ("dss_partsupp", "dss_lineitem", ["partkey", "suppkey"]),
    ):
        named = aggregate_by_key(drop[source], keys)
        drop[name] = tables[name].join(named, keys, "left_semi").select(*tables[name].columns)
    return drop


def export_development_drop(tables: dict[str, DataFrame], output_dir: str, fraction: float = FRACTION, seed: int = 0) -> None:
    """Write :func:`development_drop` as delimited files, ``<output_dir>/<table>.csv``, which must not exist yet.

    Each file has a header line. Only a table of more than ``ROWS_PER_FILE`` rows gets several."""
    for name, df in development_drop(tables, fraction, seed).items():
        df = stored(df, name)
        write_delimited(df.repartition(-(-df.count() // ROWS_PER_FILE) or 1), f"{output_dir.rstrip('/')}/{name}.csv")


def count_rows_per_key(spark: SparkSession, drop_dir: str) -> DataFrame:
    """``table_name, key_value, row_count`` of a drop of delimited files, by each table's first column."""
    counts = []
    for name, schema in SOURCE_TABLES.items():
        rows = scan_delimited(spark, f"{drop_dir}/{name}.csv", schema)
        counts.append(rows.groupBy(F.col(schema.names[0]).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "key_value", "row_count"))
    return reduce(DataFrame.unionByName, counts)


def export_development_drop_job(spark: SparkSession, source_dir: str, fraction: float = FRACTION) -> DataFrame:
    """Export a drop beside the checkpoints and list what it holds."""
    drop_dir = scratch_path(spark, "development_drop")
    export_development_drop(load_star_schema(spark, source_dir), drop_dir, fraction)
    return count_rows_per_key(spark, drop_dir)
