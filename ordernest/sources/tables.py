"""Read the source tables of the star schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.schemas import DATE_COLUMNS, SOURCE_TABLES
from ordernest.sources.delimited import scan_delimited


def table_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    base = f"{source_dir.rstrip('/')}/{name}"
    return base if fmt == "staged" else f"{base}.{fmt}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One table stored as ``<source_dir>/<name>.<fmt>``.

    A source table is read under its declared schema, so no job is spent
    inferring it from file footers and a file with other types fails at the
    scan; other tables are read with the schema their files carry.

    ``fmt="csv"`` reads a source table's delivered ``;``-delimited file.
    ``fmt="staged"`` reads what :func:`ordernest.plans.staging.stage_source_files`
    wrote: its dates are typed, and are given as text like those of the other formats.
    """
    path = table_path(source_dir, name, fmt)
    if fmt == "csv" and name in SOURCE_TABLES:
        return scan_delimited(spark, path, SOURCE_TABLES[name])
    if fmt == "staged":
        dates = DATE_COLUMNS.get(name, [])
        schema = T.StructType([T.StructField(f.name, T.DateType() if f.name in dates else f.dataType)
                               for f in SOURCE_TABLES[name].fields])
        typed = spark.read.schema(schema).parquet(path)
        return typed.withColumns({c: F.col(c).cast("string") for c in dates}) if dates else typed
    reader = spark.read.format(fmt)
    if name in SOURCE_TABLES:
        reader = reader.schema(SOURCE_TABLES[name])
    return reader.load(path)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over at least ``min_partitions`` tasks (default: the
    cluster's cores) when its files yield fewer splits - a single large row
    group is read by one task - so the joins after it run in parallel.

    A scan that already has enough splits, as any large table has, is
    returned unchanged and gains no exchange.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df  # no split count available (a remote session): read as planned
    if splits >= target:
        return df
    return df.repartition(target)


# Tables large enough to be worth spreading when their files are few.
FACT_TABLES = {"dss_order", "dss_lineitem"}


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str], fmt: str = "parquet",
                spread_facts: bool = True) -> dict[str, DataFrame]:
    """Tables by name; large tables with too few splits are spread (see :func:`spread`)."""
    out = {}
    for n in names:
        df = read_table(spark, source_dir, n, fmt)
        out[n] = spread(df) if spread_facts and n in FACT_TABLES else df
    return out


def load_star_schema(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The eight source tables under one folder, by table name."""
    return read_tables(spark, source_dir, SOURCE_TABLES, fmt)
