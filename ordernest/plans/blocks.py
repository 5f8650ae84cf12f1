"""The pipeline's building blocks, each run on its own over the source tables.

These jobs expose one operator at a time - a projection, a lookup, a first-match
join, a nesting, a co-group, a date expression, a writer - over whole tables, so
each can be checked, timed and reused apart from the full load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.functions.columns import composite_key
from ordernest.functions.dates import delivery_delay, parse_date
from ordernest.operators.conform import conform_schema
from ordernest.operators.joins import cogroup, left_join_first, nest_join
from ordernest.operators.projections import rebalance
from ordernest.plans.enrich import line_items, orders_enriched
from ordernest.plans.nested import nested_orders
from ordernest.plans.sqltext import ymd
from ordernest.schemas import SOURCE_TABLES, WAREHOUSE_ORDER
from ordernest.session import scratch_path
from ordernest.sinks import write_partitioned, write_table, write_text
from ordernest.sources.tables import load_star_schema, read_table, read_tables


def load_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of each of the eight source tables as loaded."""
    tables = load_star_schema(spark, source_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"))
        for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def conform_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order table typed against the warehouse's declared order schema
    (order key and total as floating point, order date as a date)."""
    return conform_schema(read_table(spark, source_dir, "dss_order"), WAREHOUSE_ORDER)


def project_rename_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line items with their fields renamed, dates parsed and delay derived."""
    return line_items(read_table(spark, source_dir, "dss_lineitem"))


def rebalance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line items spread evenly over tasks; the rows are unchanged."""
    return rebalance(read_table(spark, source_dir, "dss_lineitem"))


def left_join_composite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line item with the available quantity and cost of one part-supplier
    offer for its (partkey, suppkey); NULLs when there is none."""
    t = read_tables(spark, source_dir, ["dss_lineitem", "dss_partsupp"])
    lines = t["dss_lineitem"].select("orderkey", "l_linenumber", "partkey", "suppkey")
    offers = t["dss_partsupp"].select("partkey", "suppkey", "availqty", "supplycost")
    return left_join_first(lines, offers, ["partkey", "suppkey"], keep_key=True)


def nest_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order row with the array of its raw line-item rows."""
    t = read_tables(spark, source_dir, ["dss_order", "dss_lineitem"])
    return nest_join(t["dss_order"], t["dss_lineitem"], "orderkey", "items")


def cogroup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order key in either table: its order rows and its line-item rows."""
    t = read_tables(spark, source_dir, ["dss_order", "dss_lineitem"])
    return cogroup({"orders": t["dss_order"], "lines": t["dss_lineitem"]}, "orderkey")


def parse_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three line-item dates parsed from their text."""
    li = read_table(spark, source_dir, "dss_lineitem")
    return li.select("orderkey", "l_linenumber", parse_date("l_shipdate").alias("shipdate"),
                     parse_date("l_commitdate").alias("commitdate"), parse_date("l_receiptdate").alias("receiptdate"))


def delivery_delay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commit minus receipt date, in days, for every line item."""
    li = read_table(spark, source_dir, "dss_lineitem")
    return li.select("orderkey", "l_linenumber",
                     delivery_delay(parse_date("l_commitdate"), parse_date("l_receiptdate")).alias("delay"))


def composite_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``partkey|suppkey`` text key of every line item (NULL if either is NULL)."""
    li = read_table(spark, source_dir, "dss_lineitem")
    return li.select("orderkey", "l_linenumber", composite_key("partkey", "suppkey").alias("ckey"))


def write_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nested order table to a new table folder and read it back."""
    path = scratch_path(spark, "nested_orders_table")
    write_table(nested_orders(load_star_schema(spark, source_dir)), path=path)
    return spark.read.parquet(path)


def write_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the nested order table as JSON Lines and return the lines."""
    path = scratch_path(spark, "nested_orders_text")
    write_text(nested_orders(load_star_schema(spark, source_dir)), path)
    return spark.read.text(path)


def write_partitioned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched orders partitioned by order day and read them back."""
    t = read_tables(spark, source_dir, ["dss_order", "dss_customer", "dss_nation", "dss_region"])
    path = scratch_path(spark, "orders_by_day")
    write_partitioned(orders_enriched(t["dss_order"], t["dss_customer"], t["dss_nation"], t["dss_region"]), path)
    return spark.read.parquet(path)


LOAD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, {len(s.fields)} AS columns FROM {n}"
    for n, s in SOURCE_TABLES.items())

PROJECT_RENAME_SQL = f"""
SELECT orderkey, partkey, suppkey, l_linenumber AS linenumber, l_quantity AS quantity,
       l_extendedprice AS extendedprice, l_discount AS discount, l_tax AS tax, l_returnflag AS returnflag,
       l_linestatus AS linestatus, {ymd('l_shipdate')} AS shipdate, {ymd('l_commitdate')} AS commitdate,
       {ymd('l_receiptdate')} AS receiptdate,
       CAST(datediff('day', {ymd('l_receiptdate')}, {ymd('l_commitdate')}) AS BIGINT) AS delay,
       l_shipinstruct AS shipinstruct, l_shipmode AS shipmode
FROM dss_lineitem
"""

REBALANCE_SQL = "SELECT * FROM dss_lineitem"

LEFT_JOIN_COMPOSITE_SQL = """
WITH offers AS (
  SELECT * FROM (SELECT partkey, suppkey, availqty, supplycost,
      row_number() OVER (PARTITION BY partkey, suppkey ORDER BY availqty NULLS FIRST, supplycost NULLS FIRST) AS rn
    FROM dss_partsupp) WHERE rn = 1)
SELECT l.orderkey, l.l_linenumber, l.partkey, l.suppkey, o.availqty, o.supplycost
FROM dss_lineitem l LEFT JOIN offers o ON l.partkey = o.partkey AND l.suppkey = o.suppkey
"""

PARSE_DATE_SQL = f"""
SELECT orderkey, l_linenumber, {ymd('l_shipdate')} AS shipdate, {ymd('l_commitdate')} AS commitdate,
       {ymd('l_receiptdate')} AS receiptdate
FROM dss_lineitem
"""

DELIVERY_DELAY_SQL = f"""
SELECT orderkey, l_linenumber,
       CAST(datediff('day', {ymd('l_receiptdate')}, {ymd('l_commitdate')}) AS BIGINT) AS delay
FROM dss_lineitem
"""

COMPOSITE_KEY_SQL = """
SELECT orderkey, l_linenumber, CAST(partkey AS VARCHAR) || '|' || CAST(suppkey AS VARCHAR) AS ckey
FROM dss_lineitem
"""
