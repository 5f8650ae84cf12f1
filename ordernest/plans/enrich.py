"""Enriched orders and enriched line items, the two halves of the nested table.

Both keep one output row per input row: dimension rows are cut to one row per
key before joining (deterministically, the smallest row), so a repeated
dimension key can never multiply facts. The line items meet part and
part-supplier on ``partkey`` back to back, so one exchange of the line items
serves both joins; the supplier join follows. Adaptive execution broadcasts
dimensions whose measured size is small and splits the partition of a
dominant supplier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.functions.dates import delivery_delay, parse_date_strict
from ordernest.operators.joins import left_join_first
from ordernest.plans.geo import customer_geo, supplier_geo
from ordernest.plans.sqltext import ymd
from ordernest.sources.tables import read_tables

ORDER_COLUMNS = [
    "orderkey", "orderstatus", "totalprice", "orderdate", "orderpriority", "shippriority",
    "customer_name", "customer_addres", "mktsegment", "customer_nation", "customer_region",
]

ITEM_COLUMNS = [
    "orderkey", "linenumber", "quantity", "extendedprice", "discount", "tax", "returnflag", "linestatus",
    "shipdate", "commitdate", "receiptdate", "delay", "shipinstruct", "shipmode",
    "product_name", "product_manufacture", "product_brand", "product_type", "product_size",
    "product_container", "retailprice",
    "supplier_name", "supplier_address", "supplier_nation", "supplier_region",
    "availqty", "supplycost",
]


def orders_enriched(order: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Orders with a parsed date and their buyer's name, address, segment,
    nation and region; ``custkey`` is dropped. Unknown or NULL customers give
    NULLs; a customer whose nation cannot be resolved fails the job."""
    orders = order.select(
        "orderkey", "custkey", "orderstatus", "totalprice",
        parse_date_strict("orderdate").alias("orderdate"), "orderpriority", "shippriority",
    )
    buyers = customer_geo(customer, nation, region)
    return left_join_first(orders, buyers, "custkey").select(*ORDER_COLUMNS)


def line_items(lineitem: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Line-item fields renamed without their prefix, dates parsed (invalid
    text fails the job) and ``delay`` derived; keys kept for the joins, and
    the columns in ``keep`` as they are."""
    commit = parse_date_strict("l_commitdate")
    receipt = parse_date_strict("l_receiptdate")
    return lineitem.select(
        "orderkey", "partkey", "suppkey",
        F.col("l_linenumber").alias("linenumber"), F.col("l_quantity").alias("quantity"),
        F.col("l_extendedprice").alias("extendedprice"), F.col("l_discount").alias("discount"),
        F.col("l_tax").alias("tax"), F.col("l_returnflag").alias("returnflag"),
        F.col("l_linestatus").alias("linestatus"),
        parse_date_strict("l_shipdate").alias("shipdate"), commit.alias("commitdate"),
        receipt.alias("receiptdate"), delivery_delay(commit, receipt).alias("delay"),
        F.col("l_shipinstruct").alias("shipinstruct"), F.col("l_shipmode").alias("shipmode"), *keep,
    )


def items_enriched(
    lineitem: DataFrame,
    part: DataFrame,
    supplier: DataFrame,
    nation: DataFrame,
    region: DataFrame,
    partsupp: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every line item with product fields, supplier geography and the
    part-supplier's available quantity and cost. Unmatched or NULL keys give
    NULLs; ``partkey`` and ``suppkey`` are dropped. Columns of ``lineitem``
    named in ``keep`` are carried along."""
    items = line_items(lineitem, keep)
    products = part.select(
        "partkey", "product_name", "product_manufacture", "product_brand", "product_type",
        "product_size", "product_container", "retailprice",
    )
    offers = partsupp.select("partkey", "suppkey", "availqty", "supplycost")
    sellers = supplier_geo(supplier, nation, region)
    with_part = left_join_first(items, products, "partkey", keep_key=True)
    with_offer = left_join_first(with_part, offers, ["partkey", "suppkey"], keep_key=True)
    with_seller = left_join_first(with_offer, sellers, "suppkey")
    return with_seller.select(*ITEM_COLUMNS, *keep)


def orders_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_order", "dss_customer", "dss_nation", "dss_region"])
    return orders_enriched(t["dss_order"], t["dss_customer"], t["dss_nation"], t["dss_region"])


def items_enriched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_tables(spark, source_dir, ["dss_lineitem", "dss_part", "dss_supplier", "dss_nation",
                                        "dss_region", "dss_partsupp"])
    return items_enriched(t["dss_lineitem"], t["dss_part"], t["dss_supplier"], t["dss_nation"],
                          t["dss_region"], t["dss_partsupp"])


# One buyer row per custkey: the smallest by all its columns, NULLs first.
BUYERS_SQL = """
SELECT * FROM (
  SELECT c.custkey, c.customer_name, c.customer_addres, c.mktsegment,
         n.nation_name AS customer_nation, r.r_name AS customer_region,
         row_number() OVER (PARTITION BY c.custkey ORDER BY c.customer_name NULLS FIRST,
             c.customer_addres NULLS FIRST, c.mktsegment NULLS FIRST, n.nation_name NULLS FIRST,
             r.r_name NULLS FIRST) AS rn
  FROM dss_customer c
  JOIN dss_nation n ON c.nationkey = n.nationkey
  JOIN dss_region r ON n.regionkey = r.r_regionkey) WHERE rn = 1
"""

ORDERS_ENRICHED_SQL = f"""
WITH buyers AS ({BUYERS_SQL})
SELECT o.orderkey, o.orderstatus, o.totalprice, {ymd('o.orderdate')} AS orderdate, o.orderpriority,
       o.shippriority, b.customer_name, b.customer_addres, b.mktsegment, b.customer_nation,
       b.customer_region
FROM dss_order o LEFT JOIN buyers b ON o.custkey = b.custkey
"""

# One row per key of each dimension, chosen the same way.
ITEM_SOURCES_SQL = """
products AS (
  SELECT * FROM (SELECT partkey, product_name, product_manufacture, product_brand, product_type,
      product_size, product_container, retailprice,
      row_number() OVER (PARTITION BY partkey ORDER BY product_name NULLS FIRST,
          product_manufacture NULLS FIRST, product_brand NULLS FIRST, product_type NULLS FIRST,
          product_size NULLS FIRST, product_container NULLS FIRST, retailprice NULLS FIRST) AS rn
    FROM dss_part) WHERE rn = 1),
offers AS (
  SELECT * FROM (SELECT partkey, suppkey, availqty, supplycost,
      row_number() OVER (PARTITION BY partkey, suppkey ORDER BY availqty NULLS FIRST,
          supplycost NULLS FIRST) AS rn
    FROM dss_partsupp) WHERE rn = 1),
sellers AS (
  SELECT * FROM (SELECT s.suppkey, s.supplier_name, s.supplier_address,
      n.nation_name AS supplier_nation, r.r_name AS supplier_region,
      row_number() OVER (PARTITION BY s.suppkey ORDER BY s.supplier_name NULLS FIRST,
          s.supplier_address NULLS FIRST, n.nation_name NULLS FIRST, r.r_name NULLS FIRST) AS rn
    FROM dss_supplier s
    JOIN dss_nation n ON s.nationkey = n.nationkey
    JOIN dss_region r ON n.regionkey = r.r_regionkey) WHERE rn = 1)
"""

ITEMS_ENRICHED_SQL = f"""
WITH {ITEM_SOURCES_SQL}
SELECT l.orderkey, l.l_linenumber AS linenumber, l.l_quantity AS quantity,
       l.l_extendedprice AS extendedprice, l.l_discount AS discount, l.l_tax AS tax,
       l.l_returnflag AS returnflag, l.l_linestatus AS linestatus,
       {ymd('l.l_shipdate')} AS shipdate, {ymd('l.l_commitdate')} AS commitdate,
       {ymd('l.l_receiptdate')} AS receiptdate,
       CAST(datediff('day', {ymd('l.l_receiptdate')}, {ymd('l.l_commitdate')}) AS BIGINT) AS delay,
       l.l_shipinstruct AS shipinstruct, l.l_shipmode AS shipmode,
       p.product_name, p.product_manufacture, p.product_brand, p.product_type, p.product_size,
       p.product_container, p.retailprice,
       s.supplier_name, s.supplier_address, s.supplier_nation, s.supplier_region,
       ps.availqty, ps.supplycost
FROM dss_lineitem l
LEFT JOIN products p ON l.partkey = p.partkey
LEFT JOIN offers ps ON l.partkey = ps.partkey AND l.suppkey = ps.suppkey
LEFT JOIN sellers s ON l.suppkey = s.suppkey
"""
