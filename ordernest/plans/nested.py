"""The nested order table: one row per order with its enriched line items.

Line items are enriched, aggregated per ``orderkey`` into sorted arrays
(map-side first) and left-joined to the enriched orders, so the items cross
one exchange for the nesting. An order without items keeps an empty array;
items whose order does not exist are dropped. The result is typed against
the declared schema, with field descriptions, before it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.operators.conform import conform_schema
from ordernest.operators.joins import nest_join
from ordernest.plans.enrich import BUYERS_SQL, ITEM_SOURCES_SQL, items_enriched, orders_enriched
from ordernest.plans.sqltext import ymd
from ordernest.schemas import NESTED_ORDER
from ordernest.sinks import write_table
from ordernest.sources.tables import load_star_schema


def nested_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Build the nested order table from the eight source tables (by name)."""
    orders = orders_enriched(tables["dss_order"], tables["dss_customer"], tables["dss_nation"],
                             tables["dss_region"])
    items = items_enriched(tables["dss_lineitem"], tables["dss_part"], tables["dss_supplier"],
                           tables["dss_nation"], tables["dss_region"], tables["dss_partsupp"])
    nested = nest_join(orders, items, "orderkey", "items")
    return conform_schema(nested, NESTED_ORDER)


def flatten_nested_orders(nested: DataFrame) -> DataFrame:
    """One row per order line of a nested order table; an order without lines
    gives one row with NULL line fields. Only the fields dashboards use are
    kept, and Catalyst prunes the rest of each item."""
    exploded = nested.select(
        "orderkey", "orderdate", "customer_region", F.explode_outer("items").alias("item"),
    )
    return exploded.select(
        "orderkey", "orderdate", "customer_region",
        F.col("item.linenumber").alias("linenumber"), F.col("item.quantity").alias("quantity"),
        F.col("item.delay").alias("delay"), F.col("item.product_name").alias("product_name"),
        F.col("item.supplier_region").alias("supplier_region"), F.col("item.availqty").alias("availqty"),
    )


def flatten_stored_nested_orders(spark: SparkSession, path: str) -> DataFrame:
    """Flatten a nested order table already written at ``path``. Only the
    item fields the flat rows use are read from the Parquet files (nested
    column pruning), not whole item structs."""
    return flatten_nested_orders(spark.read.parquet(path))


def load_nested_orders(spark: SparkSession, source_dir: str, output: str, fmt: str = "parquet") -> None:
    """The whole load: read the sources, build the nested table and replace
    the table at ``output`` with it."""
    write_table(nested_orders(load_star_schema(spark, source_dir)), path=output, fmt=fmt)


def nested_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nested_orders(load_star_schema(spark, source_dir))


def order_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of :func:`flatten_nested_orders` straight from the source tables:
    orders joined to the few line fields used, without building any array."""
    orders = orders_enriched(tables["dss_order"], tables["dss_customer"], tables["dss_nation"],
                             tables["dss_region"])
    items = items_enriched(tables["dss_lineitem"], tables["dss_part"], tables["dss_supplier"],
                           tables["dss_nation"], tables["dss_region"], tables["dss_partsupp"])
    fields = items.select("orderkey", "linenumber", "quantity", "delay", "product_name", "supplier_region", "availqty")
    return orders.select("orderkey", "orderdate", "customer_region").join(fields, "orderkey", "left")


def flatten_nested_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order line from the source tables. Where the nested table is
    already written, :func:`flatten_stored_nested_orders` reads it instead."""
    return order_lines(load_star_schema(spark, source_dir))


FLATTEN_NESTED_ORDERS_SQL = f"""
WITH buyers AS ({BUYERS_SQL}), {ITEM_SOURCES_SQL}
SELECT o.orderkey, {ymd('o.orderdate')} AS orderdate, b.customer_region,
       l.l_linenumber AS linenumber, l.l_quantity AS quantity,
       CAST(datediff('day', {ymd('l.l_receiptdate')}, {ymd('l.l_commitdate')}) AS BIGINT) AS delay,
       p.product_name, s.supplier_region, ps.availqty
FROM dss_order o
LEFT JOIN buyers b ON o.custkey = b.custkey
LEFT JOIN dss_lineitem l ON l.orderkey = o.orderkey
LEFT JOIN products p ON l.partkey = p.partkey
LEFT JOIN offers ps ON l.partkey = ps.partkey AND l.suppkey = ps.suppkey
LEFT JOIN sellers s ON l.suppkey = s.suppkey
"""
