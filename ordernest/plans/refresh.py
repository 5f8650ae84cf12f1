"""Keep the nested order table up to date drop by drop.

The store is a folder with two tables: ``orders``, the nested orders with one
partition per order day, and ``waiting``, line items whose order has not arrived.
A drop brings orders and lines, in any order. Its lines and the waiting ones join
their orders, whichever drop those came with; only the days of new orders and of
orders that get new lines are rewritten. The result is the same as if all drops had
been loaded at once.

Lines learn their order's day while they are still narrow. Once enriched, they cross
one exchange, by day, which nests them into their orders and clusters the files too.

A refresh is staged first and published then. Publishing only moves staged days
into the store, so it can be repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.functions.dates import parse_date_strict
from ordernest.operators.conform import conform_schema
from ordernest.operators.joins import aggregate_by_key, bounded_broadcast
from ordernest.plans.enrich import items_enriched, orders_enriched
from ordernest.plans.sqltext import ymd
from ordernest.schemas import ITEM, LINEITEM, NESTED_ORDER
from ordernest.session import stored
from ordernest.sinks import publish_partitions, stage_partitions, write_table

# Orders of one day that a task nests and writes; a day with more is dealt over several tasks.
ORDERS_PER_TASK = 200_000

_PLACED_ITEM = T.StructType([NESTED_ORDER["orderkey"], NESTED_ORDER["orderdate"], *ITEM.fields])


@dataclass
class StagedRefresh:
    """What a refresh changes: the folder of whole order days, and all lines that still wait."""

    days: str
    waiting: DataFrame


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one if it does not exist yet."""
    found = spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)
    return found.select(*schema.names)


def _on_days(days: Sequence) -> Column:
    return F.coalesce(F.col("orderdate").isin([d for d in days if d is not None]), F.lit(None in days))


def nest_by_day(orders: DataFrame, items: DataFrame, large_days: dict | None = None) -> DataFrame:
    """``orders`` with the ``items`` of their key and day added to those they have, clustered by day.

    ``items`` has the columns ``orderkey, orderdate, item``. Both tables cross one exchange
    together. ``large_days`` tells over how many tasks the orders of a day are dealt, if not one.
    """
    details = [c for c in NESTED_ORDER.names if c not in ("orderkey", "orderdate")]
    rows = orders.select("orderkey", "orderdate", F.struct(*details).alias("order")).unionByName(items, allowMissingColumns=True)
    cluster = ["orderdate"]
    if large_days:
        deal = F.lit(0).cast("long")
        for day, parts in large_days.items():
            deal = F.when(F.col("orderdate").eqNullSafe(F.lit(day)), F.pmod(F.xxhash64("orderkey"), F.lit(parts))).otherwise(deal)
        rows = rows.withColumn("__deal", deal)
        cluster.append("__deal")
    # a fixed number of tasks: many day folders of few rows take long to write in one
    tasks = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = rows.repartition(tasks, *cluster).groupBy("orderkey", *cluster).agg(
        F.collect_list("order").alias("orders"), F.collect_list("item").alias("new_items"))
    each = grouped.select("orderkey", "orderdate", "new_items", F.explode("orders").alias("order"))
    merged = each.select("orderkey", "orderdate", *[F.col(f"order.{c}") for c in details if c != "items"],
                         F.sort_array(F.concat("order.items", "new_items")).alias("items"))
    return conform_schema(merged, NESTED_ORDER)


def _with_held_items(orders: DataFrame, current: DataFrame, new: DataFrame) -> DataFrame:
    """New orders with the items of stored orders that they repeat, mostly none."""
    keys = aggregate_by_key(new, "orderkey")
    repeated = stored(current.select("orderkey", "orderdate").join(keys, "orderkey", "left_semi"), "repeated_orders")
    none = F.array().cast(NESTED_ORDER["items"].dataType)
    days = [r["orderdate"] for r in repeated.select("orderdate").distinct().collect()]
    if not days:
        return orders.withColumn("items", none)
    held = current.where(_on_days(days)).join(bounded_broadcast(repeated.select("orderkey")), "orderkey", "left_semi")
    held = held.groupBy("orderkey").agg(F.any_value("items").alias("items"))
    return orders.join(held, "orderkey", "left").withColumn("items", F.coalesce("items", none))


def stage_refresh(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> StagedRefresh:
    """Work out what a drop changes in the store, without changing it.

    ``tables`` holds the drop's ``dss_order`` and ``dss_lineitem`` rows and the six other
    source tables as they are now.
    """
    current = _read(spark, f"{store}/orders", NESTED_ORDER)
    lines = tables["dss_lineitem"].select(*LINEITEM.names).unionByName(_read(spark, f"{store}/waiting", LINEITEM))
    known = current.select("orderkey", "orderdate")
    new = tables["dss_order"].select("orderkey", parse_date_strict("orderdate").alias("orderdate"))

    # the days of each line's order, several if it is repeated, found by keys alone
    places = aggregate_by_key(known.unionByName(new), ["orderkey", "orderdate"]).withColumn("placed", F.lit(True))
    found = stored(aggregate_by_key(lines, "orderkey").join(places, "orderkey", "left"), "line_orders")
    placed = found.where("placed").select("orderkey", "orderdate")
    missing = stored(found.where("placed IS NULL").select(F.col("orderkey").alias("missing")), "missing_orders")
    waiting = stored(lines.join(bounded_broadcast(missing), F.col("orderkey").eqNullSafe(F.col("missing")), "left_semi"), "waiting")

    # days that change, at most as many as the calendar has, and how many orders they hold
    changed = new.unionByName(placed).select("orderdate", F.lit(True).alias("changed"))
    sizes = known.select("orderdate", F.lit(False).alias("changed")).unionByName(changed).groupBy("orderdate").agg(
        F.max("changed").alias("changed"), F.count(F.lit(1)).alias("orders")).where("changed").collect()
    large = {r["orderdate"]: -(-r["orders"] // ORDERS_PER_TASK) for r in sizes if r["orders"] > ORDERS_PER_TASK}

    orders = orders_enriched(tables["dss_order"], tables["dss_customer"], tables["dss_nation"], tables["dss_region"])
    orders = _with_held_items(orders, current, new).select(*NESTED_ORDER.names)
    items = items_enriched(lines.join(placed, "orderkey"), tables["dss_part"], tables["dss_supplier"], tables["dss_nation"],
                           tables["dss_region"], tables["dss_partsupp"], keep=["orderdate"])
    items = conform_schema(items, _PLACED_ITEM).select("orderkey", "orderdate", F.struct(*ITEM.names).alias("item"))
    days = nest_by_day(current.where(_on_days([r["orderdate"] for r in sizes])).unionByName(orders), items, large)
    return StagedRefresh(stage_partitions(days, f"{store}/orders", "orderdate"), waiting)


def publish_refresh(staged: StagedRefresh, store: str) -> None:
    """Replace the staged order days and the waiting lines in the store; other days stay unwritten."""
    publish_partitions(staged.waiting.sparkSession, staged.days, f"{store}/orders")
    write_table(staged.waiting, path=f"{store}/waiting")


def refresh_nested_orders(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    """Add a drop to the store, which is created by the first one."""
    publish_refresh(stage_refresh(spark, store, tables), store)


def read_nested_orders(spark: SparkSession, store: str) -> DataFrame:
    """The nested orders in the store."""
    return _read(spark, f"{store}/orders", NESTED_ORDER)


def summarise_orders(nested: DataFrame) -> DataFrame:
    """One row per nested order: its status, total and day, and the number, quantity and late ones of its items."""
    quantity = F.aggregate("items", F.lit(0.0), lambda total, item: total + F.coalesce(item["quantity"], F.lit(0.0)))
    return nested.select(
        "orderkey", "orderstatus", "totalprice", "orderdate", F.size("items").cast("long").alias("items"),
        quantity.alias("quantity"), F.size(F.filter("items", lambda item: item["delay"] < 0)).cast("long").alias("late_items"))


SUMMARISE_ORDERS_SQL = f"""
WITH lines AS (
  SELECT orderkey, count(*) AS items, sum(l_quantity) AS quantity,
         count(*) FILTER ({ymd('l_commitdate')} < {ymd('l_receiptdate')}) AS late_items
  FROM dss_lineitem GROUP BY orderkey)
SELECT o.orderkey, o.orderstatus, o.totalprice, {ymd('o.orderdate')} AS orderdate,
       coalesce(items, 0) AS items, coalesce(quantity, 0) AS quantity, coalesce(late_items, 0) AS late_items
FROM dss_order o LEFT JOIN lines USING (orderkey)
"""
