"""Supply planning from open line items, stock and delivery history.

Hot suppliers, parts and customers are met by summing per key and day before any
window or join, so no window holds more rows for a key than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordernest.functions.dates import parse_date
from ordernest.operators.joins import aggregate_by_key
from ordernest.plans.common import dated_lines, table_job
from ordernest.plans.sqltext import ymd

OPEN = "O"


def allocate_stock_to_open_lines(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Every open line with the supplier's ``stock`` of the part, the ``demand`` of all open
    lines committed for that day or earlier, and whether the stock ``covered`` it.

    Lines with equal commit dates share their demand. Of several offers the smallest
    stock counts; an unknown one gives NULL.
    """
    pair = ["partkey", "suppkey"]
    lines = lineitem.where(F.col("l_linestatus") == OPEN).select(
        "orderkey", "l_linenumber", *pair, "l_quantity", parse_date("l_commitdate").alias("commitdate"))
    per_day = aggregate_by_key(lines, [*pair, "commitdate"], F.sum("l_quantity").alias("quantity"))
    until = Window.partitionBy(*pair).orderBy("commitdate").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = aggregate_by_key(partsupp, pair, F.min("availqty").alias("stock"))
    demand = per_day.withColumn("demand", F.sum("quantity").over(until)).drop("quantity").join(stock, pair, "left")
    return lines.join(demand, [*pair, "commitdate"], "left").select(
        "orderkey", "l_linenumber", *pair, "l_quantity", "commitdate", "stock", "demand",
        (F.col("demand") <= F.col("stock")).alias("covered"))


ALLOCATE_STOCK_TO_OPEN_LINES_SQL = f"""
WITH lines AS (SELECT *, {ymd('l_commitdate')} AS commitdate FROM dss_lineitem WHERE l_linestatus = 'O'),
stock AS (SELECT partkey, suppkey, min(availqty) AS stock FROM dss_partsupp GROUP BY ALL),
demanded AS (
  SELECT *, CASE WHEN partkey IS NOT NULL AND suppkey IS NOT NULL THEN sum(l_quantity) OVER (
    PARTITION BY partkey, suppkey ORDER BY commitdate RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS demand
  FROM lines)
SELECT orderkey, l_linenumber, partkey, suppkey, l_quantity, commitdate, stock, demand, demand <= stock AS covered
FROM demanded LEFT JOIN stock USING (partkey, suppkey)
"""


def supplier_outage_cost(lineitem: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Per supplier with open lines: their number, those whose part nobody else offers, and
    what the others would cost at the cheapest other supplier.

    Only the two cheapest suppliers of a part can matter, so a part joins one row.
    """
    offers = partsupp.groupBy("partkey", "suppkey").agg(F.min("supplycost").alias("cost")).where(F.col("cost").isNotNull())
    by_cost = Window.partitionBy("partkey").orderBy("cost", "suppkey")
    cheapest = offers.withColumn("at", F.row_number().over(by_cost)).where(F.col("at") <= 2)
    cheapest = aggregate_by_key(cheapest, "partkey", F.sort_array(F.collect_list(F.struct("at", "suppkey", "cost"))).alias("offers"))
    lines = lineitem.where((F.col("l_linestatus") == OPEN) & F.col("suppkey").isNotNull())
    wanted = aggregate_by_key(lines, ["suppkey", "partkey"], F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"))
    others = F.filter("offers", lambda offer: offer["suppkey"] != F.col("suppkey"))
    priced = wanted.join(cheapest, "partkey", "left").withColumn("price", F.get(others, F.lit(0))["cost"])
    return priced.groupBy("suppkey").agg(
        F.sum("lines").alias("open_lines"),
        F.sum(F.when(F.col("price").isNull(), F.col("lines")).otherwise(0)).alias("irreplaceable_lines"),
        F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0.0)).alias("replacement_cost"))


SUPPLIER_OUTAGE_COST_SQL = """
WITH lines AS (SELECT row_number() OVER () AS id, * FROM dss_lineitem WHERE l_linestatus = 'O' AND suppkey IS NOT NULL),
priced AS (
  SELECT l.id, l.suppkey, any_value(l.l_quantity) AS quantity, min(o.supplycost) AS price
  FROM lines l LEFT JOIN dss_partsupp o ON l.partkey = o.partkey AND l.suppkey <> o.suppkey GROUP BY l.id, l.suppkey)
SELECT suppkey, count(*) AS open_lines, count(*) FILTER (price IS NULL) AS irreplaceable_lines,
       coalesce(sum(quantity * price), 0) AS replacement_cost
FROM priced GROUP BY suppkey
"""


def supplier_record_at_shipment(lineitem: DataFrame) -> DataFrame:
    """Every line with what was known of its supplier on the ship date: lines received
    before that day, how many of them were late, and their share (NULL without any)."""
    lines = dated_lines(lineitem).select("orderkey", "l_linenumber", "suppkey", "shipdate", "receiptdate", "late")
    received = lines.where(F.col("receiptdate").isNotNull()).groupBy("suppkey", F.col("receiptdate").alias("day")).agg(
        F.count(F.lit(1)).alias("received"), F.count_if("late").alias("late"))
    shipped = lines.groupBy("suppkey", F.col("shipdate").alias("day")).agg(
        F.lit(0).cast("long").alias("received"), F.lit(0).cast("long").alias("late"))
    # one row per supplier and day
    days = received.unionByName(shipped).groupBy("suppkey", "day").agg(F.sum("received").alias("received"), F.sum("late").alias("late"))
    before = Window.partitionBy("suppkey").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select(
        "suppkey", F.col("day").alias("shipdate"), F.coalesce(F.sum("received").over(before), F.lit(0)).alias("received_before"),
        F.coalesce(F.sum("late").over(before), F.lit(0)).alias("late_before"))
    record = aggregate_by_key(record, ["suppkey", "shipdate"], F.max("received_before").alias("received_before"),
                              F.max("late_before").alias("late_before"))
    share = F.when(F.col("received_before") > 0, F.col("late_before") / F.col("received_before"))
    return lines.select("orderkey", "l_linenumber", "suppkey", "shipdate").join(record, ["suppkey", "shipdate"], "left").select(
        "orderkey", "l_linenumber", "suppkey", "shipdate", "received_before", "late_before", share.alias("late_share_before"))


SUPPLIER_RECORD_AT_SHIPMENT_SQL = f"""
WITH lines AS (
  SELECT orderkey, l_linenumber, suppkey, {ymd('l_shipdate')} AS shipdate, {ymd('l_receiptdate')} AS receiptdate,
         {ymd('l_commitdate')} < {ymd('l_receiptdate')} AS late FROM dss_lineitem),
shipped AS (SELECT DISTINCT suppkey, shipdate FROM lines WHERE suppkey IS NOT NULL),
record AS (
  SELECT s.suppkey, s.shipdate, count(r.suppkey) AS received_before, count(*) FILTER (r.late) AS late_before
  FROM shipped s LEFT JOIN lines r ON s.suppkey = r.suppkey AND r.receiptdate < s.shipdate GROUP BY ALL)
SELECT orderkey, l_linenumber, suppkey, shipdate, received_before, late_before,
       CASE WHEN received_before > 0 THEN late_before / received_before END AS late_share_before
FROM lines LEFT JOIN record USING (suppkey, shipdate)
"""


def joint_consignments(order: DataFrame, lineitem: DataFrame, gap_days: int = 3) -> DataFrame:
    """Lines that one supplier ships to one customer, grouped wherever ship dates follow each
    other within ``gap_days``: first and last date, distinct orders, lines and quantity.

    A line counts for every customer that rows of its order name.
    """
    buyers = aggregate_by_key(order.where(F.col("custkey").isNotNull()), ["orderkey", "custkey"])
    per_order = lineitem.where(F.col("suppkey").isNotNull()).groupBy(
        "orderkey", "suppkey", parse_date("l_shipdate").alias("shipdate")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"))
    shipped = per_order.join(buyers, "orderkey")
    route = ["custkey", "suppkey"]
    days = aggregate_by_key(shipped, [*route, "shipdate"])
    in_time = Window.partitionBy(*route).orderBy("shipdate")
    gap = F.datediff("shipdate", F.lag("shipdate").over(in_time))
    days = days.withColumn("starts", F.when(gap <= gap_days, 0).otherwise(1)).withColumn("consignment", F.sum("starts").over(in_time))
    return shipped.join(days.drop("starts"), [*route, "shipdate"]).groupBy(*route, "consignment").agg(
        F.min("shipdate").alias("first_shipdate"), F.max("shipdate").alias("last_shipdate"),
        F.count_distinct("orderkey").alias("orders"), F.sum("lines").alias("lines"), F.sum("quantity").alias("quantity")).drop("consignment")


JOINT_CONSIGNMENTS_SQL = f"""
WITH buyers AS (SELECT DISTINCT orderkey, custkey FROM dss_order WHERE custkey IS NOT NULL),
shipped AS (
  SELECT custkey, suppkey, orderkey, l_quantity, {ymd('l_shipdate')} AS shipdate
  FROM dss_lineitem JOIN buyers USING (orderkey) WHERE suppkey IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN shipdate - lag(shipdate) OVER (PARTITION BY custkey, suppkey ORDER BY shipdate) <= 3 THEN 0 ELSE 1 END AS starts
  FROM shipped),
grouped AS (
  SELECT *, sum(starts) OVER (PARTITION BY custkey, suppkey ORDER BY shipdate, starts DESC ROWS UNBOUNDED PRECEDING) AS consignment
  FROM marked)
SELECT custkey, suppkey, min(shipdate) AS first_shipdate, max(shipdate) AS last_shipdate,
       count(DISTINCT orderkey) AS orders, count(*) AS lines, sum(l_quantity) AS quantity
FROM grouped GROUP BY custkey, suppkey, consignment
"""

allocate_stock_to_open_lines_job = table_job(allocate_stock_to_open_lines, ["dss_lineitem", "dss_partsupp"])
supplier_outage_cost_job = table_job(supplier_outage_cost, ["dss_lineitem", "dss_partsupp"])
supplier_record_at_shipment_job = table_job(supplier_record_at_shipment, ["dss_lineitem"])
joint_consignments_job = table_job(joint_consignments, ["dss_order", "dss_lineitem"])
