"""Sales analytics: revenue by place and time, customers, products and supply.

Line items are reduced per order (or per order and supplier) before they meet
the orders, and orders are reduced per customer before they meet the
customers. The hot customer key that holds a large share of the orders thus
reaches the join as a handful of pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordernest.functions.columns import clean_code, net_revenue
from ordernest.functions.dates import month_start, parse_date
from ordernest.operators.joins import aggregate_by_key, bounded_broadcast
from ordernest.plans.common import (
    customer_nationkey, dated_lines, nation_names, running_total, supplier_nationkey, table_job,
)
from ordernest.plans.sqltext import clean, net, ymd


def _revenue_per_order(lineitem: DataFrame) -> DataFrame:
    """``orderkey, lines, revenue`` over all line rows of each order key."""
    return lineitem.groupBy("orderkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_revenue()).alias("revenue"))


def revenue_by_customer_region_year(order: DataFrame, lineitem: DataFrame, customer: DataFrame,
                                    nation: DataFrame, region: DataFrame) -> DataFrame:
    """Net revenue per customer region and order year.

    A line counts once for every distinct (orderkey, custkey, orderdate) row
    of its order; lines without an order are left out.
    """
    versions = order.select("orderkey", "custkey", "orderdate").distinct()
    per_version = versions.join(_revenue_per_order(lineitem), "orderkey")
    per_cust_year = per_version.groupBy("custkey", F.year(parse_date("orderdate")).alias("year")).agg(
        F.sum("revenue").alias("revenue"))
    places = customer_nationkey(customer).join(nation_names(nation, region), "nationkey", "left")
    j = per_cust_year.join(places.select("custkey", "region"), "custkey", "left")
    return j.groupBy(F.col("region").alias("customer_region"), "year").agg(F.sum("revenue").alias("revenue"))


def customer_order_summary(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per customer key of the orders: distinct orders, their lines, net revenue
    and first and last order date."""
    per_pair = order.where(F.col("custkey").isNotNull()).groupBy("custkey", "orderkey").agg(
        F.min(parse_date("orderdate")).alias("first_order"), F.max(parse_date("orderdate")).alias("last_order"))
    j = per_pair.join(_revenue_per_order(lineitem), "orderkey", "left")
    return j.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
    )


def top_customers_per_nation(order: DataFrame, lineitem: DataFrame, customer: DataFrame,
                             nation: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` known customers with the highest net revenue per nation, with
    ties sharing a rank (1, 1, 3).

    ``rank() <= k`` is planned as a per-partition limit before the shuffle by
    nation, so each nation's task receives only candidates, not every customer
    of that nation.
    """
    pairs = order.where(F.col("custkey").isNotNull()).select("custkey", "orderkey").distinct()
    per_order = lineitem.groupBy("orderkey").agg(F.sum(net_revenue()).alias("revenue"))
    per_cust = pairs.join(per_order, "orderkey").groupBy("custkey").agg(F.sum("revenue").alias("revenue"))
    names = bounded_broadcast(nation.select("nationkey", F.col("nation_name").alias("nation")))
    known = per_cust.join(customer_nationkey(customer), "custkey").join(names, "nationkey", "left")
    w = Window.partitionBy("nation").orderBy(F.col("revenue").desc())
    ranked = known.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
    return ranked.select("nation", "custkey", "revenue", F.col("rank").cast("int").alias("rank"))


def repeat_purchase_gap(order: DataFrame) -> DataFrame:
    """Per customer with two or more order dates: distinct order days and the
    mean gap in days between consecutive ones."""
    days = order.where(F.col("custkey").isNotNull()).select("custkey", parse_date("orderdate").alias("d"))
    per_day = days.where(F.col("d").isNotNull()).groupBy("custkey", "d").agg(F.lit(1).alias("one"))
    per_cust = per_day.groupBy("custkey").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("d").alias("lo"), F.max("d").alias("hi"))
    return per_cust.where(F.col("order_days") > 1).select(
        "custkey", "order_days",
        (F.datediff("hi", "lo") / (F.col("order_days") - 1)).cast("double").alias("avg_gap_days"))


def monthly_cohort_retention(order: DataFrame) -> DataFrame:
    """Customers of each first-order-month cohort that ordered again k months later."""
    months = (
        order.where(F.col("custkey").isNotNull())
        .select("custkey", month_start(parse_date("orderdate")).alias("month"))
        .where(F.col("month").isNotNull())
        .groupBy("custkey", "month").agg(F.lit(1).alias("one"))
    )
    cohorts = months.groupBy("custkey").agg(F.min("month").alias("cohort_month"))
    j = months.join(cohorts, "custkey")
    offset = F.months_between("month", "cohort_month").cast("int")
    return j.groupBy("cohort_month", offset.alias("month_offset")).agg(F.count(F.lit(1)).alias("customers"))


def trade_flows_by_nation_pair(order: DataFrame, lineitem: DataFrame, customer: DataFrame,
                               supplier: DataFrame, nation: DataFrame) -> DataFrame:
    """Line count and net revenue from each supplier nation to each customer nation."""
    names = bounded_broadcast(nation.select("nationkey", F.col("nation_name").alias("name")))
    supp_nation = supplier_nationkey(supplier).join(names, "nationkey", "left").select(
        "suppkey", F.col("name").alias("supplier_nation"))
    lines = lineitem.join(supp_nation, "suppkey", "left")
    per_order = lines.groupBy("orderkey", "supplier_nation").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_revenue()).alias("revenue"))
    pairs = order.select("orderkey", "custkey").distinct()
    cust_nation = customer_nationkey(customer).join(names, "nationkey", "left").select(
        "custkey", F.col("name").alias("customer_nation"))
    per_cust = per_order.join(pairs, "orderkey").groupBy("custkey", "supplier_nation").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    j = per_cust.join(cust_nation, "custkey", "left")
    return j.groupBy("supplier_nation", "customer_nation").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def supply_margin_by_part_type(lineitem: DataFrame, part: DataFrame, partsupp: DataFrame) -> DataFrame:
    """Per product type: lines, costed lines and their revenue, cost and margin.

    The unit cost of a line is the lowest known supply cost of its
    (partkey, suppkey) pair. Lines are summed per pair before they meet the costs
    and types, so a pair that many lines carry is one row in the joins.
    """
    unit_cost = partsupp.groupBy("partkey", "suppkey").agg(F.min("supplycost").alias("unit_cost"))
    types = aggregate_by_key(part, "partkey", F.min("product_type").alias("product_type"))
    priced = F.col("l_discount").isNotNull()
    per_offer = lineitem.groupBy("partkey", "suppkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(priced.cast("long")).alias("priced_lines"),
        F.sum(F.when(priced, F.col("l_extendedprice") * (1 - F.col("l_discount")))).alias("revenue"),
        F.sum(F.when(priced, F.col("l_quantity"))).alias("quantity"),
    )
    lines = per_offer.join(unit_cost, ["partkey", "suppkey"], "left").join(types, "partkey", "left")
    costed = F.col("unit_cost").isNotNull()
    out = lines.groupBy("product_type").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum(F.when(costed, F.col("priced_lines"))), F.lit(0)).alias("costed_lines"),
        F.coalesce(F.sum(F.when(costed, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum(F.when(costed, F.col("quantity") * F.col("unit_cost"))), F.lit(0.0)).alias("cost"),
    )
    return out.withColumn("margin", F.col("revenue") - F.col("cost"))


def cheapest_supplier_per_part(partsupp: DataFrame) -> DataFrame:
    """Per part: the supplier with the lowest supply cost (ties: smaller
    suppkey), that cost and the number of suppliers quoting a cost."""
    quotes = partsupp.where(
        F.col("partkey").isNotNull() & F.col("suppkey").isNotNull() & F.col("supplycost").isNotNull())
    per_pair = quotes.groupBy("partkey", "suppkey").agg(F.min("supplycost").alias("cost"))
    per_part = per_pair.groupBy("partkey").agg(
        F.min(F.struct("cost", "suppkey")).alias("best"), F.count(F.lit(1)).alias("suppliers"))
    return per_part.select("partkey", F.col("best.suppkey").alias("suppkey"),
                           F.col("best.cost").alias("supplycost"), "suppliers")


def _customer_segment(customer: DataFrame) -> DataFrame:
    """``custkey, segment``: the smallest cleaned non-NULL segment per key."""
    return aggregate_by_key(customer, "custkey", F.min(clean_code("mktsegment")).alias("segment"))


def segment_priority_matrix(order: DataFrame, customer: DataFrame) -> DataFrame:
    """Order counts per cleaned market segment and cleaned order priority."""
    per_cust = order.groupBy("custkey", clean_code("orderpriority").alias("priority")).agg(
        F.count(F.lit(1)).alias("orders"))
    j = per_cust.join(_customer_segment(customer), "custkey", "left")
    return j.groupBy("segment", "priority").agg(F.sum("orders").alias("orders"))


def running_revenue_by_ship_day(lineitem: DataFrame) -> DataFrame:
    """Net revenue per ship day and its running total.

    The running total runs over one row per calendar day (see
    :func:`running_total`), so it stays small whatever the number of line items.
    """
    per_day = dated_lines(lineitem).where(F.col("shipdate").isNotNull()).groupBy(
        F.col("shipdate").alias("ship_day")).agg(F.sum(net_revenue()).alias("day_revenue"))
    return running_total(per_day, "ship_day", "day_revenue", "cumulative_revenue").select(
        "ship_day", "day_revenue", "cumulative_revenue")


def returned_share_by_brand(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Per product brand: lines, received lines, returned lines and the returned share."""
    per_part = lineitem.groupBy("partkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_returnflag").isin("R", "A").cast("long")).alias("received"),
        F.sum((F.col("l_returnflag") == "R").cast("long")).alias("returned"))
    brands = part.groupBy("partkey").agg(F.min("product_brand").alias("brand"))
    j = per_part.join(brands, "partkey", "left")
    out = j.groupBy("brand").agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("received"), F.lit(0)).alias("received"),
                                 F.coalesce(F.sum("returned"), F.lit(0)).alias("returned"))
    return out.withColumn("returned_share",
                          F.when(F.col("received") > 0, F.col("returned") / F.col("received")))


def line_status_summary(lineitem: DataFrame) -> DataFrame:
    """Quantities, prices and charges per return flag and line status."""
    price, disc, tax, qty = (F.col(c) for c in ("l_extendedprice", "l_discount", "l_tax", "l_quantity"))
    return lineitem.groupBy("l_returnflag", "l_linestatus").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(qty).alias("sum_qty"), F.sum(price).alias("sum_base_price"),
        F.sum(price * (1 - disc)).alias("sum_disc_price"),
        F.sum(price * (1 - disc) * (1 + tax)).alias("sum_charge"),
        F.avg(qty).alias("avg_qty"), F.avg(price).alias("avg_price"), F.avg(disc).alias("avg_disc"),
    )


revenue_by_customer_region_year_job = table_job(
    revenue_by_customer_region_year, ["dss_order", "dss_lineitem", "dss_customer", "dss_nation", "dss_region"])
customer_order_summary_job = table_job(customer_order_summary, ["dss_order", "dss_lineitem"])
top_customers_per_nation_job = table_job(top_customers_per_nation,
                                    ["dss_order", "dss_lineitem", "dss_customer", "dss_nation"])
repeat_purchase_gap_job = table_job(repeat_purchase_gap, ["dss_order"])
monthly_cohort_retention_job = table_job(monthly_cohort_retention, ["dss_order"])
trade_flows_by_nation_pair_job = table_job(
    trade_flows_by_nation_pair, ["dss_order", "dss_lineitem", "dss_customer", "dss_supplier", "dss_nation"])
supply_margin_by_part_type_job = table_job(supply_margin_by_part_type, ["dss_lineitem", "dss_part", "dss_partsupp"])
cheapest_supplier_per_part_job = table_job(cheapest_supplier_per_part, ["dss_partsupp"])
segment_priority_matrix_job = table_job(segment_priority_matrix, ["dss_order", "dss_customer"])
running_revenue_by_ship_day_job = table_job(running_revenue_by_ship_day, ["dss_lineitem"])
returned_share_by_brand_job = table_job(returned_share_by_brand, ["dss_lineitem", "dss_part"])
line_status_summary_job = table_job(line_status_summary, ["dss_lineitem"])


_CUST_PLACE = """
  SELECT c.custkey, n.nation_name AS nation, r.r_name AS region
  FROM (SELECT custkey, min(nationkey) AS nationkey FROM dss_customer GROUP BY custkey) c
  LEFT JOIN dss_nation n ON c.nationkey = n.nationkey
  LEFT JOIN dss_region r ON n.regionkey = r.r_regionkey
"""

REVENUE_BY_CUSTOMER_REGION_YEAR_SQL = f"""
WITH v AS (SELECT DISTINCT orderkey, custkey, orderdate FROM dss_order)
SELECT p.region AS customer_region, CAST(year({ymd('v.orderdate')}) AS INTEGER) AS year,
       sum({net('l.l_extendedprice', 'l.l_discount')}) AS revenue
FROM dss_lineitem l JOIN v ON l.orderkey = v.orderkey
LEFT JOIN ({_CUST_PLACE}) p ON v.custkey = p.custkey
GROUP BY 1, 2
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH pairs AS (SELECT DISTINCT custkey, orderkey FROM dss_order WHERE custkey IS NOT NULL),
dates AS (SELECT custkey, min({ymd('orderdate')}) AS f, max({ymd('orderdate')}) AS t
          FROM dss_order WHERE custkey IS NOT NULL GROUP BY custkey),
lines AS (SELECT p.custkey, count(l.orderkey) AS lines,
                 coalesce(sum({net('l.l_extendedprice', 'l.l_discount')}), 0) AS revenue
          FROM pairs p LEFT JOIN dss_lineitem l ON l.orderkey = p.orderkey GROUP BY p.custkey)
SELECT d.custkey, (SELECT count(*) FROM pairs WHERE pairs.custkey = d.custkey) AS orders,
       lines.lines, lines.revenue, d.f AS first_order, d.t AS last_order
FROM dates d JOIN lines ON d.custkey = lines.custkey
"""

TOP_CUSTOMERS_PER_NATION_SQL = f"""
WITH pairs AS (SELECT DISTINCT custkey, orderkey FROM dss_order WHERE custkey IS NOT NULL),
rev AS (SELECT p.custkey, sum({net('l.l_extendedprice', 'l.l_discount')}) AS revenue
        FROM pairs p JOIN dss_lineitem l ON l.orderkey = p.orderkey GROUP BY p.custkey),
known AS (SELECT r.custkey, r.revenue, n.nation_name AS nation
          FROM rev r JOIN (SELECT custkey, min(nationkey) AS nationkey FROM dss_customer GROUP BY custkey) c
            ON r.custkey = c.custkey
          LEFT JOIN dss_nation n ON c.nationkey = n.nationkey)
SELECT nation, custkey, revenue, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY nation ORDER BY revenue DESC) AS rank FROM known)
WHERE rank <= 3
"""

# Consecutive gaps with a window, averaged.
REPEAT_PURCHASE_GAP_SQL = f"""
WITH d AS (SELECT DISTINCT custkey, {ymd('orderdate')} AS d FROM dss_order
           WHERE custkey IS NOT NULL AND {ymd('orderdate')} IS NOT NULL),
g AS (SELECT custkey, datediff('day', lag(d) OVER (PARTITION BY custkey ORDER BY d), d) AS gap FROM d)
SELECT custkey, count(*) AS order_days, CAST(avg(gap) AS DOUBLE) AS avg_gap_days
FROM g GROUP BY custkey HAVING count(*) > 1
"""

MONTHLY_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT custkey, date_trunc('month', {ymd('orderdate')})::DATE AS month
           FROM dss_order WHERE custkey IS NOT NULL AND {ymd('orderdate')} IS NOT NULL),
c AS (SELECT custkey, min(month) AS cohort_month FROM m GROUP BY custkey)
SELECT c.cohort_month,
       CAST(datediff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       count(DISTINCT m.custkey) AS customers
FROM m JOIN c ON m.custkey = c.custkey
GROUP BY 1, 2
"""

TRADE_FLOWS_BY_NATION_PAIR_SQL = f"""
WITH pairs AS (SELECT DISTINCT orderkey, custkey FROM dss_order),
cn AS (SELECT c.custkey, n.nation_name AS nation
       FROM (SELECT custkey, min(nationkey) AS nationkey FROM dss_customer GROUP BY custkey) c
       LEFT JOIN dss_nation n ON c.nationkey = n.nationkey),
sn AS (SELECT s.suppkey, n.nation_name AS nation
       FROM (SELECT suppkey, min(nationkey) AS nationkey FROM dss_supplier GROUP BY suppkey) s
       LEFT JOIN dss_nation n ON s.nationkey = n.nationkey)
SELECT sn.nation AS supplier_nation, cn.nation AS customer_nation, count(*) AS lines,
       sum({net('l.l_extendedprice', 'l.l_discount')}) AS revenue
FROM dss_lineitem l JOIN pairs p ON l.orderkey = p.orderkey
LEFT JOIN cn ON p.custkey = cn.custkey
LEFT JOIN sn ON l.suppkey = sn.suppkey
GROUP BY 1, 2
"""

SUPPLY_MARGIN_BY_PART_TYPE_SQL = """
WITH uc AS (SELECT partkey, suppkey, min(supplycost) AS unit_cost FROM dss_partsupp GROUP BY partkey, suppkey),
pt AS (SELECT partkey, min(product_type) AS product_type FROM dss_part GROUP BY partkey),
x AS (SELECT pt.product_type, l.l_extendedprice * (1 - l.l_discount) AS revenue,
             l.l_quantity * uc.unit_cost AS cost,
             (uc.unit_cost IS NOT NULL AND l.l_discount IS NOT NULL) AS costed
      FROM dss_lineitem l
      LEFT JOIN uc ON l.partkey = uc.partkey AND l.suppkey = uc.suppkey
      LEFT JOIN pt ON l.partkey = pt.partkey)
SELECT product_type, count(*) AS lines, sum(CAST(costed AS BIGINT)) AS costed_lines,
       coalesce(sum(revenue) FILTER (WHERE costed), 0) AS revenue,
       coalesce(sum(cost) FILTER (WHERE costed), 0) AS cost,
       coalesce(sum(revenue) FILTER (WHERE costed), 0) - coalesce(sum(cost) FILTER (WHERE costed), 0) AS margin
FROM x GROUP BY product_type
"""

CHEAPEST_SUPPLIER_PER_PART_SQL = """
WITH q AS (SELECT partkey, suppkey, supplycost FROM dss_partsupp
           WHERE partkey IS NOT NULL AND suppkey IS NOT NULL AND supplycost IS NOT NULL)
SELECT partkey, suppkey, supplycost, suppliers FROM (
  SELECT partkey, suppkey, supplycost,
         count(DISTINCT suppkey) OVER (PARTITION BY partkey) AS suppliers,
         row_number() OVER (PARTITION BY partkey ORDER BY supplycost, suppkey) AS rn
  FROM q) WHERE rn = 1
"""

SEGMENT_PRIORITY_MATRIX_SQL = f"""
WITH seg AS (SELECT custkey, min({clean('mktsegment')}) AS segment FROM dss_customer GROUP BY custkey)
SELECT seg.segment, {clean('o.orderpriority')} AS priority, count(*) AS orders
FROM dss_order o LEFT JOIN seg ON o.custkey = seg.custkey
GROUP BY 1, 2
"""

RUNNING_REVENUE_BY_SHIP_DAY_SQL = f"""
WITH d AS (SELECT {ymd('l_shipdate')} AS ship_day, sum({net()}) AS day_revenue
           FROM dss_lineitem WHERE {ymd('l_shipdate')} IS NOT NULL GROUP BY 1)
SELECT ship_day, day_revenue,
       (SELECT sum(day_revenue) FROM d d2 WHERE d2.ship_day <= d.ship_day) AS cumulative_revenue
FROM d
"""

RETURNED_SHARE_BY_BRAND_SQL = """
WITH b AS (SELECT partkey, min(product_brand) AS brand FROM dss_part GROUP BY partkey)
SELECT b.brand, count(*) AS lines,
       sum(CASE WHEN l_returnflag IN ('R', 'A') THEN 1 ELSE 0 END) AS received,
       sum(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END) AS returned,
       CASE WHEN sum(CASE WHEN l_returnflag IN ('R', 'A') THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END)
                 / sum(CASE WHEN l_returnflag IN ('R', 'A') THEN 1 ELSE 0 END) END AS returned_share
FROM dss_lineitem l LEFT JOIN b ON l.partkey = b.partkey
GROUP BY b.brand
"""

LINE_STATUS_SUMMARY_SQL = """
SELECT l_returnflag, l_linestatus, count(*) AS lines, sum(l_quantity) AS sum_qty,
       sum(l_extendedprice) AS sum_base_price, sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc
FROM dss_lineitem GROUP BY 1, 2
"""
