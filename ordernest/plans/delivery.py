"""Delivery analytics: lateness, delay and transit over the line items.

Every job aggregates the line items first (partial aggregation runs before
the shuffle) and only then joins the much smaller per-key results to
suppliers or orders. A dominant supplier therefore never concentrates raw
line items in one task: what crosses the network is one partial row per key
and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordernest.functions.columns import clean_code, net_revenue
from ordernest.functions.dates import month_start, parse_date
from ordernest.plans.common import as_int, dated_lines, nation_names, running_total, supplier_nationkey, table_job
from ordernest.plans.sqltext import clean, delay, net, ymd
from ordernest.session import stored


def _supplier_places(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """``suppkey, nation, region`` per supplier key."""
    return supplier_nationkey(supplier).join(nation_names(nation, region), "nationkey", "left").drop("nationkey")


def _per_supplier(lineitem: DataFrame) -> DataFrame:
    """Lines and late lines per supplier key (NULL key included)."""
    return dated_lines(lineitem).groupBy("suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_int("late")).alias("late_lines"))


def late_share_by_supplier_region(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame,
                                  region: DataFrame) -> DataFrame:
    """Lines, late lines and late share per supplier region (NULL for unknown suppliers)."""
    per_supp = _per_supplier(lineitem).join(_supplier_places(supplier, nation, region), "suppkey", "left")
    out = per_supp.groupBy(F.col("region").alias("supplier_region")).agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"))
    return out.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def on_time_orders_by_month(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per month of the order date: orders with lines, those with no late line, and their share."""
    first_date = order.groupBy("orderkey").agg(F.min(parse_date("orderdate")).alias("orderdate"))
    any_late = dated_lines(lineitem).groupBy("orderkey").agg(F.max(as_int("late")).alias("any_late"))
    per_order = first_date.join(any_late, "orderkey")
    out = per_order.groupBy(month_start("orderdate").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(1 - F.col("any_late")).alias("on_time_orders"))
    return out.withColumn("on_time_share", F.col("on_time_orders") / F.col("orders"))


def delay_stats_by_shipmode(lineitem: DataFrame) -> DataFrame:
    """Lines, late lines and average, smallest and largest delay per cleaned ship mode."""
    return dated_lines(lineitem).groupBy(clean_code("l_shipmode").alias("shipmode")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_int("late")).alias("late_lines"),
        F.avg("delay").alias("avg_delay"), F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"))


def supplier_delivery_scorecard(lineitem: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per supplier key in the line items: name, lines, late lines, average and worst delay."""
    stats = dated_lines(lineitem).where(F.col("suppkey").isNotNull()).groupBy("suppkey").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_int("late")).alias("late_lines"),
        F.avg("delay").alias("avg_delay"), F.min("delay").alias("worst_delay"))
    names = supplier.groupBy("suppkey").agg(F.min("supplier_name").alias("supplier_name"))
    return stats.join(names, "suppkey", "left").select(
        "suppkey", "supplier_name", "lines", "late_lines", "avg_delay", "worst_delay")


def late_streak_by_supplier(lineitem: DataFrame) -> DataFrame:
    """Per supplier: lines, late lines and the longest run of consecutive late
    lines in order of receipt, then commit date.

    Lines with the same supplier, receipt and commit date share their
    lateness, so they are first collapsed to one weighted row. A supplier then
    holds at most one row per (receipt, commit) pair - bounded by the calendar,
    not by its volume - before the ordered window runs per supplier.
    """
    slots = (
        dated_lines(lineitem).where(F.col("suppkey").isNotNull())
        .groupBy("suppkey", "receiptdate", "commitdate")
        .agg(F.count(F.lit(1)).alias("n"), F.max(as_int("late")).alias("late"))
    )
    w = Window.partitionBy("suppkey").orderBy(
        F.col("receiptdate").asc_nulls_first(), F.col("commitdate").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = slots.withColumn("run", F.sum(1 - F.col("late")).over(w))
    longest = (
        runs.where(F.col("late") == 1).groupBy("suppkey", "run").agg(F.sum("n").alias("run_lines"))
        .groupBy("suppkey").agg(F.max("run_lines").alias("longest_late_run"))
    )
    totals = slots.groupBy("suppkey").agg(F.sum("n").alias("lines"), F.sum(F.col("n") * F.col("late")).alias("late_lines"))
    return totals.join(longest, "suppkey", "left").select(
        "suppkey", "lines", "late_lines", F.coalesce("longest_late_run", F.lit(0)).alias("longest_late_run"))


def transit_backlog_by_day(lineitem: DataFrame) -> DataFrame:
    """Line items in transit (shipped, not yet received) on every calendar day
    from the first ship date to the day before the last receipt date.

    Each line contributes +1 on its ship day and -1 on its receipt day; the
    per-day sums are small (one row per calendar day) and a running total over
    the day sequence gives the backlog. Nothing is expanded per line and day.
    """
    dates = dated_lines(lineitem).groupBy("shipdate", "receiptdate").agg(F.count(F.lit(1)).alias("n"))
    dates = stored(dates, "transit_dates")  # small, and read several times below
    moving = dates.where(F.col("shipdate") < F.col("receiptdate"))
    deltas = (
        moving.select(F.col("shipdate").alias("day"), F.col("n").alias("delta"))
        .unionByName(moving.select(F.col("receiptdate").alias("day"), (-F.col("n")).alias("delta")))
        .groupBy("day").agg(F.sum("delta").alias("delta"))
    )
    span = dates.agg(F.min("shipdate").alias("lo"), F.max("receiptdate").alias("hi"))
    days = span.where(F.col("lo") < F.col("hi")).select(
        F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("day"))
    per_day = days.join(deltas, "day", "left").select("day", F.coalesce("delta", F.lit(0)).alias("delta"))
    backlog = running_total(per_day, "day", "delta", "in_transit")
    return backlog.select("day", F.col("in_transit").cast("long").alias("in_transit"))


def lead_time_by_priority(order: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Per cleaned order priority: lines, average days from order to ship and to receipt.

    Line dates are summed per order first (as day numbers), so the join to the
    orders carries one row per order instead of one per line.
    """
    lines = dated_lines(lineitem)
    per_order = lines.groupBy("orderkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.unix_date("shipdate")).alias("ship_days"), F.count("shipdate").alias("n_ship"),
        F.sum(F.unix_date("receiptdate")).alias("receipt_days"), F.count("receiptdate").alias("n_receipt"),
    )
    versions = order.select("orderkey", "orderdate", "orderpriority").distinct().select(
        "orderkey", F.unix_date(parse_date("orderdate")).alias("od"),
        clean_code("orderpriority").alias("priority"))
    j = versions.join(per_order, "orderkey")
    has_od = F.col("od").isNotNull()
    return j.groupBy("priority").agg(
        F.sum("n").alias("lines"),
        (F.sum(F.when(has_od, F.col("ship_days") - F.col("n_ship") * F.col("od")))
         / F.sum(F.when(has_od, F.col("n_ship")))).alias("avg_days_to_ship"),
        (F.sum(F.when(has_od, F.col("receipt_days") - F.col("n_receipt") * F.col("od")))
         / F.sum(F.when(has_od, F.col("n_receipt")))).alias("avg_days_to_receipt"),
    )


def late_lines_rollup(lineitem: DataFrame, supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Lines and late lines per (region, nation) of the supplier, per region and in total."""
    per_supp = _per_supplier(lineitem).join(_supplier_places(supplier, nation, region), "suppkey", "left")
    rolled = per_supp.rollup("region", "nation").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "nation").when(F.col("gid") == 1, "region").otherwise("total")
    return rolled.select(level.alias("level"), "region", "nation", "lines", "late_lines")


def top_late_parts(lineitem: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` parts with the most late lines (ties: smaller partkey first)."""
    counts = (
        dated_lines(lineitem).where(F.col("late") & F.col("partkey").isNotNull())
        .groupBy("partkey").agg(F.count(F.lit(1)).alias("late_lines"))
    )
    top = counts.orderBy(F.col("late_lines").desc(), F.col("partkey").asc()).limit(k)
    w = Window.orderBy(F.col("late_lines").desc(), F.col("partkey").asc())
    return top.select(F.row_number().over(w).alias("rank"), "partkey", "late_lines")


def delay_histogram(lineitem: DataFrame) -> DataFrame:
    """Number of line items per delay value in days."""
    return dated_lines(lineitem).groupBy("delay").agg(F.count(F.lit(1)).alias("lines"))


def supplier_weekly_shipments(lineitem: DataFrame) -> DataFrame:
    """Per supplier and ship week (starting Monday): lines, quantity and net
    revenue shipped, and the lines that arrived late - the weekly load each
    supplier puts on the carriers. Aggregated map-side, so a dominant
    supplier's weeks are combined before the shuffle."""
    lines = dated_lines(lineitem).where(F.col("suppkey").isNotNull() & F.col("shipdate").isNotNull())
    return lines.groupBy("suppkey", F.date_trunc("week", "shipdate").cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("l_quantity").alias("quantity"),
        F.sum(net_revenue()).alias("revenue"), F.sum(as_int("late")).alias("late_lines"))


late_share_by_supplier_region_job = table_job(late_share_by_supplier_region,
                                         ["dss_lineitem", "dss_supplier", "dss_nation", "dss_region"])
on_time_orders_by_month_job = table_job(on_time_orders_by_month, ["dss_order", "dss_lineitem"])
delay_stats_by_shipmode_job = table_job(delay_stats_by_shipmode, ["dss_lineitem"])
supplier_delivery_scorecard_job = table_job(supplier_delivery_scorecard, ["dss_lineitem", "dss_supplier"])
late_streak_by_supplier_job = table_job(late_streak_by_supplier, ["dss_lineitem"])
transit_backlog_by_day_job = table_job(transit_backlog_by_day, ["dss_lineitem"])
lead_time_by_priority_job = table_job(lead_time_by_priority, ["dss_order", "dss_lineitem"])
late_lines_rollup_job = table_job(late_lines_rollup, ["dss_lineitem", "dss_supplier", "dss_nation", "dss_region"])
top_late_parts_job = table_job(top_late_parts, ["dss_lineitem"])
delay_histogram_job = table_job(delay_histogram, ["dss_lineitem"])
supplier_weekly_shipments_job = table_job(supplier_weekly_shipments, ["dss_lineitem"])


_LATE = f"(CASE WHEN {ymd('l_commitdate')} < {ymd('l_receiptdate')} THEN 1 ELSE 0 END)"

_SUPPLIER_PLACES = """
  SELECT s.suppkey, n.nation_name AS nation, r.r_name AS region
  FROM (SELECT suppkey, min(nationkey) AS nationkey FROM dss_supplier GROUP BY suppkey) s
  LEFT JOIN dss_nation n ON s.nationkey = n.nationkey
  LEFT JOIN dss_region r ON n.regionkey = r.r_regionkey
"""

LATE_SHARE_BY_SUPPLIER_REGION_SQL = f"""
SELECT p.region AS supplier_region, count(*) AS lines, sum({_LATE}) AS late_lines,
       sum({_LATE}) / count(*) AS late_share
FROM dss_lineitem l LEFT JOIN ({_SUPPLIER_PLACES}) p ON l.suppkey = p.suppkey
GROUP BY p.region
"""

ON_TIME_ORDERS_BY_MONTH_SQL = f"""
WITH o AS (SELECT orderkey, min({ymd('orderdate')}) AS d FROM dss_order GROUP BY orderkey),
     l AS (SELECT orderkey, max({_LATE}) AS any_late FROM dss_lineitem GROUP BY orderkey)
SELECT date_trunc('month', o.d)::DATE AS month, count(*) AS orders, sum(1 - l.any_late) AS on_time_orders,
       sum(1 - l.any_late) / count(*) AS on_time_share
FROM o JOIN l ON o.orderkey = l.orderkey
GROUP BY 1
"""

DELAY_STATS_BY_SHIPMODE_SQL = f"""
SELECT {clean('l_shipmode')} AS shipmode, count(*) AS lines, sum({_LATE}) AS late_lines,
       avg({delay()}) AS avg_delay, min({delay()}) AS min_delay, max({delay()}) AS max_delay
FROM dss_lineitem GROUP BY 1
"""

SUPPLIER_DELIVERY_SCORECARD_SQL = f"""
SELECT l.suppkey, s.supplier_name, count(*) AS lines, sum({_LATE}) AS late_lines,
       avg({delay()}) AS avg_delay, min({delay()}) AS worst_delay
FROM dss_lineitem l
LEFT JOIN (SELECT suppkey, min(supplier_name) AS supplier_name FROM dss_supplier GROUP BY suppkey) s
  ON l.suppkey = s.suppkey
WHERE l.suppkey IS NOT NULL
GROUP BY l.suppkey, s.supplier_name
"""

# Gaps and islands over the rows themselves, one island per run of late rows.
LATE_STREAK_BY_SUPPLIER_SQL = f"""
WITH r AS (
  SELECT suppkey, {_LATE} AS late, {ymd('l_receiptdate')} AS rd, {ymd('l_commitdate')} AS cd
  FROM dss_lineitem WHERE suppkey IS NOT NULL),
g AS (
  SELECT suppkey, rd, cd, count(*) AS n, max(late) AS late FROM r GROUP BY suppkey, rd, cd),
i AS (
  SELECT *, sum(1 - late) OVER (PARTITION BY suppkey ORDER BY rd NULLS FIRST, cd NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island FROM g),
runs AS (SELECT suppkey, island, sum(n) AS run_lines FROM i WHERE late = 1 GROUP BY suppkey, island)
SELECT t.suppkey, t.lines, t.late_lines, coalesce(m.longest, 0) AS longest_late_run
FROM (SELECT suppkey, count(*) AS lines, sum(late) AS late_lines FROM r GROUP BY suppkey) t
LEFT JOIN (SELECT suppkey, max(run_lines) AS longest FROM runs GROUP BY suppkey) m ON t.suppkey = m.suppkey
"""

# Brute force: every day of the span against every line.
TRANSIT_BACKLOG_BY_DAY_SQL = f"""
WITH l AS (SELECT {ymd('l_shipdate')} AS s, {ymd('l_receiptdate')} AS r FROM dss_lineitem),
days AS (SELECT unnest(generate_series((SELECT min(s) FROM l), (SELECT max(r) FROM l) - 1,
                                       INTERVAL 1 DAY))::DATE AS day)
SELECT days.day, (SELECT count(*) FROM l WHERE l.s <= days.day AND days.day < l.r) AS in_transit
FROM days
"""

LEAD_TIME_BY_PRIORITY_SQL = f"""
WITH v AS (SELECT DISTINCT orderkey, orderdate, orderpriority FROM dss_order)
SELECT {clean('v.orderpriority')} AS priority, count(*) AS lines,
       avg(datediff('day', {ymd('v.orderdate')}, {ymd('l.l_shipdate')})) AS avg_days_to_ship,
       avg(datediff('day', {ymd('v.orderdate')}, {ymd('l.l_receiptdate')})) AS avg_days_to_receipt
FROM dss_lineitem l JOIN v ON l.orderkey = v.orderkey
GROUP BY 1
"""

LATE_LINES_ROLLUP_SQL = f"""
WITH x AS (
  SELECT p.region, p.nation, {_LATE} AS late
  FROM dss_lineitem l LEFT JOIN ({_SUPPLIER_PLACES}) p ON l.suppkey = p.suppkey)
SELECT 'nation' AS level, region, nation, count(*) AS lines, sum(late) AS late_lines FROM x GROUP BY region, nation
UNION ALL
SELECT 'region', region, NULL, count(*), sum(late) FROM x GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(late) FROM x
"""

TOP_LATE_PARTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY late_lines DESC, partkey) AS INTEGER) AS rank, partkey, late_lines
FROM (SELECT partkey, count(*) AS late_lines FROM dss_lineitem
      WHERE {_LATE} = 1 AND partkey IS NOT NULL GROUP BY partkey)
QUALIFY rank <= 10
"""

SUPPLIER_WEEKLY_SHIPMENTS_SQL = f"""
SELECT suppkey, CAST(date_trunc('week', {ymd('l_shipdate')}) AS DATE) AS week, count(*) AS lines,
       sum(l_quantity) AS quantity, sum({net()}) AS revenue, sum({_LATE}) AS late_lines
FROM dss_lineitem WHERE suppkey IS NOT NULL AND {ymd('l_shipdate')} IS NOT NULL
GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = f"""
SELECT {delay()} AS delay, count(*) AS lines FROM dss_lineitem GROUP BY 1
"""
