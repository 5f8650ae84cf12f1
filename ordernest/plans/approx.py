"""Approximate dashboard measures and a stratified sample.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``): each task builds a
small sketch per group and only the sketches are shuffled, so the cost grows
with the number of groups, not of rows. Where an exact answer is just as
cheap (counts per supplier), the exact one is returned; it meets any error
bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordernest.functions.columns import clean_code
from ordernest.functions.dates import month_start, parse_date
from ordernest.operators.joins import aggregate_by_key, bounded_broadcast
from ordernest.plans.common import customer_nationkey, dated_lines, nation_names, table_job

# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01


def approx_delay_quantiles_by_shipmode(lineitem: DataFrame) -> DataFrame:
    """Lines and approximate median and 90th percentile of delay per cleaned ship mode."""
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    out = dated_lines(lineitem).groupBy(clean_code("l_shipmode").alias("shipmode")).agg(
        F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("shipmode", "lines", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p90_delay"))


def approx_distinct_customers_by_nation_month(order: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Approximate distinct buying customers per customer nation and order month."""
    names = bounded_broadcast(nation.select("nationkey", F.col("nation_name").alias("nation")))
    cust_nation = customer_nationkey(customer).join(names, "nationkey", "left").select("custkey", "nation")
    # distinct (customer, month) pairs first: a large account reaches the join
    # as one row per month, and distinct counts do not change
    pairs = aggregate_by_key(order.where(F.col("custkey").isNotNull()).select(
        "custkey", month_start(parse_date("orderdate")).alias("month")), ["custkey", "month"])
    j = pairs.join(cust_nation, "custkey", "left")
    return j.groupBy("nation", "month").agg(
        F.approx_count_distinct("custkey", DISTINCT_RSD).alias("customers"))


def approx_top_suppliers_by_lines(lineitem: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` suppliers with the most line items, ranked.

    Counts per supplier are combined map-side, so the shuffle carries one row
    per supplier and task; the top ``k`` are then taken per partition and
    merged (``TakeOrderedAndProject``). The counts are exact.
    """
    counts = lineitem.where(F.col("suppkey").isNotNull()).groupBy("suppkey").agg(
        F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), F.col("suppkey").asc()).limit(k)
    w = Window.orderBy(F.col("lines").desc(), F.col("suppkey").asc())
    return top.select(F.row_number().over(w).alias("rank"), "suppkey", "lines")


def approx_median_order_value_by_segment(order: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders and approximate median order total per cleaned market segment."""
    segments = aggregate_by_key(customer, "custkey", F.min(clean_code("mktsegment")).alias("segment"))
    j = order.select("custkey", "totalprice").join(segments, "custkey", "left")
    return j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("totalprice", 0.5, QUANTILE_ACCURACY).alias("median_total"))


def approx_distinct_parts_per_supplier(lineitem: DataFrame) -> DataFrame:
    """Lines and distinct parts per supplier.

    The distinct (supplier, part) pairs are formed first, partitioned on both
    columns, so a dominant supplier's parts spread over many tasks; the
    per-supplier count that follows moves one partial row per task. The
    count is exact.
    """
    pairs = lineitem.where(F.col("suppkey").isNotNull() & F.col("partkey").isNotNull()).groupBy(
        "suppkey", "partkey").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("suppkey").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("parts"))


def sample_orders_by_region(order: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame,
                            fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each order row kept independently with probability ``fraction``, with
    its customer region (the stratum). Sampling comes before the join, so
    only the sample meets the customers."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    sample = order.where(F.rand(seed) < F.lit(fraction))
    places = customer_nationkey(customer).join(nation_names(nation, region), "nationkey", "left").select(
        "custkey", F.col("region").alias("customer_region"))
    return sample.join(places, "custkey", "left").select(*order.columns, "customer_region")


approx_delay_quantiles_by_shipmode_job = table_job(approx_delay_quantiles_by_shipmode, ["dss_lineitem"])
approx_distinct_customers_by_nation_month_job = table_job(approx_distinct_customers_by_nation_month,
                                                     ["dss_order", "dss_customer", "dss_nation"])
approx_top_suppliers_by_lines_job = table_job(approx_top_suppliers_by_lines, ["dss_lineitem"])
approx_median_order_value_by_segment_job = table_job(approx_median_order_value_by_segment, ["dss_order", "dss_customer"])
approx_distinct_parts_per_supplier_job = table_job(approx_distinct_parts_per_supplier, ["dss_lineitem"])
sample_orders_by_region_job = table_job(sample_orders_by_region, ["dss_order", "dss_customer", "dss_nation", "dss_region"])
