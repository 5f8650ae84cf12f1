"""Physical plans: no Python evaluation or Cartesian products, small lookups
broadcast, one line-item exchange per join key, filters and pruning at the scan."""

from __future__ import annotations

import re
from contextlib import contextmanager

from table_checks import data_dir
from ordernest.plans import approx, enrich, extracts, nested
from ordernest.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def _conf(spark, **values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_nested_plan_is_jvm_only(spark):
    plan = _plan(nested.nested_orders_job(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "BroadcastExchange" in plan


def test_line_items_cross_one_exchange_per_key(spark):
    d = data_dir("sf0.1")
    with _conf(spark, **{"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        t = {n: read_table(spark, d, n) for n in
             ["dss_lineitem", "dss_part", "dss_supplier", "dss_nation", "dss_region", "dss_partsupp"]}
        plan = _plan(enrich.items_enriched(t["dss_lineitem"], t["dss_part"], t["dss_supplier"], t["dss_nation"],
                                           t["dss_region"], t["dss_partsupp"]))
    scan = re.search(r"FileScan parquet \[orderkey#(\d+)L,partkey#(\d+)L,suppkey#(\d+)L", plan)
    assert scan, plan
    partkey, suppkey = scan.group(2), scan.group(3)
    # part and part-supplier share one exchange of the line items on partkey
    assert len(re.findall(rf"Exchange hashpartitioning\(partkey#{partkey}L[,)]", plan)) == 1
    assert len(re.findall(rf"Exchange hashpartitioning\(suppkey#{suppkey}L[,)]", plan)) == 1
    assert f"hashpartitioning(partkey#{partkey}L, suppkey#{suppkey}L" not in plan


def test_key_filter_reaches_the_scan(spark):
    plan = _plan(extracts.customer_orders_since_job(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(custkey,7\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(orderdate,2024\)", plan)


def test_columns_pruned_at_the_scan(spark):
    plan = _plan(enrich.orders_enriched_job(spark, data_dir("sf0.01")))
    read_schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert read_schemas
    assert all("phone" not in s and "acctbal" not in s and "clerk" not in s for s in read_schemas)


SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def _final_plan(spark, job):
    with _conf(spark, **SMALL_SKEW_THRESHOLDS):
        df = job(spark, data_dir("sf0.1"))
        df.collect()
        return _plan(df)


def test_dominant_supplier_partition_is_split(spark):
    """With skew thresholds scaled down to the test data, adaptive execution
    splits the partition of the supplier that holds a tenth of all lines."""
    plan = _final_plan(spark, enrich.items_enriched_job)
    assert re.search(r"SortMergeJoin\(skew=true\) \[suppkey#\d+L\], \[suppkey#\d+L\], LeftOuter", plan), plan


def test_large_account_partition_is_split(spark):
    """The customer holding a large share of the orders meets the segment
    lookup in a split partition, not in one task."""
    plan = _final_plan(spark, approx.approx_median_order_value_by_segment_job)
    assert re.search(r"SortMergeJoin\(skew=true\) \[custkey#\d+L\], \[custkey#\d+L\], LeftOuter", plan), plan
