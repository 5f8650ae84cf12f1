"""Approximate jobs checked against exact answers within their error bounds."""

from __future__ import annotations

import math

import pytest

from table_checks import data_dir, sql_frame
from ordernest.plans import approx
from ordernest.plans.sqltext import clean, delay, ymd

SOURCES = ["sf0.01", "odd"]


def _key(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("source", SOURCES)
def test_delay_quantiles_within_rank_error(spark, source):
    d = data_dir(source)
    got = {r.shipmode: r for r in approx.approx_delay_quantiles_by_shipmode_job(spark, d).collect()}
    rows = sql_frame(d, f"SELECT {clean('l_shipmode')} AS m, {delay()} AS d FROM dss_lineitem")
    groups: dict = {}
    for m, v in rows.itertuples(index=False):
        groups.setdefault(_key(m), []).append(None if v is None or v != v else int(v))
    assert set(got) == set(groups)
    for m, values in groups.items():
        n = len(values)
        assert got[m].lines == n
        present = [v for v in values if v is not None]
        for q, est in ((0.5, got[m].p50_delay), (0.9, got[m].p90_delay)):
            assert est in present
            below = sum(v < est for v in present)
            at_or_below = sum(v <= est for v in present)
            assert below <= q * n + 0.01 * n
            assert at_or_below >= q * n - 0.01 * n


@pytest.mark.parametrize("source", SOURCES)
def test_distinct_customers_within_error(spark, source):
    d = data_dir(source)
    got = {(r.nation, r.month): r.customers
           for r in approx.approx_distinct_customers_by_nation_month_job(spark, d).collect()}
    exact = sql_frame(d, f"""
        WITH cn AS (SELECT c.custkey, n.nation_name AS nation
                    FROM (SELECT custkey, min(nationkey) AS nationkey FROM dss_customer GROUP BY custkey) c
                    LEFT JOIN dss_nation n ON c.nationkey = n.nationkey)
        SELECT cn.nation, date_trunc('month', {ymd('o.orderdate')})::DATE AS month,
               count(DISTINCT o.custkey) AS customers
        FROM dss_order o LEFT JOIN cn ON o.custkey = cn.custkey
        WHERE o.custkey IS NOT NULL GROUP BY 1, 2""")
    want = {(_key(n), m.date() if hasattr(m, "date") else m): c for n, m, c in exact.itertuples(index=False)}
    assert set(got) == set(want)
    errors = [abs(got[k] - want[k]) / want[k] for k in want]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("source", SOURCES)
def test_top_suppliers(spark, source):
    d = data_dir(source)
    got = approx.approx_top_suppliers_by_lines_job(spark, d).orderBy("rank").collect()
    exact = sql_frame(d, "SELECT suppkey, count(*) AS n FROM dss_lineitem WHERE suppkey IS NOT NULL "
                         "GROUP BY suppkey ORDER BY n DESC, suppkey")
    counts = dict(exact.itertuples(index=False))
    total = sum(counts.values())
    assert [r.rank for r in got] == list(range(1, min(20, len(counts)) + 1))
    for r in got:
        assert abs(r.lines - counts[r.suppkey]) <= 0.001 * total
    ordered = sorted(counts.values(), reverse=True)
    twentieth = ordered[min(20, len(ordered)) - 1]
    listed = {r.suppkey for r in got}
    for s, n in counts.items():
        if n > twentieth + 0.002 * total:
            assert s in listed


@pytest.mark.parametrize("source", SOURCES)
def test_median_order_value(spark, source):
    d = data_dir(source)
    got = {r.segment: r for r in approx.approx_median_order_value_by_segment_job(spark, d).collect()}
    rows = sql_frame(d, f"""
        WITH s AS (SELECT custkey, min({clean('mktsegment')}) AS segment FROM dss_customer GROUP BY custkey)
        SELECT s.segment, o.totalprice FROM dss_order o LEFT JOIN s ON o.custkey = s.custkey""")
    groups: dict = {}
    for seg, total in rows.itertuples(index=False):
        groups.setdefault(_key(seg), []).append(total)
    assert set(got) == set(groups)
    for seg, totals in groups.items():
        n = len(totals)
        est = got[seg].median_total
        assert got[seg].orders == n
        assert est in totals
        assert sum(t < est for t in totals) <= 0.51 * n
        assert sum(t <= est for t in totals) >= 0.49 * n


@pytest.mark.parametrize("source", SOURCES)
def test_distinct_parts_per_supplier(spark, source):
    d = data_dir(source)
    got = {r.suppkey: (r.lines, r.parts) for r in approx.approx_distinct_parts_per_supplier_job(spark, d).collect()}
    exact = sql_frame(d, "SELECT suppkey, count(*), count(DISTINCT partkey) FROM dss_lineitem "
                         "WHERE suppkey IS NOT NULL AND partkey IS NOT NULL GROUP BY suppkey")
    want = {s: (n, p) for s, n, p in exact.itertuples(index=False)}
    assert got == want


def test_sample_orders_by_region(spark):
    d = data_dir("sf0.1")
    sample = approx.sample_orders_by_region_job(spark, d)
    got = {r.customer_region: r["count"] for r in sample.groupBy("customer_region").count().collect()}
    sizes = sql_frame(d, """
        WITH p AS (SELECT c.custkey, r.r_name AS region
                   FROM (SELECT custkey, min(nationkey) AS nationkey FROM dss_customer GROUP BY custkey) c
                   LEFT JOIN dss_nation n ON c.nationkey = n.nationkey
                   LEFT JOIN dss_region r ON n.regionkey = r.r_regionkey)
        SELECT p.region, count(*) FROM dss_order o LEFT JOIN p ON o.custkey = p.custkey GROUP BY 1""")
    for region, n in sizes.itertuples(index=False):
        k = got.get(_key(region), 0)
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01) + 2
    # sampled rows are input rows, unchanged
    orders = spark.read.parquet(f"{d}/dss_order.parquet")
    assert sample.drop("customer_region").exceptAll(orders).count() == 0
