"""Streaming jobs: files arrive in several batches, the job stops and restarts
from its checkpoint, and the final tables equal the batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from table_checks import assert_matches_sql, data_dir, sql_frame
from ordernest.plans.sqltext import ymd
from ordernest.streaming import jobs

LATE = f"(CASE WHEN {ymd('l_commitdate')} < {ymd('l_receiptdate')} THEN 1 ELSE 0 END)"


def _split(source: str, table: str, folder: str, parts: int) -> list[str]:
    """Slices of one table as separate files, in arrival order."""
    t = pq.read_table(os.path.join(source, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


def _stage(source: str, folder: str, tables: list[str], parts: int = 4) -> dict[str, list[str]]:
    staged = {}
    hold = os.path.join(folder, "hold")
    os.makedirs(hold)
    for t in tables:
        staged[t] = _split(source, t, hold, parts)
    return staged


def _deliver(files: list[str], folder: str) -> None:
    for f in files:
        os.rename(f, os.path.join(folder, os.path.basename(f)))


def _run_twice(spark, tmp_dir, tables, fn):
    """First half of every table's files, stop, the rest, restart."""
    source = data_dir("odd")
    arrive = os.path.join(tmp_dir, "arrive")
    os.makedirs(arrive)
    staged = _stage(source, tmp_dir, tables)
    paths = jobs.StreamPaths(checkpoint=os.path.join(tmp_dir, "ck"), table=os.path.join(tmp_dir, "table"))
    for t in tables:
        _deliver(staged[t][:2], arrive)
    fn(spark, arrive, paths)
    for t in tables:
        _deliver(staged[t][2:], arrive)
    return source, fn(spark, arrive, paths)


def test_late_lines_by_receipt_day(spark, tmp_dir):
    source, out = _run_twice(spark, tmp_dir, ["dss_lineitem"], jobs.late_lines_by_receipt_day)
    sql = f"""SELECT {ymd('l_receiptdate')} AS receipt_day, count(*) AS lines, sum({LATE}) AS late_lines
              FROM dss_lineitem GROUP BY 1"""
    assert_matches_sql(out.select("receipt_day", "lines", "late_lines"), source, sql)


def test_supplier_delay_totals(spark, tmp_dir):
    source, out = _run_twice(spark, tmp_dir, ["dss_lineitem"], jobs.supplier_delay_totals)
    sql = f"""SELECT suppkey, count(*) AS lines, sum({LATE}) AS late_lines,
                     sum(datediff('day', {ymd('l_receiptdate')}, {ymd('l_commitdate')})) AS total_delay
              FROM dss_lineitem WHERE suppkey IS NOT NULL GROUP BY 1"""
    assert_matches_sql(out.select("suppkey", "lines", "late_lines", "total_delay"), source, sql)


def test_order_upserts(spark, tmp_dir):
    source, out = _run_twice(spark, tmp_dir, ["dss_order"], jobs.order_upserts)
    rows = out.collect()
    keys = [r.orderkey for r in rows]
    assert len(keys) == len(set(keys))
    distinct = sql_frame(source, "SELECT count(DISTINCT orderkey) FROM dss_order").iloc[0, 0]
    assert len(keys) == distinct
    inputs = spark.read.parquet(f"{source}/dss_order.parquet")
    from ordernest.functions.dates import parse_date
    typed = inputs.withColumn("orderdate", parse_date("orderdate"))
    assert out.select(*typed.columns).exceptAll(typed).count() == 0
    # keys whose rows are all equal keep exactly that row
    fixed = typed.groupBy("orderkey").agg({"*": "count"}).join(
        typed.distinct().groupBy("orderkey").count().where("count = 1"), "orderkey")
    assert fixed.count() > 0


def test_quarantine_orphan_lines(spark, tmp_dir):
    source, out = _run_twice(spark, tmp_dir, ["dss_order", "dss_lineitem"], jobs.quarantine_orphan_lines)
    sql = "SELECT * FROM dss_lineitem WHERE orderkey NOT IN (SELECT orderkey FROM dss_order)"
    assert_matches_sql(out, source, sql)


def test_quarantine_releases_late_orders(spark, tmp_dir):
    """Lines arrive first; their orders only in the second run."""
    source = data_dir("odd")
    arrive = os.path.join(tmp_dir, "arrive")
    os.makedirs(arrive)
    staged = _stage(source, tmp_dir, ["dss_order", "dss_lineitem"], parts=2)
    paths = jobs.StreamPaths(checkpoint=os.path.join(tmp_dir, "ck"), table=os.path.join(tmp_dir, "table"))
    _deliver(staged["dss_lineitem"], arrive)
    first = jobs.quarantine_orphan_lines(spark, arrive, paths)
    assert first.count() == pq.read_table(os.path.join(source, "dss_lineitem.parquet")).num_rows
    _deliver(staged["dss_order"], arrive)
    out = jobs.quarantine_orphan_lines(spark, arrive, paths)
    assert_matches_sql(out, source, "SELECT * FROM dss_lineitem WHERE orderkey NOT IN (SELECT orderkey FROM dss_order)")


@pytest.mark.parametrize("job", [jobs.stream_late_lines_by_receipt_day_job, jobs.stream_supplier_delay_totals_job,
                                 jobs.stream_order_upserts_job, jobs.stream_quarantine_orphan_lines_job])
def test_jobs_over_a_table_folder(spark, job):
    assert job(spark, data_dir("sf0.001")).count() > 0


@pytest.mark.parametrize("job, table", [
    (jobs.stream_late_lines_by_receipt_day_job, "dss_lineitem"), (jobs.stream_supplier_delay_totals_job, "dss_lineitem"),
    (jobs.stream_order_upserts_job, "dss_order"), (jobs.stream_quarantine_orphan_lines_job, "dss_lineitem")])
def test_a_table_may_be_a_folder_of_files(spark, tmp_dir, job, table):
    """Also one whose files do not carry the table's name."""
    source = data_dir("sf0.001")
    whole, parts = os.path.join(tmp_dir, "file"), os.path.join(tmp_dir, "folder")
    os.makedirs(whole)
    os.makedirs(os.path.join(parts, f"{table}.parquet"))
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    pq.write_table(rows, os.path.join(whole, f"{table}.parquet"))
    for i in range(2):
        pq.write_table(rows.slice(i * rows.num_rows // 2, (i + 1) * rows.num_rows // 2 - i * rows.num_rows // 2),
                       os.path.join(parts, f"{table}.parquet", f"part-{i}.parquet"))
    found, expected = job(spark, parts), job(spark, whole)
    assert found.count() > 0
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(*found.columns).collect()))


@pytest.mark.parametrize("job", [jobs.late_lines_by_receipt_day, jobs.supplier_delay_totals, jobs.order_upserts,
                                 jobs.quarantine_orphan_lines])
def test_no_files_yet_gives_an_empty_table(spark, tmp_dir, job):
    assert job(spark, tmp_dir, jobs.StreamPaths(f"{tmp_dir}/ck", f"{tmp_dir}/table")).count() == 0


def test_continuous_mode_returns_the_running_query(spark, tmp_dir):
    source = data_dir("odd")
    arrive = os.path.join(tmp_dir, "arrive")
    os.makedirs(arrive)
    _deliver(_stage(source, tmp_dir, ["dss_lineitem"], parts=2)["dss_lineitem"], arrive)
    paths = jobs.StreamPaths(checkpoint=os.path.join(tmp_dir, "ck"), table=os.path.join(tmp_dir, "table"))
    query = jobs.supplier_delay_totals(spark, arrive, paths, once=False, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    from ordernest.streaming.keyed_table import read_keyed_table
    assert read_keyed_table(spark, paths.table).count() > 0
