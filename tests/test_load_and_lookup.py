"""Loading delivered files into the nested table, and lookups that must not miss."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from table_checks import data_dir

from ordernest.functions.casts import format_datetimes
from ordernest.functions.columns import clean_code, normal_address
from ordernest.plans.geo import customer_geo, nation_geo, supplier_geo
from ordernest.plans.nested import flatten_nested_orders, flatten_nested_orders_job, nested_orders, nested_orders_job
from ordernest.plans.staging import stage_source_files
from ordernest.schemas import ORDER, SOURCE_TABLES
from ordernest.sinks import write_partitioned
from ordernest.sources.delimited import scan_delimited, write_delimited
from ordernest.sources.tables import load_star_schema, read_table
from ordernest.streaming.jobs import StreamPaths, order_upserts


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_delivered_files_to_nested_table(spark, tmp_dir):
    for name in SOURCE_TABLES:
        write_delimited(read_table(spark, data_dir("sf0.001"), name), os.path.join(tmp_dir, f"{name}.csv"))
    want = nested_orders_job(spark, data_dir("sf0.001"))
    assert same_rows(nested_orders(load_star_schema(spark, tmp_dir, "csv")), want)
    staged = os.path.join(tmp_dir, "staged")
    stage_source_files(spark, tmp_dir, staged)
    assert same_rows(nested_orders(load_star_schema(spark, staged, "staged")), want)


def test_flat_rows_need_no_arrays(spark):
    flat = flatten_nested_orders_job(spark, data_dir("sf0.001"))
    assert "collect_list" not in flat._jdf.queryExecution().executedPlan().toString()
    assert same_rows(flat, flatten_nested_orders(nested_orders_job(spark, data_dir("sf0.001"))))


@pytest.mark.parametrize("use", [lambda d: d.collect(), lambda d: d.count(), lambda d: d.select(d.columns[0]).collect()])
def test_unknown_keys_fail_however_the_result_is_read(spark, use):
    nation, region, customer, supplier = (
        read_table(spark, data_dir("sf0.001"), f"dss_{n}") for n in ("nation", "region", "customer", "supplier"))
    for result in (nation_geo(nation, region.where("r_regionkey <> 1")),
                   customer_geo(customer, nation.where("nationkey > 5"), region),
                   supplier_geo(supplier, nation.where("nationkey > 5"), region)):
        with pytest.raises(Exception, match="no entry for key"):
            use(result)


def test_wall_clock_text_ignores_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' AS a, TIMESTAMP_NTZ '2024-03-10 02:30:00.0205' AS b, "
                       "CAST(NULL AS TIMESTAMP_NTZ) AS c")
        assert tuple(format_datetimes(df).first()) == ("2024-03-10 02:30:00.000000", "2024-03-10 02:30:00.020500", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_text_cleaning(spark):
    df = spark.createDataFrame([("\t air \n", "  "), (None, "Haupt\t STRASSE"), ("x", "haupt straße")], "c string, a string")
    rows = df.select(clean_code("c"), normal_address("a")).collect()
    assert [tuple(r) for r in rows] == [("AIR", ""), (None, "haupt strasse"), ("X", "haupt strasse")]


def test_quoted_fields(spark, tmp_dir):
    path = os.path.join(tmp_dir, "q.csv")
    with open(path, "w") as out:
        out.write('k;v\n1;""\n2;\n3;"a\nb"\n')
    rows = scan_delimited(spark, path, spark.createDataFrame([], "k long, v string").schema, line_breaks=True).collect()
    assert [tuple(r) for r in rows] == [(1, ""), (2, None), (3, "a\nb")]


def test_large_day_is_split_over_tasks(spark, tmp_dir):
    old = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    days = spark.range(200_000, numPartitions=8).select(
        F.xxhash64("id").alias("v"), F.when(F.col("id") < 50, dt.date(2024, 1, 1)).otherwise(dt.date(2024, 1, 2)).alias("orderdate"))
    try:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
        write_partitioned(days, os.path.join(tmp_dir, "d"))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", old)
    files = [len([f for f in os.listdir(os.path.join(tmp_dir, "d", f"orderdate=2024-01-0{n}")) if f.endswith(".parquet")]) for n in (1, 2)]
    assert files[0] == 1 and files[1] > 1


def test_later_row_of_a_file_replaces_the_earlier(spark, tmp_dir):
    # made-up order rows: the second one corrects the first
    rows = [tuple({"orderkey": 1, "totalprice": price}.get(f.name) for f in ORDER.fields) for price in (5.0, 9.0)]
    spark.createDataFrame(rows, ORDER).coalesce(1).write.parquet(os.path.join(tmp_dir, "in"))
    (part,) = [f for f in os.listdir(os.path.join(tmp_dir, "in")) if f.endswith(".parquet")]
    os.link(os.path.join(tmp_dir, "in", part), os.path.join(tmp_dir, "dss_order.parquet"))
    result = order_upserts(spark, tmp_dir, StreamPaths.fresh(spark, "corrected_order"))
    assert [r.totalprice for r in result.collect()] == [9.0]
