"""Delimited deliveries: malformed lines, empty fields, the development drop, and the refreshed nested table."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.plans.development_drop import count_rows_per_key, export_development_drop
from ordernest.plans.nested import nested_orders
from ordernest.plans.refresh import nest_by_day, publish_refresh, read_nested_orders, refresh_nested_orders, stage_refresh
from ordernest.schemas import SOURCE_TABLES
from ordernest.sources.delimited import scan_delimited, split_rejected
from ordernest.sources.tables import load_star_schema
from table_checks import data_dir

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("d", T.DateType()), T.StructField("t", T.StringType()),
                       T.StructField("x", T.DoubleType())])


def write(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(["k;d;t;x", *lines]) + "\n")
    return path


def test_empty_fields(spark, tmp_dir):
    path = write(os.path.join(tmp_dir, "empty.csv"), ['1;2024-1-2;"";""', '"";;;', '"3";"2024-01-02";"a;""b""";"1.5"'])
    day = dt.date(2024, 1, 2)
    assert [tuple(r) for r in scan_delimited(spark, path, SCHEMA).collect()] == [
        (1, day, "", None), (None, None, None, None), (3, day, 'a;"b"', 1.5)]


def test_unreadable_number_fails(spark, tmp_dir):
    path = write(os.path.join(tmp_dir, "bad.csv"), ["1;;a;one"])
    with pytest.raises(PySparkException, match="column x"):
        scan_delimited(spark, path, SCHEMA).collect()


def test_split_rejected(spark):
    lines = ['1;2024-1-2;"a;b";2.5', '2;;;', '3;2024-01-02;a', "4;2024-01-02;a;1;x", "x5;;;", "6;2024-02-30;a;1", '7;;"";""', "", '"8";;"open', None]
    found = split_rejected(spark.createDataFrame([(x,) for x in lines], "line string"), SCHEMA).collect()
    good = {r["line"]: (r["k"], r["d"], r["t"], r["x"]) for r in found if not r["rejected"]}
    assert good == {lines[0]: (1, dt.date(2024, 1, 2), "a;b", 2.5), lines[1]: (2, None, None, None), lines[6]: (7, None, "", None)}
    assert len(found) == len(lines)
    assert [r["first_field"] for r in found[2:6]] == ["3", "4", "x5", "6"]


def test_development_drop(spark, tmp_dir):
    tables = load_star_schema(spark, data_dir("odd"))
    fraction = 0.2
    drop_dir = os.path.join(tmp_dir, "drop")
    export_development_drop(tables, drop_dir, fraction)
    drop = {name: scan_delimited(spark, f"{drop_dir}/{name}.csv", schema) for name, schema in SOURCE_TABLES.items()}
    assert all(sum(f.startswith("part-") for f in os.listdir(f"{drop_dir}/{name}.csv")) == 1 for name in drop)

    def keys(name, *columns):
        return {tuple(r) for r in drop[name].select(*columns).collect() if None not in r}

    kept = [k for (k,) in keys("dss_order", "orderkey")]
    n = tables["dss_order"].select("orderkey").distinct().count()
    assert abs(len(kept) - n * fraction) <= 4 * math.sqrt(n * fraction) + 2
    expected = {
        "dss_order": F.col("orderkey").isin(kept), "dss_lineitem": F.col("orderkey").isin(kept),
        "dss_customer": F.col("custkey").isin([k for (k,) in keys("dss_order", "custkey")]),
        "dss_part": F.col("partkey").isin([k for (k,) in keys("dss_lineitem", "partkey")]),
        "dss_supplier": F.col("suppkey").isin([k for (k,) in keys("dss_lineitem", "suppkey")]),
        "dss_partsupp": F.concat_ws("|", "partkey", "suppkey").isin([f"{p}|{s}" for p, s in keys("dss_lineitem", "partkey", "suppkey")])}
    for name, df in drop.items():
        want = tables[name].where(expected.get(name, F.lit(True)))
        assert df.exceptAll(want).count() == want.exceptAll(df).count() == 0, name
    assert count_rows_per_key(spark, drop_dir).agg(F.sum("row_count")).first()[0] == sum(df.count() for df in drop.values())


def test_refresh_equals_full_load(spark, tmp_dir):
    tables = load_star_schema(spark, data_dir("odd"))
    store = os.path.join(tmp_dir, "store")
    recent_order, recent_line = F.col("orderdate") >= "2022", F.col("orderkey") % 3 == 0
    for orders, lines in ((~recent_order, ~recent_line), (recent_order, recent_line), (F.lit(False), F.lit(False))):
        before = {f: os.path.getmtime(os.path.join(store, "orders", f)) for f in os.listdir(f"{store}/orders")} if os.path.exists(store) else {}
        refresh_nested_orders(spark, store, tables | {
            "dss_order": tables["dss_order"].where(orders), "dss_lineitem": tables["dss_lineitem"].where(lines)})
    # the last drop was empty
    assert before == {f: os.path.getmtime(os.path.join(store, "orders", f)) for f in os.listdir(f"{store}/orders")}
    full, kept = nested_orders(tables), read_nested_orders(spark, store)
    assert kept.count() == full.count()
    assert kept.exceptAll(full).count() == full.exceptAll(kept).count() == 0


def test_items_cross_one_exchange_to_their_day(spark, tmp_dir):
    nested_orders(load_star_schema(spark, data_dir("odd"))).write.parquet(f"{tmp_dir}/full")
    full = spark.read.parquet(f"{tmp_dir}/full")
    once = full.dropDuplicates(["orderkey", "orderdate"])
    once.select("orderkey", "orderdate", F.explode("items").alias("item")).write.parquet(f"{tmp_dir}/items")
    bare = full.withColumn("items", F.array().cast(full.schema["items"].dataType))
    day = full.groupBy("orderdate").count().orderBy(F.desc("count")).first()["orderdate"]
    for large_days in ({}, {day: 3}):
        found = nest_by_day(bare, spark.read.parquet(f"{tmp_dir}/items"), large_days)
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert found.count() == full.count()
        assert found.exceptAll(full).count() == full.exceptAll(found).count() == 0


def test_staged_days_are_moved_not_written_again(spark, tmp_dir):
    tables = load_star_schema(spark, data_dir("odd"))
    store = os.path.join(tmp_dir, "store")

    def files(folder):
        return {f for _, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}

    for recent in (~(F.col("orderdate") >= "2022"), F.col("orderdate") >= "2022"):
        staged = stage_refresh(spark, store, tables | {"dss_order": tables["dss_order"].where(recent)})
        written = files(staged.days)
        publish_refresh(staged, store)
        publish_refresh(staged, store)  # as after a failure
        assert written and written <= files(f"{store}/orders")
