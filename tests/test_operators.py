"""Hand-worked cases for the operators, sources and sinks, and one small
delimited drop run end to end. All names, keys and values are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.functions import composite_key, delivery_delay, format_datetimes, parse_date, parse_date_strict
from ordernest.operators import (
    cogroup, conform_schema, filter_key_since, filter_since, left_join_first, lookup_join, nest_join,
    project_rename, rebalance,
)
from ordernest.plans.nested import flatten_nested_orders, nested_orders
from ordernest.plans.staging import stage_source_files
from ordernest.schemas import NESTED_ORDER, SOURCE_TABLES
from ordernest.sinks import write_partitioned, write_table, write_text
from ordernest.sources import scan_delimited, scan_text, split_fields

DROP = {
    "dss_region": ['0;"AFRICA";"c"', '1;"AMERICA";"c"'],
    "dss_nation": ['0;"ALGERIA";0;"c"', '2;"BRAZIL";1;"c"'],
    "dss_customer": ['1;"Customer#1";"Addr 1";2;"11";10.00;"BUILDING";"c"',
                     '2;"Customer#2";"Addr 2";0;"12";20.00;"MACHINERY";"c"'],
    "dss_order": ['1;1;"O";300.50;"1996-01-02";"5-LOW";"Clerk#1";0;"c"',
                  '2;2;"F";10.00;"1996-2-3";"1-URGENT";"Clerk#1";0;"c"',
                  '3;99;"P";50.00;"1997-12-31";"2-HIGH";"Clerk#2";0;"c"'],
    "dss_supplier": ['1;"Supplier#1";"Addr S1";0;"21";5.00;"c"'],
    "dss_part": ['1;"red widget";"Manufacturer#1";"Brand#11";"ECONOMY";7;"SM BOX";901.00;"c"'],
    "dss_partsupp": ['1;1;100;12.50;"c"'],
    "dss_lineitem": [
        '1;9;1;2;3;100.00;0.00;0.00;"N";"O";"1996-04-12";"1996-04-20";"1996-04-15";"NONE";"MAIL";"c"',
        '1;1;1;1;17;200.50;0.04;0.02;"N";"O";"1996-03-13";"1996-02-12";"1996-03-22";"NONE";"TRUCK";"c"',
        '3;1;9;1;1;50.00;0.10;0.08;"R";"F";"1998-01-05";"1998-01-10";"1998-01-10";"NONE";"AIR";"c"',
        '7;1;1;1;1;1.00;0.00;0.00;"A";"F";"1998-02-01";"1998-02-02";"1998-02-03";"NONE";"RAIL";"c"',
    ],
}


def _write_drop(folder: str) -> None:
    for name, lines in DROP.items():
        header = ";".join(f.name for f in SOURCE_TABLES[name].fields)
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write("\n".join([header, *lines]) + "\n")


def test_end_to_end_drop(spark, tmp_dir):
    _write_drop(tmp_dir)
    staged = os.path.join(tmp_dir, "staged")
    report = {r.table: (r.rows_read, r.rows_written) for r in stage_source_files(spark, tmp_dir, staged).collect()}
    assert report == {n: (len(v), len(v)) for n, v in DROP.items()}
    tables = {n: spark.read.parquet(os.path.join(staged, n)) for n in DROP}
    tables = {n: df.withColumns({c: F.date_format(c, "yyyy-MM-dd") for c, t in df.dtypes if t == "date"})
              for n, df in tables.items()}
    flat = flatten_nested_orders(nested_orders(tables))
    got = sorted(
        (r.orderkey, r.orderdate, r.customer_region, r.linenumber, r.delay, r.product_name, r.supplier_region,
         r.availqty) for r in flat.collect())
    assert got == [
        (1, dt.date(1996, 1, 2), "AMERICA", 1, -39, "red widget", "AFRICA", 100.0),
        (1, dt.date(1996, 1, 2), "AMERICA", 2, 5, None, "AFRICA", None),
        (2, dt.date(1996, 2, 3), "AFRICA", None, None, None, None, None),
        (3, dt.date(1997, 12, 31), None, 1, 0, "red widget", None, None),
    ]


def test_staging_fails_on_bad_date(spark, tmp_dir):
    header = ";".join(f.name for f in SOURCE_TABLES["dss_order"].fields)
    with open(os.path.join(tmp_dir, "dss_order.csv"), "w") as fh:
        fh.write(header + '\n1;1;"O";1.0;"1996-02-30";"5-LOW";"c";0;"c"\n')
    with pytest.raises(Exception, match="unparseable date"):
        stage_source_files(spark, tmp_dir, os.path.join(tmp_dir, "out"), names=["dss_order"])


def test_scan_delimited_fields(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.csv")
    with open(path, "w") as fh:
        fh.write('a;b;c\n2;"a;b";z\n3;;\n5; p ;q;extra\n')
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType())])
    rows = scan_delimited(spark, path, schema, mode="PERMISSIVE").orderBy("a").collect()
    assert [tuple(r) for r in rows] == [(2, "a;b", "z"), (3, None, None), (5, " p ", "q")]
    literal = scan_delimited(spark, path, schema, quote="", mode="PERMISSIVE").orderBy("a").collect()
    assert tuple(literal[0]) == (2, '"a', 'b"')
    lines = scan_text(spark, path)
    assert lines.count() == 3
    split = lines.select(*split_fields("line", ["a", "b", "c"])).collect()
    assert ("3", "", "") in [tuple(r) for r in split]


def test_dates_and_delay(spark):
    df = spark.createDataFrame([("1996-02-28", "1996-03-01"), ("2021-3-7", "2021-03-07")], "c string, r string")
    rows = df.select(delivery_delay(parse_date("c"), parse_date("r")).alias("d")).collect()
    assert [r.d for r in rows] == [-2, 0]
    bad = spark.createDataFrame([("1996-02-30",), ("",)], "c string")
    assert [r.d for r in bad.select(parse_date("c").alias("d")).collect()] == [None, None]
    with pytest.raises(Exception, match="unparseable date"):
        bad.select(parse_date_strict("c")).collect()


def test_composite_key(spark):
    df = spark.createDataFrame([(1, 2), (None, 3)], "a long, b long")
    assert [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()] == ["1|2", None]


def test_format_datetimes(spark):
    df = spark.createDataFrame([(1, dt.datetime(2021, 3, 7, 4, 5, 6, 7))], "id long, ts timestamp")
    assert format_datetimes(df, suffix="_text").first().ts_text == "2021-03-07 04:05:06.000007"


def test_lookup_join(spark):
    df = spark.createDataFrame([(1,), (2,)], "k long")
    dim = spark.createDataFrame([(1, "one")], "k long, v string")
    with pytest.raises(Exception, match="no entry for key 2"):
        lookup_join(df, dim, "k", "v").collect()
    got = sorted(tuple(r) for r in lookup_join(df, dim, "k", "v", on_missing="null").collect())
    assert got == [(1, "one"), (2, None)]


def test_left_join_first(spark):
    left = spark.createDataFrame([(1, "l1"), (2, "l2"), (1, "l3")], "k long, c string")
    right = spark.createDataFrame([(1, "b"), (1, "a"), (3, "z")], "k long, c string")
    got = sorted(tuple(r) for r in left_join_first(left, right, "k").collect())
    # right wins on a match; the key is dropped; duplicate left keys each get the same row
    assert got == [("a",), ("a",), ("l2",)]
    with_null = spark.createDataFrame([(1, None)], "k long, c string")
    assert left_join_first(left, with_null, "k", keep_key=True).where("k = 1").first().c is None


def test_left_join_composite_no_false_match(spark):
    left = spark.createDataFrame([("1|2", "3")], "a string, b string")
    right = spark.createDataFrame([("1", "2|3", 5)], "a string, b string, v long")
    assert left_join_first(left, right, ["a", "b"]).first().v is None


def test_nest_join_and_cogroup(spark):
    parent = spark.createDataFrame([(1, "p"), (1, "q"), (2, "r")], "k long, name string")
    child = spark.createDataFrame([(1, 5), (1, 5), (9, 1)], "k long, x long")
    got = {r.name: [e.x for e in r.items] for r in nest_join(parent, child, "k", "items").collect()}
    assert got == {"p": [5, 5], "q": [5, 5], "r": []}
    groups = {r.k: (len(r.a), len(r.b)) for r in cogroup({"a": parent, "b": child}, "k").collect()}
    assert groups == {1: (2, 2), 2: (1, 0), 9: (0, 1)}


def test_conform_schema_rejects_null_key(spark):
    df = spark.createDataFrame([(None,)], "orderkey long").withColumn(
        "items", F.array().cast(NESTED_ORDER["items"].dataType))
    with pytest.raises(Exception, match="required field orderkey"):
        conform_schema(df, NESTED_ORDER).collect()


def test_conform_schema_by_name(spark):
    want = T.StructType([T.StructField("a", T.DoubleType()),
                         T.StructField("s", T.ArrayType(T.StructType([T.StructField("x", T.LongType()),
                                                                     T.StructField("y", T.StringType())])))])
    df = spark.createDataFrame([("1.5", [(None, "7")])], "a string, s array<struct<y: string, x: string>>")
    row = conform_schema(df, want).first()
    assert row.a == 1.5 and row.s[0].x == 7 and row.s[0].y is None
    with pytest.raises(ValueError):
        conform_schema(df.withColumn("extra", F.lit(1)), want)


def test_projection_filters_and_rebalance(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2023, 12, 31)), (1, None)], "k long, d date")
    assert project_rename(df, {"key": "k"}).columns == ["key"]
    assert filter_since(df, "d", "2024-01-01").count() == 1
    assert filter_key_since(df, "k", 2, "d", "2023-01-01").count() == 1
    assert rebalance(df, 3, "k").rdd.getNumPartitions() == 3
    assert rebalance(df).count() == 3


def test_sinks(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    write_table(spark.range(3), path=path)
    write_table(spark.range(2), path=path)
    assert spark.read.parquet(path).count() == 2
    df = spark.createDataFrame([(1, None, dt.date(2024, 1, 2)), (2, "x", dt.date(2024, 1, 3))],
                               "k long, v string, orderdate date")
    write_text(df, os.path.join(tmp_dir, "j"))
    lines = sorted(spark.read.text(os.path.join(tmp_dir, "j")).collect())
    assert '"v"' not in lines[0].value
    write_partitioned(df, os.path.join(tmp_dir, "p"))
    parts = sorted(p for p in os.listdir(os.path.join(tmp_dir, "p")) if p.startswith("orderdate="))
    assert parts == ["orderdate=2024-01-02", "orderdate=2024-01-03"]
    back = spark.read.parquet(os.path.join(tmp_dir, "p")).where("orderdate = '2024-01-03'")
    assert back.count() == 1


def test_text_lines_are_compressed(spark, tmp_dir):
    path = os.path.join(tmp_dir, "j")
    df = spark.range(5000, numPartitions=1).select("id", F.lit("x").alias("customer_region"))
    write_text(df, path)
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == sorted(f'{{"id":{i},"customer_region":"x"}}' for i in range(5000))
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path))
    assert 4 * size < sum(map(len, lines))


def test_year_prefilter_keeps_every_later_date(spark):
    from ordernest.functions.dates import on_or_after_year_text
    texts = ["2023-12-31", "2024-1-1", "2024-01-01", "2024-3-5", "2025-01-01", "2024-02-30", "bad", None]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    exact = {r.d for r in df.where(parse_date("d") >= F.lit("2024-01-01").cast("date")).collect()}
    kept = {r.d for r in df.where(on_or_after_year_text("d", "2024-03-01")).collect()}
    assert {t for t in exact if t >= "2024-03"} <= kept
    assert exact <= {r.d for r in df.where(on_or_after_year_text("d", "2024-01-01")).collect()}


def test_command_line(spark, tmp_dir):
    from ordernest.__main__ import main, resolve_job
    from ordernest.plans import delivery
    from table_checks import data_dir
    assert resolve_job("delivery.delay_histogram") is delivery.delay_histogram_job
    out = os.path.join(tmp_dir, "hist")
    main(["run", "delivery.delay_histogram", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == delivery.delay_histogram_job(spark, data_dir("sf0.001")).count()
    nested_out = os.path.join(tmp_dir, "nested")
    main(["load", data_dir("sf0.001"), nested_out])
    assert spark.read.parquet(nested_out).count() == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "dss_order.parquet")).count()


def test_shuffle_partitions_follow_input_size(spark):
    from table_checks import data_dir
    from ordernest.session import input_bytes, size_shuffle_partitions
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, data_dir("sf0.01"))
        assert size > 0
        assert size_shuffle_partitions(spark, 100 * 1024 ** 4) == 50_000
        assert size_shuffle_partitions(spark, 1024 ** 4) == 2048
        assert size_shuffle_partitions(spark, size) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_flatten_stored_table_reads_only_used_fields(spark, tmp_dir):
    from table_checks import data_dir
    from ordernest.plans.nested import flatten_stored_nested_orders, load_nested_orders
    path = os.path.join(tmp_dir, "nested")
    load_nested_orders(spark, data_dir("sf0.001"), path)
    flat = flatten_stored_nested_orders(spark, path)
    plan = flat._jdf.queryExecution().executedPlan().toString()
    assert "supplier_address" not in plan and "product_brand" not in plan
    direct = flatten_nested_orders(nested_orders({
        n: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{n}.parquet")) for n in SOURCE_TABLES}))
    assert flat.exceptAll(direct).count() == 0 and direct.exceptAll(flat).count() == 0
