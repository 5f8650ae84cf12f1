"""Keyed micro-batch merges are idempotent and touch only their buckets; the
join operators keep their row-count laws on random inputs."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordernest.operators.joins import left_join_first, nest_join
from ordernest.streaming.jobs import MERGED_BATCHES, record_keys
from ordernest.streaming.keyed_table import buckets_for, merge_buckets, read_keyed_table, upsert, write_buckets


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_is_idempotent(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    upsert(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), path, ["k"], buckets=4)
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    upsert(batch, path, ["k"], buckets=4)
    once = _rows(read_keyed_table(spark, path))
    upsert(batch, path, ["k"], buckets=4)
    assert _rows(read_keyed_table(spark, path)) == once == [(1, "a"), (2, "B"), (3, "c")]


def test_deleting_every_row_of_a_bucket(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, line long")
    write_buckets(merge_buckets(None, first, None, ["line"], ["k"], 2), path)
    removed = spark.createDataFrame([(1,), (2,)], "k long")
    none = spark.createDataFrame([], "k long, line long")
    current = spark.read.parquet(path)
    write_buckets(merge_buckets(current, none, removed, ["line"], ["k"], 2), path)
    assert read_keyed_table(spark, path).count() == 0


def test_merging_with_another_number_of_buckets_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    upsert(spark.range(100).toDF("k"), path, ["k"], buckets=4)
    with pytest.raises(Exception, match="not written with 6 buckets"):
        upsert(spark.range(50).toDF("k"), path, ["k"], buckets=6)
    assert read_keyed_table(spark, path).count() == 100


def test_buckets_grow_with_the_table():
    assert buckets_for(0) == buckets_for(1 << 30) == 64
    assert buckets_for(1 << 40) == 2048
    assert buckets_for(1 << 50) == 10_000


def test_recorded_keys_share_files_and_survive_a_replay(spark, tmp_dir):
    path = os.path.join(tmp_dir, "keys")
    for batch in (0, 1, 1, 2, MERGED_BATCHES):
        record_keys(spark.range(batch * 10, batch * 10 + 15).toDF("orderkey"), path, batch, buckets=2)
    runs = {name for bucket in os.listdir(path) if "=" in bucket for name in os.listdir(os.path.join(path, bucket)) if "=" in name}
    assert runs == {"_batch=0", f"_batch={MERGED_BATCHES}"}
    later = range(10 * MERGED_BATCHES, 10 * MERGED_BATCHES + 15)
    assert sorted(r.orderkey for r in spark.read.parquet(path).collect()) == [*range(35), *later]


keys = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), max_size=12)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=keys, right=keys, parts=st.integers(1, 4))
def test_join_laws(spark, left, right, parts):
    l_df = spark.createDataFrame(left or [(0, 0)], "k long, a long").repartition(parts)
    r_df = spark.createDataFrame(right or [(9, 9)], "k long, b long").repartition(parts)
    joined = left_join_first(l_df, r_df, "k", keep_key=True)
    assert joined.count() == l_df.count()
    nested = nest_join(l_df, r_df, "k", "items")
    assert nested.count() == l_df.count()
    sizes = nested.select(F.sum(F.size("items"))).first()[0] or 0
    assert sizes == l_df.join(r_df, "k").count()
    again = nest_join(l_df.repartition(1), r_df.repartition(3), "k", "items")
    assert _rows(nested) == _rows(again)


texts = st.lists(
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32), st.booleans(), st.booleans()),
    min_size=1, max_size=60)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(parts=texts)
def test_date_text_parsing_matches_the_calendar(spark, parts):
    import datetime as dt

    from ordernest.functions.dates import parse_date

    def text(y, m, d, pad_m, pad_d):
        month = f"{m:02d}" if pad_m else str(m)
        day = f"{d:02d}" if pad_d else str(d)
        return f"{y}-{month}-{day}"

    def expected(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    rows = [(text(*p),) for p in parts]
    got = [r.d for r in spark.createDataFrame(rows, "s string").select(parse_date("s").alias("d")).collect()]
    assert got == [expected(y, m, d) for y, m, d, _, _ in parts]
