"""Duplicate-customer groups, the weekly forecast and comment tone, checked
against brute-force versions."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd

from table_checks import data_dir, sql_frame
from ordernest.plans import forecast, matching, sentiment


def _groups_by_union_find(rows):
    """Brute force: link every pair of rows sharing a key, phone or address."""
    def phone(p):
        d = re.sub(r"[^0-9]", "", p) if p is not None else ""
        return d or None

    def addr(a):
        if a is None:
            return None
        t = re.sub(r"[ \t\n\x0b\f\r]+", " ", a).strip(" ").lower()
        return t or None

    keys = sorted({k for k, _, _ in rows if k is not None})
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    norm = [(k, phone(p), addr(a)) for k, p, a in rows if k is not None]
    for i in range(len(norm)):
        for j in range(i + 1, len(norm)):
            a, b = norm[i], norm[j]
            if (a[1] is not None and a[1] == b[1]) or (a[2] is not None and a[2] == b[2]):
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    comp = {k: find(k) for k in keys}
    sizes = pd.Series(comp).value_counts()
    return {k: (comp[k], int(sizes[comp[k]])) for k in keys}


def test_duplicate_groups_odd_table(spark):
    d = data_dir("odd")
    customer = spark.read.parquet(f"{d}/dss_customer.parquet")
    rows = [(r.custkey, r.phone, r.customer_addres) for r in customer.collect()]
    got = {r.custkey: (r.group_key, r.group_size) for r in matching.customer_duplicate_groups(customer).collect()}
    assert got == _groups_by_union_find(rows)


def test_duplicate_groups_chains(spark):
    # made-up customers: 5-3 share a phone, 3-9 an address (after clean-up), 9-1 a phone; 7 is alone
    rows = [(5, "+1 (555) 010", "A St"), (3, "1555010", " b  road "), (9, "777", "B ROAD"),
            (1, "7-7-7", None), (7, None, None), (7, "", "  ")]
    df = spark.createDataFrame(rows, "custkey long, phone string, customer_addres string")
    got = {r.custkey: (r.group_key, r.group_size) for r in matching.customer_duplicate_groups(df).collect()}
    assert got == {1: (1, 4), 3: (1, 4), 5: (1, 4), 9: (1, 4), 7: (7, 1)}
    assert got == _groups_by_union_find(rows)


def test_weekly_history_and_forecast(spark):
    d = data_dir("sf0.01")
    deliveries = spark.read.parquet(f"{d}/dss_delivery.parquet")
    history = forecast.weekly_late_share(deliveries).toPandas()
    expected = sql_frame(d, forecast.WEEKLY_LATE_SHARE_SQL)
    history["week"], expected["week"] = pd.to_datetime(history["week"]), pd.to_datetime(expected["week"])
    merged = history.merge(expected, on=["shipmode", "week"], suffixes=("", "_sql"))
    assert len(merged) == len(history) == len(expected)
    assert (merged["deliveries"] == merged["deliveries_sql"]).all()
    assert (merged["late_deliveries"] == merged["late_deliveries_sql"]).all()
    out = forecast.weekly_late_share_forecast(deliveries).toPandas()
    assert len(out) == forecast.HORIZON * history["shipmode"].nunique()
    assert pd.to_datetime(out["week"]).min() == history["week"].max() + pd.Timedelta(weeks=1)
    # over a year of held-out weeks the forecast is clearly closer than the mean so far
    assert out["backtest_mae"].mean() < 0.75 * out["baseline_mae"].mean()
    assert (out["backtest_mae"] < out["baseline_mae"]).mean() > 0.7


def test_forecast_follows_season_and_drift():
    # made-up shares: a winter peak that all modes have, and a mode that gets worse every year
    weeks = pd.date_range("2019-01-07", periods=250, freq="7D")
    season = 0.3 + 0.15 * np.cos(2 * np.pi * weeks.dayofyear / 365.25)
    drift = np.arange(250) / 250 * 0.3
    history = pd.concat([pd.DataFrame({"shipmode": mode, "week": weeks, "deliveries": 1000, "late_share": share})
                         for mode, share in (("A", season), ("B", season + drift))])
    history["late_deliveries"] = history["late_share"] * history["deliveries"]
    out = forecast.forecast_weeks(history)
    ahead = pd.to_datetime(out["week"])
    want = 0.3 + 0.15 * np.cos(2 * np.pi * ahead.dt.dayofyear / 365.25) + np.where(out["shipmode"] == "B", 0.3, 0)
    assert np.allclose(out["forecast_late_share"], want, atol=0.04)


def test_forecast_of_short_and_empty_histories(spark):
    # made-up deliveries: one on time, one late, one under way, one without a mode
    rows = [(1, " air", "2024-01-05", "2024-1-3"), (2, "AIR", "2024-01-01", "2024-01-04"), (3, "AIR", "2024-01-01", None),
            (4, None, "2024-01-01", "2024-01-02"), (2, "AIR", "2024-01-01", "2024-01-04")]
    table = spark.createDataFrame(rows, "deliverykey long, shipmode string, commitdate string, receiptdate string")
    out = forecast.weekly_late_share_forecast(table).toPandas()
    assert out["shipmode"].tolist() == ["AIR"] * forecast.HORIZON
    assert np.allclose(out["forecast_late_share"], 0.5, atol=0.01) and out["backtest_mae"].isna().all()
    assert forecast.weekly_late_share_forecast(table.where("false")).count() == 0


def test_comment_tone(spark):
    # made-up comments
    comments = ["Package arrived late and damaged, want a refund", "great service, thanks!", "niulkir velumpex",
                None, "good but late late"]
    df = spark.createDataFrame([(c,) for c in comments], "comment string")
    got = [(r.positive_words, r.negative_words, r.tone) for r in sentiment.comment_tone(df, "comment").collect()]

    def brute(c):
        if c is None:
            return (None, None, None)
        words = [w for w in re.split(r"[^a-zA-Z]+", c.lower()) if w]
        p = sum(w in sentiment.POSITIVE_WORDS for w in words)
        n = sum(w in sentiment.NEGATIVE_WORDS for w in words)
        return (p, n, "complaint" if n > p else "compliment" if p > n else "neutral")

    assert got == [brute(c) for c in comments]


def test_comment_sentiment_covers_all_comments(spark):
    d = data_dir("sf0.01")
    out = sentiment.comment_sentiment_job(spark, d)
    n = sql_frame(d, "SELECT (SELECT count(*) FROM dss_order) + (SELECT count(*) FROM dss_lineitem)").iloc[0, 0]
    assert out.count() == n


def test_remark_tone_on_held_out_ratings(spark):
    from pyspark.sql import functions as F
    remarks = spark.read.parquet(f"{data_dir('sf0.1')}/dss_remark.parquet")
    held_out = F.pmod(F.xxhash64("remark"), F.lit(4)) == 0  # equal texts are on one side
    test = remarks.where(held_out & F.col("rating").isin(1, 2, 4, 5)).select("remark", "rating")
    expected = F.when(F.col("rating") <= 2, "complaint").otherwise("compliment")

    def accuracy(judged):
        return judged.agg(F.avg((F.col("tone") == expected).cast("int"))).first()[0]

    learned = accuracy(sentiment.remark_tone(test, remarks.where(~held_out)))
    assert learned > 0.9
    assert learned > accuracy(sentiment.comment_tone(test, "remark")) + 0.1
    assert sentiment.remark_tone(remarks.where("remark IS NULL"), remarks).where("tone IS NOT NULL").count() == 0
