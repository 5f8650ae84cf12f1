"""Incremental extracts and loader formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordernest.functions.casts import format_datetimes as render_datetimes
from ordernest.functions.dates import on_or_after_year_text, parse_date
from ordernest.operators.projections import filter_key_since, filter_since
from ordernest.plans.sqltext import ymd
from ordernest.sources.tables import read_table

DEFAULT_CUTOFF = "2024-01-01"
DEFAULT_CUSTKEY = 7


def _typed_orders(order: DataFrame) -> DataFrame:
    return order.withColumn("orderdate", parse_date("orderdate"))


def orders_since(order: DataFrame, cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """Order rows dated on or after ``cutoff``, with the order date as a date.

    A year filter on the raw text goes to the scan first (see
    :func:`on_or_after_year_text`), then the exact date filter applies.
    """
    recent = order.where(on_or_after_year_text("orderdate", cutoff))
    return filter_since(_typed_orders(recent), "orderdate", cutoff)


def customer_orders_since(order: DataFrame, custkey: int = DEFAULT_CUSTKEY,
                          cutoff: dt.date | str = DEFAULT_CUTOFF) -> DataFrame:
    """One customer's order rows dated on or after ``cutoff``.

    The key equality and a year filter on the raw date text reach the
    Parquet scan as pushed filters, so row groups of other customers and of
    earlier years are skipped by their statistics.
    """
    recent = order.where(on_or_after_year_text("orderdate", cutoff))
    return filter_key_since(_typed_orders(recent), "custkey", custkey, "orderdate", cutoff)


def format_datetimes(events: DataFrame) -> DataFrame:
    """``event_id`` and ``ts`` rendered as ``YYYY-MM-DD HH:MM:SS.ffffff`` text."""
    return render_datetimes(events.select("event_id", "ts"), suffix="_text").select("event_id", "ts_text")


def orders_since_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders_since(read_table(spark, source_dir, "dss_order"))


def customer_orders_since_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_orders_since(read_table(spark, source_dir, "dss_order"))


def format_datetimes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_datetimes(read_table(spark, source_dir, "events"))


_ORDER_COLS = f"""orderkey, custkey, orderstatus, totalprice, {ymd('orderdate')} AS orderdate, orderpriority,
       clerk, shippriority, comment"""

ORDERS_SINCE_SQL = f"""
SELECT {_ORDER_COLS} FROM dss_order WHERE {ymd('orderdate')} >= DATE '{DEFAULT_CUTOFF}'
"""

CUSTOMER_ORDERS_SINCE_SQL = f"""
SELECT {_ORDER_COLS} FROM dss_order
WHERE custkey = {DEFAULT_CUSTKEY} AND {ymd('orderdate')} >= DATE '{DEFAULT_CUTOFF}'
"""

FORMAT_DATETIMES_SQL = """
SELECT event_id, strftime(ts, '%Y-%m-%d %H:%M:%S.%f') AS ts_text FROM events
"""
