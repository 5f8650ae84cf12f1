"""Projections, filters and redistribution."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordernest.functions.columns import as_column


def project_rename(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Keep, rename and derive columns: ``{output name: source column or expression}``.

    Only the listed columns survive, in the order given; Catalyst prunes the
    rest at the scan.
    """
    return df.select(*[as_column(src).alias(name) for name, src in columns.items()])


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def filter_since(df: DataFrame, column: Column | str, cutoff: dt.date | str) -> DataFrame:
    """Rows whose date ``column`` is on or after ``cutoff``; NULL dates are dropped."""
    return df.where(as_column(column) >= _as_date(cutoff))


def filter_key_since(df: DataFrame, key: str, value: object, column: Column | str,
                     cutoff: dt.date | str) -> DataFrame:
    """Rows of one key value (NULL never matches) dated on or after ``cutoff``.

    The equality is a plain comparison, so it reaches Parquet and JDBC scans as
    a pushed filter.
    """
    return df.where((F.col(key) == F.lit(value)) & (as_column(column) >= _as_date(cutoff)))


def rebalance(df: DataFrame, partitions: int | None = None, *keys: str) -> DataFrame:
    """Spread rows evenly over tasks without changing them.

    Without arguments this is a rebalance hint that adaptive execution sizes
    from the data; with ``partitions`` (and optional ``keys``) an explicit
    repartition. Either adds one exchange, so use it only where a scan yields
    too few or very uneven splits.
    """
    if partitions is None and not keys:
        return df.hint("rebalance")
    if partitions is None:
        return df.repartition(*keys)
    return df.repartition(partitions, *keys)
