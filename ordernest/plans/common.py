"""Building blocks shared by the analytics jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordernest.functions.dates import delivery_delay, parse_date
from ordernest.operators.joins import aggregate_by_key, bounded_broadcast
from ordernest.plans.geo import nation_geo
from ordernest.sources.tables import read_tables

# Nations and regions are fixed lists; anything past this is not a nation table.
MAX_NATIONS = 10_000


def dated_lines(lineitem: DataFrame) -> DataFrame:
    """Line items with parsed ``shipdate``, ``commitdate``, ``receiptdate``,
    ``delay`` (commit minus receipt, days) and ``late`` (commit before receipt).

    Invalid date text gives NULL dates and delay; such a line is not late.
    """
    commit, receipt = parse_date("l_commitdate"), parse_date("l_receiptdate")
    return lineitem.select(
        "*",
        parse_date("l_shipdate").alias("shipdate"),
        commit.alias("commitdate"),
        receipt.alias("receiptdate"),
        delivery_delay(commit, receipt).alias("delay"),
        F.coalesce(commit < receipt, F.lit(False)).alias("late"),
    )


def nation_names(nation: DataFrame, region: DataFrame) -> DataFrame:
    """``nationkey, nation, region`` for the small nation table, marked for broadcast."""
    return bounded_broadcast(nation_geo(nation, region), MAX_NATIONS)


def customer_nationkey(customer: DataFrame) -> DataFrame:
    """``custkey, nationkey``: one nation per customer key, the smallest when the
    key's rows disagree (a hash aggregate, combined map-side)."""
    return aggregate_by_key(customer, "custkey", F.min("nationkey").alias("nationkey"))


def supplier_nationkey(supplier: DataFrame) -> DataFrame:
    """``suppkey, nationkey``: rows sharing a supplier key are copies, so any
    one row per key will do."""
    return aggregate_by_key(supplier, "suppkey", F.min("nationkey").alias("nationkey"))


def running_total(df: DataFrame, day: str, value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows with ``day`` at or
    before the row's, as a two-level prefix sum.

    Rows are summed within each year by a window partitioned by year; each
    year then adds the total of all earlier years, from a table of one row
    per year. No window holds more than one year of rows, or more than one
    row per year.
    """
    year = F.year(F.col(day))
    within = Window.partitionBy(year).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_year = df.groupBy(year.alias("__year")).agg(F.sum(value).alias("__year_total"))
    before = Window.orderBy("__year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_year.select("__year", F.coalesce(F.sum("__year_total").over(before), F.lit(0)).alias("__offset"))
    partial = df.withColumn("__within", F.sum(value).over(within)).withColumn("__year", year)
    out = partial.join(F.broadcast(offsets), "__year")
    return out.withColumn(name, F.col("__within") + F.col("__offset")).drop("__year", "__within", "__offset")


def as_int(flag) -> F.Column:
    return F.col(flag).cast("long") if isinstance(flag, str) else flag.cast("long")


def table_job(fn: Callable[..., DataFrame], names: Sequence[str]) -> Callable[[SparkSession, str], DataFrame]:
    """A job ``(spark, source_dir)`` that reads the named tables and passes
    them to ``fn`` in that order."""
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        t = read_tables(spark, source_dir, names)
        return fn(*[t[n] for n in names])
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"Run :func:`{fn.__name__}` over the tables under ``source_dir``."
    return run
