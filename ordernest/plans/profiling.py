"""Profiles of source tables, and the differences between two deliveries of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordernest.schemas import SOURCE_TABLES
from ordernest.sources.tables import load_star_schema


def _value_text(name: str, kind: str) -> Column:
    """Text that two values share exactly when they are equal: 0.0 and -0.0 are, and so is NaN with itself."""
    col = F.col(name)
    return (col + F.lit(0).cast(kind) if kind in ("double", "float") else col).cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, row_count, nulls, distinct_values, top_rows`` for every column of ``df``,
    exact, from one scan. ``top_rows`` counts the most frequent value.

    Values are counted per column first, combined before the shuffle, so a frequent value
    moves one row from each task; the counts are then summed up per column.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), _value_text(*c).alias("value")) for i, c in enumerate(df.dtypes)]))
    counts = df.select(values.alias("v")).groupBy("v.column", "v.value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    found = counts.groupBy("column").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"), F.max(F.when(known, F.col("n"))).alias("top_rows"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "column int, column_name string")
    return names.join(found, "column", "left").drop("column").na.fill(0)


def profile_source_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile_columns` of every table, with its ``table_name``."""
    return reduce(DataFrame.unionByName, [
        profile_columns(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])


def profile_source_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_source_columns(load_star_schema(spark, source_dir))


PROFILE_SOURCE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM {table}) AS row_count,
       (SELECT count(*) FROM {table} WHERE {c} IS NULL) AS nulls, (SELECT count(DISTINCT {c}) FROM {table}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count(*) AS n FROM {table} WHERE {c} IS NOT NULL GROUP BY {c})), 0) AS top_rows"""
    for table, schema in SOURCE_TABLES.items() for c in schema.names)


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """``key_value, change, rows_before, rows_after`` for every key whose rows differ.

    Both tables have the same columns. The order of rows is no difference, the number of equal
    ones is. Equal rows are counted in both at once, combined before the shuffle. A NULL key is
    a key like any other.
    """
    sides = before.withColumns({"__before": F.lit(1), "__after": F.lit(0)}).unionByName(
        after.withColumns({"__before": F.lit(0), "__after": F.lit(1)}))
    rows = sides.groupBy(*before.columns).agg(F.sum("__before").alias("__before"), F.sum("__after").alias("__after"))
    keys = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("__before").alias("rows_before"), F.sum("__after").alias("rows_after"),
        F.bool_or(F.col("__before") != F.col("__after")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.where("differs").select("key_value", change.alias("change"), "rows_before", "rows_after")


def changes_between_drops(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """:func:`changed_keys` of every table by its first column, with its ``table_name``."""
    return reduce(DataFrame.unionByName, [
        changed_keys(df, after[name], df.columns[0]).select(F.lit(name).alias("table_name"), "*") for name, df in before.items()])
