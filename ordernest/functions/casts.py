"""Casts driven by a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordernest.functions.dates import format_datetime

_FLOATS = (T.DoubleType, T.FloatType)
_DATETIMES = (T.TimestampType, T.TimestampNTZType)


def cast_floats(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every top-level column that ``schema`` declares floating point to double.

    Columns the schema does not mention, or declares otherwise, are unchanged.
    Text that is not a number raises under ANSI mode rather than turning NULL.
    """
    wanted = {f.name for f in schema.fields if isinstance(f.dataType, _FLOATS)}
    present = [c for c in df.columns if c in wanted]
    return df.withColumns({c: F.col(c).cast("double") for c in present}) if present else df


def format_datetimes(df: DataFrame, schema: T.StructType | None = None, suffix: str = "") -> DataFrame:
    """Render datetime columns as ``YYYY-MM-DD HH:MM:SS.ffffff`` text.

    With ``schema`` the columns it declares as timestamps are rendered, else
    every timestamp column of ``df``. ``suffix`` names the text column
    (``ts`` -> ``ts_text`` with ``suffix="_text"``); empty replaces in place.
    """
    source = schema if schema is not None else df.schema
    names = [f.name for f in source.fields if isinstance(f.dataType, _DATETIMES) and f.name in df.columns]
    return df.withColumns({f"{c}{suffix}": format_datetime(c) for c in names}) if names else df
