"""General column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_code(col: Column | str) -> Column:
    """A code with surrounding white space removed and upper-cased (NULL kept)."""
    return F.upper(F.btrim(as_column(col), F.lit(" \t\n\r\f\v")))


def composite_key(*cols: Column | str, sep: str = "|") -> Column:
    """Join key values with a separator. NULL in any part gives NULL, unlike
    ``concat_ws``, which would silently skip it."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(as_column(c).cast("string"))
    return F.concat(*parts)


def net_revenue(price: Column | str = "l_extendedprice", discount: Column | str = "l_discount") -> Column:
    """``price * (1 - discount)``; a line with a NULL discount adds nothing (0)."""
    p, d = as_column(price), as_column(discount)
    return F.when(d.isNotNull(), p * (F.lit(1) - d)).otherwise(F.lit(0.0))


def line_charge(price: Column | str = "l_extendedprice", discount: Column | str = "l_discount",
                tax: Column | str = "l_tax") -> Column:
    """``price * (1 + tax) * (1 - discount)``, NULL when any operand is NULL."""
    p, d, t = as_column(price), as_column(discount), as_column(tax)
    return p * (F.lit(1) + t) * (F.lit(1) - d)


def normal_phone(col: Column | str) -> Column:
    """Digits of a phone number only; no digits gives NULL."""
    digits = F.regexp_replace(as_column(col), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits)


def normal_address(col: Column | str) -> Column:
    """Address trimmed, white-space runs collapsed to one space, case-folded
    (all forms of a letter become one, and a sharp s becomes ``ss``)."""
    text = F.trim(F.regexp_replace(as_column(col), r"\s+", " "))
    return F.replace(F.lower(F.upper(text)), F.lit("ß"), F.lit("ss"))
