"""Snippets for the result SQL kept beside each job.

The ``*_SQL`` constant beside a job states the job's result in plain SQL over
the source tables (as DuckDB understands it); the tests run it and compare.
"""

from __future__ import annotations


def ymd(col: str) -> str:
    """SQL parsing ``year-month-day`` text (leading zeros optional) to a date, NULL if invalid."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END)"
    )


def clean(col: str) -> str:
    """SQL for a code trimmed of surrounding white space and upper-cased."""
    return f"upper(trim({col}))"


def net(price: str = "l_extendedprice", discount: str = "l_discount") -> str:
    """SQL for net revenue, 0 when the discount is NULL."""
    return f"(CASE WHEN {discount} IS NOT NULL THEN {price} * (1 - {discount}) ELSE 0 END)"


def delay(commit: str = "l_commitdate", receipt: str = "l_receiptdate") -> str:
    """SQL for commit date minus receipt date in days."""
    return f"CAST(datediff('day', {ymd(receipt)}, {ymd(commit)}) AS BIGINT)"
