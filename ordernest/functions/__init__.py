"""Column expressions: dates, delays, keys, codes and schema-driven casts."""

from ordernest.functions.casts import cast_floats, format_datetimes
from ordernest.functions.columns import (
    as_column,
    clean_code,
    composite_key,
    line_charge,
    net_revenue,
    normal_address,
    normal_phone,
)
from ordernest.functions.dates import (
    delivery_delay,
    format_datetime,
    is_late,
    is_valid_date_text,
    month_start,
    on_or_after_year_text,
    parse_date,
    parse_date_strict,
)

__all__ = [
    "as_column", "cast_floats", "clean_code", "composite_key", "delivery_delay", "format_datetime",
    "format_datetimes", "is_late", "is_valid_date_text", "line_charge", "month_start", "net_revenue",
    "normal_address", "normal_phone", "on_or_after_year_text", "parse_date", "parse_date_strict",
]
