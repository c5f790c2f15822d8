"""Column functions: native Spark expressions, usable in any select or filter."""

from shopflow.functions.columns import (
    age_years,
    digits_only,
    hour_start,
    line_amount,
    month_start,
    normalized_email,
    normalized_phone,
    source_preference,
    utc_date,
    utc_day_start,
)
from shopflow.functions.sql import register_sql_functions

__all__ = [
    "age_years",
    "digits_only",
    "hour_start",
    "line_amount",
    "month_start",
    "normalized_email",
    "normalized_phone",
    "register_sql_functions",
    "source_preference",
    "utc_date",
    "utc_day_start",
]
