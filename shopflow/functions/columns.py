"""Reusable column expressions.

All are built from native functions, so they stay inside whole-stage codegen
and need no Python worker. Calendar functions compute in UTC from the epoch
value of a timestamp, whatever the session time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.schema import SOURCE_ORDER, TOTAL

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(ts: str | Column) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hour_start(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("long"))


def utc_day_start(day: dt.date | str) -> Column:
    """Literal timestamp of 00:00 UTC on a calendar date."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def age_years(dob: str | Column, as_of: str | Column | dt.date) -> Column:
    """Completed years of age on `as_of`.

    The year difference, less one when the as-of month and day come before
    those of the birth. A 29 February birthday therefore counts from 1 March in
    other years. Null for a null birth date or one after `as_of`.
    """
    dob = _col(dob)
    if isinstance(as_of, (dt.date, str)) and not isinstance(as_of, Column):
        as_of = F.lit(dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    md_dob = F.month(dob) * 100 + F.dayofmonth(dob)
    md_as_of = F.month(as_of) * 100 + F.dayofmonth(as_of)
    years = F.year(as_of) - F.year(dob) - F.when(md_as_of < md_dob, 1).otherwise(0)
    return F.when(dob.isNull() | (dob > as_of), F.lit(None).cast("int")).otherwise(years.cast("int"))


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Quantity times the line's own unit price, exact, as decimal(18,2).

    Null when either input is null. No tax, discount or shipping is added.
    """
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price)).cast(TOTAL)


def source_preference(source: str | Column = "source_system") -> Column:
    """Rank of a source system for tie-breaks: higher wins (web, store, callcenter)."""
    source = _col(source)
    expr = F.lit(0)
    for rank, name in enumerate(reversed(SOURCE_ORDER), start=1):
        expr = F.when(source == name, F.lit(rank)).otherwise(expr)
    return expr


def digits_only(text: str | Column) -> Column:
    """The text with every non-digit removed."""
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def normalized_email(email: str | Column) -> Column:
    """Trimmed, lower-cased email; null when empty."""
    e = F.lower(F.trim(_col(email)))
    return F.when(e == "", F.lit(None)).otherwise(e)


def normalized_phone(phone: str | Column, min_digits: int = 7) -> Column:
    """Digits of a phone number; null when fewer than `min_digits` remain."""
    d = digits_only(phone)
    return F.when(F.length(d) < min_digits, F.lit(None)).otherwise(d)
