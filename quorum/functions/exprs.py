"""Scalar column expressions shared by the reports: text, dates, amounts and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(29,4)"


def norm_id(text: Column) -> Column:
    """Registration numbers, slips and flags compare with trailing blanks removed and upper-cased."""
    return F.upper(F.rtrim(text))


def is_nonblank(text: Column) -> Column:
    """True for text that is neither NULL, empty nor blanks only (NULL gives false)."""
    return F.coalesce(F.trim(text) != F.lit(""), F.lit(False))


def is_not_flag(text: Column, flag: str) -> Column:
    """``text <> flag`` after normalisation, with NULL failing the test."""
    return F.coalesce(norm_id(text) != F.lit(flag), F.lit(False))


def is_flag(text: Column, flag: str) -> Column:
    """``text = flag`` after normalisation, with NULL failing the test."""
    return F.coalesce(norm_id(text) == F.lit(flag), F.lit(False))


def date_lit(value: str | dt.date) -> Column:
    """A typed date literal, so comparisons stay on the bare column and push down to the scan."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def since_filter(ts: Column, since: str | dt.date) -> Column:
    """Inclusive lower bound on a zone-less timestamp; NULL fails.

    The bound is a zone-less literal too, so no time zone (of Python or of the session) shifts it,
    and the comparison stays on the bare column so it reaches the Parquet scan.
    """
    day = dt.date.fromisoformat(since) if isinstance(since, str) else since
    return ts >= F.lit(day.isoformat()).cast("timestamp_ntz")


def month_start(col: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col), "month")


def sum_or_zero(value: Column | str, type_name: str = SUM_TYPE) -> Column:
    """Sum that gives 0 instead of NULL when a group has only NULL values."""
    return F.coalesce(F.sum(value), F.lit(0).cast(type_name)).cast(type_name)


def round2_half_even(x: Column) -> Column:
    """Rounds a double half to even at two decimals in binary floating point: rint(x * 100) / 100."""
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def to_millions(amount: Column) -> Column:
    """Money in millions, as a double rounded half to even to two decimals."""
    return round2_half_even(amount.cast("double") / F.lit(1_000_000.0))


def round_to_long(x: Column) -> Column:
    """Rounds half to even to a whole number."""
    return F.rint(x).cast("bigint")


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100 as a double, 0.0 when whole is 0."""
    return F.when(whole > 0, part.cast("double") / whole.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def percent_growth(now: Column, base: Column) -> Column:
    """(now - base) / base * 100 as a double, NULL when base is 0 or NULL."""
    return F.when(base != 0, (now - base).cast("double") / base.cast("double") * F.lit(100.0))


def age_in_days(start: Column, as_of: str | dt.date | None = None) -> Column:
    """Midnights crossed from the date of ``start`` to ``as_of`` (today by default)."""
    end = F.current_date() if as_of is None else date_lit(as_of)
    return F.datediff(end, F.to_date(start))


_ISO = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_iso_date(text: Column) -> Column:
    """Strict ``yyyy-mm-dd`` text to a date; any other form or an impossible date gives NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_iso_or_day_first(text: Column) -> Column:
    """Date text written ``yyyy-mm-dd`` or ``dd/mm/yyyy`` (one or two digit day and month),
    surrounding blanks removed; junk and impossible dates give NULL."""
    t = F.trim(text)
    iso = _ymd(F.regexp_extract(t, _ISO, 1), F.regexp_extract(t, _ISO, 2), F.regexp_extract(t, _ISO, 3))
    dmy = _ymd(F.regexp_extract(t, _DAY_FIRST, 3), F.regexp_extract(t, _DAY_FIRST, 2),
               F.regexp_extract(t, _DAY_FIRST, 1))
    return F.when(t.rlike(_ISO), iso).when(t.rlike(_DAY_FIRST), dmy)


def parse_day_first(text: Column) -> Column:
    """Strict day-first text (``d/M/yyyy``) to a date; bad text raises under ANSI mode."""
    return F.to_date(text, "d/M/yyyy")
