"""Calendar and time transforms as column expressions.

All results are built from Spark's date-time functions and stay inside
generated code.  The session time zone is UTC, so a timestamp's fields are its
stored wall-clock fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_DATE = "0000-00-00 00:00:00"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Accepted forms of time text, tried in this order after the first 19 characters
# as TIME_FORMAT.
FALLBACK_FORMATS = ["yyyy-MM-dd", "yyyyMMddHHmm"]
SHIFT_UNITS = {"year": "YEAR", "month": "MONTH", "week": "WEEK", "day": "DAY", "hour": "HOUR", "second": "SECOND"}


def parse_time_text(text: Column, fallbacks: bool = True) -> Column:
    """Time text as a timestamp: its first 19 characters as ``yyyy-MM-dd HH:mm:ss``.

    With ``fallbacks`` the whole text may also be ``yyyy-MM-dd`` or
    ``yyyyMMddHHmm``.  The zero date and unreadable text give null.
    """
    parsed = F.try_to_timestamp(F.substring(text, 1, 19), F.lit(TIME_FORMAT))
    if fallbacks:
        for fmt in FALLBACK_FORMATS:
            parsed = F.coalesce(parsed, F.try_to_timestamp(text, F.lit(fmt)))
    return F.when(F.substring(text, 1, 19) == F.lit(ZERO_DATE), F.lit(None).cast("timestamp")).otherwise(parsed)


def format_time(ts: Column) -> Column:
    return F.date_format(ts, TIME_FORMAT)


def utc_text(ts: Column) -> Column:
    """ISO text of a UTC instant, ending in ``Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def localize_utc(text: Column, zone: str) -> Column:
    """ISO text ending in ``Z`` as the wall-clock time of ``zone``."""
    instant = F.to_timestamp(text, "yyyy-MM-dd'T'HH:mm:ssX")
    return F.from_utc_timestamp(instant, zone)


def shift_time(ts: Column, unit: str, n: int) -> Column:
    """``ts`` plus ``n`` units; years and months clamp to month end and keep the time of day."""
    return F.timestamp_add(SHIFT_UNITS[unit], F.lit(n), ts)


def elapsed_seconds(a: Column, b: Column) -> Column:
    """Whole seconds from ``a`` to ``b``; 0 if either is missing."""
    return F.coalesce(F.unix_seconds(b) - F.unix_seconds(a), F.lit(0)).cast("bigint")


def elapsed_days(a: Column, b: Column) -> Column:
    """Elapsed seconds / 86400 truncated toward zero (not midnights crossed)."""
    s = elapsed_seconds(a, b)
    return F.when(s >= 0, F.floor(s / 86400)).otherwise(F.ceil(s / 86400)).cast("bigint")


def elapsed_hours(a: Column, b: Column) -> Column:
    return (elapsed_seconds(a, b) / F.lit(3600.0)).cast("double")


def months_elapsed(a: Column, at: Column) -> Column:
    """One-month steps from ``a`` needed to reach ``at``, with month-end clamping carried on.

    After ``k`` steps the day is the least of ``a``'s day and the lengths of the
    ``k`` months passed; that step lands in ``at``'s month when ``k`` is the
    calendar month distance ``m``, so the answer is ``m`` or ``m + 1``.
    """
    m = (F.year(at) - F.year(a)) * 12 + (F.month(at) - F.month(a))
    first_of_month = F.trunc(a, "month")
    month_lengths = F.transform(F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                                lambda j: F.dayofmonth(F.last_day(F.add_months(first_of_month, j))))
    day = F.array_min(F.array_union(F.array(F.dayofmonth(a)), month_lengths))
    landed_month = F.add_months(first_of_month, m)
    landed = F.make_timestamp(F.year(landed_month), F.month(landed_month), day, F.hour(a), F.minute(a),
                              F.second(a).cast("decimal(8,6)"))
    return (F.when(a.isNull() | at.isNull(), F.lit(None))
            .when(a >= at, F.lit(0))
            .when(m < 1, F.lit(1))
            .when(landed >= at, m)
            .otherwise(m + 1)).cast("int")


def age_parts(birth: Column, at: Column) -> tuple[Column, Column, Column]:
    """(years, months, days) of field-wise subtraction, borrowing the month before ``at``."""
    y = F.year(at) - F.year(birth)
    mo = F.month(at) - F.month(birth)
    d = F.dayofmonth(at) - F.dayofmonth(birth)
    prev_len = F.dayofmonth(F.last_day(F.add_months(F.to_date(at), -1)))
    borrow_day = d < 0
    d = F.when(borrow_day, d + prev_len).otherwise(d)
    mo = F.when(borrow_day, mo - 1).otherwise(mo)
    borrow_month = mo < 0
    mo = F.when(borrow_month, mo + 12).otherwise(mo)
    y = F.when(borrow_month, y - 1).otherwise(y)
    return y.cast("int"), mo.cast("int"), d.cast("int")


def weekday_sunday0(ts: Column) -> Column:
    """Day of week with Sunday 0 to Saturday 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def week_of_year(ts: Column) -> Column:
    """Week number for Monday-to-Sunday weeks, counted by the week's Sunday.

    It is (day of year of that week's Sunday - 1) div 7 + 1, so the week holding
    1 January is week 1 (2020-12-28 is week 1 of 2021), unlike ISO weeks.
    """
    sunday = F.date_add(F.to_date(ts), 6 - F.weekday(ts))
    return (F.floor((F.dayofyear(sunday) - 1) / 7) + 1).cast("int")


def week_start(ts: Column) -> Column:
    """The Sunday on or before ``ts``, time of day kept."""
    return F.timestamp_add("DAY", -(F.dayofweek(ts) - 1), ts)


def week_end(ts: Column) -> Column:
    """The Saturday after that Sunday, time of day kept."""
    return F.timestamp_add("DAY", 7 - F.dayofweek(ts), ts)


def month_start(ts: Column) -> Column:
    return F.timestamp_add("DAY", -(F.dayofmonth(ts) - 1), ts)


def month_end(ts: Column) -> Column:
    return F.timestamp_add("DAY", F.dayofmonth(F.last_day(ts)) - F.dayofmonth(ts), ts)


def year_start(ts: Column) -> Column:
    return F.to_timestamp(F.trunc(ts, "year"))


def year_end(ts: Column) -> Column:
    return F.make_timestamp(F.year(ts), F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59))


def day_order(a: Column, b: Column) -> Column:
    """+1 if ``a``'s day is before ``b``'s, -1 if after, 0 if equal or missing."""
    return F.coalesce(F.signum(F.datediff(F.to_date(b), F.to_date(a))), F.lit(0)).cast("int")


def second_order(a: Column, b: Column) -> Column:
    """+1 if ``a`` is before ``b`` (whole seconds), -1 if after, 0 if equal or missing."""
    return F.coalesce(F.signum(F.unix_seconds(b) - F.unix_seconds(a)), F.lit(0)).cast("int")


def same_day(a: Column, b: Column) -> Column:
    return F.coalesce(F.to_date(a) == F.to_date(b), F.lit(False))
