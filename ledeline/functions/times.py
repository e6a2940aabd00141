"""Helpers for timezone-naive timestamps (``timestamp_ntz``) and half-year periods.

Capture times have no time zone, and some fall in daylight saving gaps. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert through the session time zone and would shift those values, so this module avoids them.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    hour,
    lit,
    make_date,
    make_dt_interval,
    month,
    regexp_replace,
    shiftright,
    split_part,
    substring_index,
    timestamp_add,
    trim,
    trunc,
    unix_micros,
    when,
    year,
)

from ledeline.site_profile import EXAMPLE_SITE, SiteProfile

_FORMAT_DIRECTIVE = re.compile("%([YmdHMS])")
_ISO_FORMAT = "%Y-%m-%d %H:%M:%S"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_MAX_RANGES = 8


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(str(value)).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {hours:d} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return (end - start).cast("bigint")


def time_bucket(timestamp: Column, bucket_hours: int) -> Column:
    """Return the index of the ``bucket_hours``-long bucket containing ``timestamp``; adjacent buckets differ by one."""
    return floor(
        seconds_between(timestamp_ntz_lit(datetime.min), timestamp)
        / (bucket_hours * 3600)
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "month")


def capture_time(url: Column, profile: SiteProfile = EXAMPLE_SITE) -> Column:
    """Parse the timestamp in a capture URL's last segment; null unless it strictly matches the profile's format."""
    fields = _FORMAT_DIRECTIVE.findall(profile.capture_name_format)
    escaped = re.escape(profile.capture_name_format)
    pattern = (
        "^"
        + _FORMAT_DIRECTIVE.sub(
            lambda match: r"(?!0000)(\d{4})" if match[1] == "Y" else r"(\d\d)", escaped
        )
        + r"\z"
    )
    replacement = _FORMAT_DIRECTIVE.sub(
        lambda match: f"${fields.index(match[1]) + 1}" if match[1] in fields else "00",
        _ISO_FORMAT,
    )
    name = substring_index(url, "/", -1)
    return when(
        name.rlike(pattern),
        regexp_replace(name, pattern, replacement).try_cast("timestamp_ntz"),
    )


def format_date(day: Column, day_format: str) -> Column:
    """Format a date using a pattern of ``%Y``, ``%m``, ``%d`` and literal text."""
    fields = dict(
        zip(
            "Ymd", (split_part(day.cast("string"), lit("-"), lit(n)) for n in (1, 2, 3))
        )
    )
    return concat(
        *(
            fields[part] if n % 2 else lit(part)
            for n, part in enumerate(_FORMAT_DIRECTIVE.split(day_format))
        )
    )


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, allowing ``T``, fractional seconds and surrounding spaces; null otherwise."""
    trimmed = trim(text)
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz"))


def utc_clock(instant: Column) -> Column:
    """Convert an instant to UTC wall-clock time, which is how writers without ``timestamp_ntz`` store naive values."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_lit(datetime(1970, 1, 1))
    )


def half_year_index(day: Column) -> Column:
    """Return a consecutive half-year index. Unlike the labels, indexes sort chronologically."""
    return year(day) * 2 + (month(day) > 6).cast("int")


def half_year_label(index: Column) -> Column:
    """Return the label for a ``half_year_index``: ``H1Y2010`` for January to June 2010, then ``H2Y2010``."""
    return concat(
        lit("H"),
        (index % 2 + 1).cast("string"),
        lit("Y"),
        shiftright(index, 1).cast("string"),
    )


def half_year_start(index: Column) -> Column:
    """Return the start date for a ``half_year_index``."""
    return make_date(shiftright(index, 1), index % 2 * 6 + 1, lit(1))


def year_half(day: Column) -> Column:
    """Return the half-year label for a date or timestamp."""
    return half_year_label(half_year_index(day))


def half_of(day: date) -> str:
    """Return the ``year_half`` label for a Python date, such as a job argument."""
    return f"H{1 if day.month <= 6 else 2}Y{day.year}"


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` (inclusive) to ``end`` (exclusive); empty if ``end <= start``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def offset_days(days: Iterable[date], *offsets: int) -> set[date]:
    """Shift each of ``days`` by each offset, dropping results outside the supported date range."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Return whether a date or timestamp ``column`` falls on one of ``days``, using ranges to allow file skipping."""
    # Build a SQL string because creating thousands of literals one by one is slow.
    day = f"CAST(`{column}` AS DATE)"
    unique_days = set(days)
    range_starts, range_ends = (
        sorted(unique_days - offset_days(unique_days, offset)) for offset in (1, -1)
    )

    def build_range_predicate(start: date, end: date) -> str:
        return f"{day} >= DATE '{start}' AND {day} <= DATE '{end}'"

    if len(range_starts) <= _MAX_RANGES:
        return expr(
            " OR ".join(map(build_range_predicate, range_starts, range_ends)) or "false"
        )
    date_literals = ", ".join(f"DATE '{value}'" for value in sorted(unique_days))
    return expr(
        f"{build_range_predicate(range_starts[0], range_ends[-1])} AND {day} IN ({date_literals})"
    )
