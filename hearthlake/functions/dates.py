"""Date and timestamp expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    get,
    lit,
    regexp_extract,
    sequence,
    size,
    struct,
    substring,
    trunc,
    unix_date,
    when,
    zip_with,
)

from hearthlake.schemas import DAY

_MILLIS_PER_DAY = 86_400_000
_MILLIS_AT_2100 = 4_102_444_800_000


def parse_day(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string as a date, returning null for any other input."""
    return regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast("date")


def partition_day(value: Column | str) -> Column:
    """Parse the date from a catalog partition value, ignoring any trailing space or time."""
    return parse_day(substring(value, 1, 10))


def partition_key(day: Column | str) -> Column:
    """Format a date as a YYYY-MM-DD partition value."""
    return date_format(day, "yyyy-MM-dd")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to `end`, or 0 for the same date."""
    return datediff(end, start).cast("bigint")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))


def on_days(days: Iterable[date]) -> Column:
    """Build a predicate that matches the given dates and supports partition pruning."""
    literals = _date_literals(days)
    return expr(f"{DAY} IN ({literals})") if literals else lit(False)


def day_array(days: Iterable[date]) -> Column:
    """Build an array literal of the given dates in ascending order."""
    return expr(f"CAST(array({_date_literals(days)}) AS array<date>)")


def split_day_runs(days: Column, max_gap: int) -> Column:
    """Split an ascending array of distinct dates into runs at gaps of more than `max_gap` days.

    Returns an array of (first_day, last_day, day_count) structs. The input must not be empty.
    """
    indexes = sequence(lit(0), size(days) - 1)

    def is_run_boundary(index: Column) -> Column:
        gap = datediff(get(days, index), get(days, index - 1))
        return gap.isNull() | (gap > max_gap)

    return zip_with(
        F.filter(indexes, is_run_boundary),
        F.filter(indexes, lambda index: is_run_boundary(index + 1)),
        lambda first, last: struct(
            get(days, first).alias("first_day"),
            get(days, last).alias("last_day"),
            (last - first + 1).cast("bigint").alias("day_count"),
        ),
    )


def plausible_millis(millis: Column) -> Column:
    """Null out epoch milliseconds outside the years 1970 to 2099."""
    return when((millis >= 0) & (millis < _MILLIS_AT_2100), millis)


def utc_day(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, returning null on overflow."""
    return date_from_unix_date(floor(millis / _MILLIS_PER_DAY).try_cast("int"))


def utc_day_end(day: Column | str) -> Column:
    """Return the exclusive end of a UTC date in epoch milliseconds."""
    return (unix_date(day).cast("bigint") + 1) * _MILLIS_PER_DAY
