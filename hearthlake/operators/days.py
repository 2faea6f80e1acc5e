"""Date range utilities and operators that align rows by date.

Date lists are safe to collect and broadcast: their size depends on date range, not data volume.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from hearthlake.functions.dates import day_array
from hearthlake.schemas import DAY
from hearthlake.session import create_local_dataframe

_known_days: WeakKeyDictionary[DataFrame, list[date]] = WeakKeyDictionary()


def with_known_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Cache the partition dates of this DataFrame instance to avoid scanning for them later."""
    _known_days[df] = sorted(days)
    return df


def distinct_days(df: DataFrame, column: str = DAY) -> list[date]:
    """Return the distinct dates in ascending order. No data files are read for lake tables."""
    if column == DAY and df in _known_days:
        return list(_known_days[df])
    days = [row[0] for row in df.select(column).distinct().collect()]
    if None in days:
        raise ValueError(f"some rows have no {column}")
    return sorted(days)


def latest_day(df: DataFrame) -> Column:
    """Return the latest date as a literal, which Spark can use for partition pruning."""
    return lit(max(distinct_days(df), default=None)).cast("date")


def day_range(start: date, end: date) -> list[date]:
    """Return all dates from `start` to `end` inclusive, or an empty list if `start` is later."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def split_into_commit_batches(
    days: Iterable[date], days_per_commit: int
) -> list[list[date]]:
    """Sort the dates and split them into batches, one per commit."""
    if days_per_commit < 1:
        raise ValueError("days_per_commit must be at least 1")
    days = sorted(days)
    return [
        days[start : start + days_per_commit]
        for start in range(0, len(days), days_per_commit)
    ]


def missing_days(days: Iterable[date]) -> list[date]:
    """Return the dates missing between the earliest and latest of the given dates."""
    days = set(days)
    return (
        [day for day in day_range(min(days), max(days)) if day not in days]
        if days
        else []
    )


def explode_date_range(start: Column, end: Column) -> Column:
    """Explode an inclusive date range into daily rows. Null or reversed bounds yield no rows."""
    return explode(when(start <= end, sequence(start, end)))


def trailing_days_window(keys: Sequence[str], num_days: int) -> WindowSpec:
    """Return a rolling window of `num_days` calendar days ending on each row's date."""
    return (
        Window.partitionBy(*keys).orderBy(unix_date(DAY)).rangeBetween(1 - num_days, 0)
    )


def fill_missing_days(
    df: DataFrame, keys: Sequence[str], days: Iterable[date]
) -> DataFrame:
    """Return one row per key for each of `days`, with null values where the input has no row.

    The input must have at most one row per key and date, so the date range bounds each key's map.
    """
    value_cols = [name for name in df.columns if name not in (*keys, DAY)]
    values_by_day = map_from_entries(collect_list(struct(DAY, struct(*value_cols))))
    return (
        df.groupBy(*keys)
        .agg(values_by_day.alias("by_day"))
        .withColumn(DAY, explode(day_array(days)))
        .select(*keys, DAY, try_element_at("by_day", col(DAY)).alias("values"))
        .select(*keys, DAY, "values.*")
    )


def compare_captures(
    df: DataFrame,
    capture_dates: Sequence[date],
    keys: Sequence[str],
    value: Column,
    pick: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Compare each key's value in a capture (`after`) with the previous capture (`before`).

    Returns one row per capture and key present in either of the two, with `previous_capture`.
    `pick` aggregates a key's rows within a capture. `value` must be non-null, so that a null
    `before` or `after` means the key is absent. Each row is mapped to its own capture and the
    next, which takes a single aggregation instead of two plus a full outer join.
    """
    capture_pairs = list(zip([None, *capture_dates], capture_dates))
    after_rows = [
        (current, current, previous, True) for previous, current in capture_pairs
    ]
    before_rows = [
        (previous, current, previous, False) for previous, current in capture_pairs[1:]
    ]
    capture_lookup_df = create_local_dataframe(
        df.sparkSession,
        after_rows + before_rows,
        f"seen_on date, {DAY} date, previous_capture date, is_after boolean",
    )
    return (
        df.select(col(DAY).alias("seen_on"), *keys, value.alias("value"))
        .join(broadcast(capture_lookup_df), "seen_on")
        .groupBy(DAY, "previous_capture", *keys)
        .agg(
            pick(when(~col("is_after"), col("value"))).alias("before"),
            pick(when(col("is_after"), col("value"))).alias("after"),
        )
    )
