"""The daily panel: one row per listing and day on the market, rebuilt from weekly captures.

A captured row covers the days from its listing date through its capture date. Captures overlap,
so each day takes rows only from the earliest capture that covers it, its *source capture*. Full
and incremental weekly loads therefore produce the same panel.

The panel is reconstructed history. Earlier days are backfilled with the values at capture time,
and a home listed and delisted between two captures never appears.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    lag,
    lit,
    shiftright,
    size,
    weekday,
)

from hearthlake.functions.dates import on_days
from hearthlake.functions.measures import has_id, has_usable_age, listing_date
from hearthlake.operators import shaping
from hearthlake.operators.days import day_range, distinct_days, explode_date_range
from hearthlake.operators.layout import SPAN_COLUMNS, TASK_COLUMN, deal_spans
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import DAY
from hearthlake.session import create_local_dataframe

SPAN_DAYS = 28
# Sorting nearby listings together, especially rows for the same listing, improves compression.
FILE_SORT_COLUMNS = ("zip_code", "city", "zpid", "days_on_zillow")
# Copies of a row held by its task before the explode: two for deduplication and one for sorting.
_WORKING_COPIES = 3


def get_earliest_listing_dates(raw: DataFrame) -> dict[date, date]:
    """Return the earliest listing date of each capture that has one. Scans only the age column."""
    earliest_df = raw.groupBy(DAY).agg(F.min(listing_date()).alias("reach"))
    return dict(earliest_df.filter("reach IS NOT NULL").collect())


def assign_days_to_captures(earliest_dates: Mapping[date, date]) -> dict[date, date]:
    """Map each covered day to the earliest capture that covers it."""
    captures_desc = sorted(earliest_dates, reverse=True)
    return {
        day: capture
        for capture in captures_desc
        for day in day_range(earliest_dates[capture], capture)
    }


def build_capture_spans(
    capture_by_day: Mapping[date, date], max_days: int | None = None
) -> list[tuple[date, date, date]]:
    """Group consecutive days by capture into (capture, start, end) spans of at most `max_days`."""
    spans = []
    for day, capture in sorted(capture_by_day.items()):
        if spans:
            previous_capture, start, end = spans[-1]
            within_limit = max_days is None or (day - start).days < max_days
            if capture == previous_capture and (day - end).days == 1 and within_limit:
                spans[-1] = (capture, start, day)
                continue
        spans.append((capture, day, day))
    return spans


def filter_active_listings(listings_df: DataFrame, day: date) -> DataFrame:
    """Return the conformed listings listed on or before `day`, with their date set to `day`."""
    return listings_df.filter(col("listing_date") <= day).withColumn(DAY, lit(day))


def get_listings_for_day(raw: DataFrame, day: date) -> DataFrame:
    """Return the panel rows for one day, read from its source capture only."""
    capture = assign_days_to_captures(
        get_earliest_listing_dates(raw.filter(col(DAY) >= day))
    ).get(day)
    return filter_active_listings(
        shaping.conform(raw.filter(on_days([capture] if capture else []))), day
    )


def expand_daily(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each row into daily rows from `start` to `end` inclusive, changing only the date."""
    return df.withColumn(DAY, explode_date_range(start, end))


def expand_assigned_days(
    raw: DataFrame,
    capture_by_day: Mapping[date, date],
    conform: Callable[[DataFrame, Sequence[str]], DataFrame] = shaping.conform,
    extra_dedup_cols: Sequence[str] = (),
) -> DataFrame:
    """Conform raw captures and expand each over exactly the days assigned in `capture_by_day`.

    No rows are generated for unassigned days. Rows are shuffled once per span, then deduplicated
    and exploded in tasks of bounded size, so the result is already clustered for writing. Rows
    that differ in any of `extra_dedup_cols` are not treated as duplicates.
    """
    spans_df = create_local_dataframe(
        raw.sparkSession,
        build_capture_spans(capture_by_day, SPAN_DAYS),
        f"{DAY} date, span_start date, span_end date",
    )
    num_days = datediff("span_end", greatest(listing_date(), "span_start")) + 1
    helper_cols = [TASK_COLUMN, *SPAN_COLUMNS, *extra_dedup_cols]
    listings_df = (
        raw.drop(*SPAN_COLUMNS)
        .filter(on_days(set(capture_by_day.values())))
        .join(broadcast(spans_df), DAY)
        .filter(listing_date() <= col("span_end"))
        .transform(
            deal_spans, "zipcode", ["zpid", "streetaddress"], num_days + _WORKING_COPIES
        )
        .transform(conform, helper_cols)
        .sortWithinPartitions(*FILE_SORT_COLUMNS)
    )
    panel = expand_daily(
        listings_df, greatest("listing_date", "span_start"), col("span_end")
    )
    return panel.drop(*helper_cols)


def cluster_panel(panel: DataFrame, partition_col: str = DAY) -> DataFrame:
    """Repartition and sort panel rows, in any input order, for a write by `partition_col`.

    A listing's rows for one week are shuffled together as compressed columns. They are nearly
    identical, so they compress well if stored close together. Task size is bounded either way.
    """
    week_start = date_sub(DAY, weekday(DAY))
    return (
        panel.withColumns(
            {"span_start": week_start, "span_end": date_add(week_start, 6)}
        )
        .transform(
            deal_spans, "zip_code", ["zpid", "street_address"], lit(1), packed=True
        )
        .drop(TASK_COLUMN, *SPAN_COLUMNS)
        .sortWithinPartitions(partition_col, *FILE_SORT_COLUMNS)
    )


def daily_panel(raw: DataFrame) -> DataFrame:
    """Build the full daily panel from raw captures without writing it."""
    return expand_assigned_days(
        raw, assign_days_to_captures(get_earliest_listing_dates(raw))
    )


def build_unit_aware_panel(raw: DataFrame) -> DataFrame:
    """Build `daily_panel` with lot areas in square feet, or null where the unit is unknown."""
    return expand_assigned_days(
        raw,
        assign_days_to_captures(get_earliest_listing_dates(raw)),
        shaping.conform_with_lot_units,
    )


def build_listing_panel(raw: DataFrame) -> DataFrame:
    """Build a panel that assigns days to captures per listing, so each appears exactly once a day.

    Each observation backfills the days since the listing's previous one, but not before its
    listing date. A listing first captured weeks late therefore gets the days that `daily_panel`
    assigns to earlier captures. The trade-off is that past days change as new captures arrive.
    Rows without an ID cannot be tracked across captures and appear as they do in `daily_panel`.
    """
    observations_df = (
        raw.filter(has_id() & has_usable_age())
        .transform(shaping.one_version_each)
        .transform(shaping.use_staged_names)
        .transform(shaping.with_listing_date)
    )
    previous_capture = lag(DAY).over(Window.partitionBy("zpid").orderBy(DAY))
    ranges_df = observations_df.withColumn(
        "first_day", greatest("listing_date", date_add(previous_capture, 1))
    )
    tracked_df = expand_daily(ranges_df, col("first_day"), col(DAY)).drop("first_day")
    missing_id_df = raw.filter(~has_id())
    return tracked_df.unionByName(
        expand_assigned_days(
            missing_id_df, assign_days_to_captures(get_earliest_listing_dates(raw))
        )
    )


def build_listing_calendar(raw: DataFrame) -> DataFrame:
    """Build a date spine with new listing counts, from earliest listing date to latest capture.

    `is_capture_day` flags the days that were actually observed. A home counts as new once per
    listing period, on the listing date of that period's first observation. A new period requires
    a listing date after the previous observation, so an age that is off by a day has no effect.
    """
    capture_dates = distinct_days(raw)
    earliest_dates = get_earliest_listing_dates(raw)
    days = (
        day_range(min(earliest_dates.values()), capture_dates[-1])
        if earliest_dates
        else []
    )
    calendar_df = create_local_dataframe(
        raw.sparkSession,
        [(day, day in capture_dates) for day in days],
        f"{DAY} date, is_capture_day boolean",
    )
    valid_df = raw.filter(has_id() & has_usable_age())
    observations_df = max_row_per_key(valid_df, ["zpid", DAY], ["daysonzillow"])
    last_seen = lag(DAY).over(Window.partitionBy("zpid").orderBy(DAY))
    new_listings_df = (
        observations_df.select(
            listing_date().alias("start"), last_seen.alias("last_seen")
        )
        .filter("last_seen IS NULL OR start > last_seen")
        .groupBy(col("start").alias(DAY))
        .agg(count("*").alias("new_listings"))
    )
    return calendar_df.join(new_listings_df, DAY, "left").fillna({"new_listings": 0})


def compute_daily_totals(panel: DataFrame) -> DataFrame:
    """Compute daily control totals for reconciling two builds of the panel.

    Distinct IDs are counted in buckets of 65,536 consecutive values. Each bucket is shuffled as
    one bounded-size set, rather than as one row of partial totals per ID.
    """
    bucket_totals_df = panel.groupBy(DAY, shiftright("zpid", 16)).agg(
        count("*").alias("row_count"),
        size(collect_set("zpid")).alias("listings"),
        F.sum("price").alias("price_sum"),
        F.min("listing_date").alias("earliest_listing_date"),
    )
    return bucket_totals_df.groupBy(DAY).agg(
        *(F.sum(name).alias(name) for name in ("row_count", "listings", "price_sum")),
        F.min("earliest_listing_date").alias("earliest_listing_date"),
    )
