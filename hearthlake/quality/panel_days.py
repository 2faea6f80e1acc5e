"""Audits of the daily panel: missing or duplicated days, reconciliation, and lineage."""

from collections import Counter
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_sub,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from hearthlake.functions.dates import days_between
from hearthlake.functions.measures import has_id, has_usable_age, listing_date
from hearthlake.operators.days import day_range
from hearthlake.operators.panel import (
    get_earliest_listing_dates,
    assign_days_to_captures,
    build_capture_spans,
)
from hearthlake.schemas import DAY
from hearthlake.session import create_local_dataframe


def find_calendar_gaps(panel: DataFrame) -> DataFrame:
    """Count rows and duplicates for every day from the first listing date to the last panel day.

    Missing days report the length of their gap in `gap_days`; duplicates appear in `surplus_rows`.
    """
    first_listing_dates = dict(panel.groupBy(DAY).agg(F.min("listing_date")).collect())
    start = min(first_listing_dates.values(), default=date.max)
    end = max(first_listing_dates, default=date.min)
    gaps = []
    for is_stored, run in groupby(
        day_range(start, end), key=first_listing_dates.__contains__
    ):
        run = list(run)
        gaps += [(day, 0 if is_stored else len(run)) for day in run]
    calendar = create_local_dataframe(
        panel.sparkSession, gaps, f"{DAY} date, gap_days bigint"
    )

    daily_counts = (
        panel.select(DAY, struct("*").alias("row"))
        .groupBy(DAY, "row")
        .agg(count("*").alias("copies"))
        .groupBy(DAY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
        )
    )
    calendar_counts = calendar.join(daily_counts, DAY, "left").fillna(0)
    return calendar_counts.select(DAY, "row_count", "surplus_rows", "gap_days")


def reconcile_curated(panel: DataFrame, curated: DataFrame) -> DataFrame:
    """Reconcile the panel's daily row counts with the listing totals in the curated metrics.

    `status` is `ok`, `not_curated`, `not_staged`, or `stale` if the day changed after curation.
    """
    staged_rows = col("staged_rows")
    curated_rows = col("curated_rows")
    status = (
        when(curated_rows == 0, "not_curated")
        .when(staged_rows == 0, "not_staged")
        .when(staged_rows != curated_rows, "stale")
        .otherwise("ok")
    )
    return (
        panel.selectExpr(DAY, "1 AS staged_rows", "0 AS curated_rows")
        .union(curated.selectExpr(DAY, "0", "total_listings"))
        .groupBy(DAY)
        .agg(
            F.sum(staged_rows).alias("staged_rows"),
            F.sum(curated_rows).alias("curated_rows"),
        )
        .withColumn("status", status)
    )


def day_lineage(raw: DataFrame) -> DataFrame:
    """Return each panel day's source capture, lag, and counts of included and missed listings.

    A listing is missed if only other captures show it on the market that day. Counts are running
    sums over the starts and ends of date ranges, which avoids exploding listings into daily rows.
    """
    spark = raw.sparkSession
    earliest_dates = get_earliest_listing_dates(raw)
    capture_by_day = assign_days_to_captures(earliest_dates)
    capture_counts = Counter(
        day for last, first in earliest_dates.items() for day in day_range(first, last)
    )
    days = create_local_dataframe(
        spark,
        [
            (day, capture, capture_counts[day])
            for day, capture in capture_by_day.items()
        ],
        "panel_day date, owner_capture date, covering_captures bigint",
    )
    spans = create_local_dataframe(
        spark,
        build_capture_spans(capture_by_day),
        f"{DAY} date, span_start date, span_end date",
    )

    listing_ranges = (
        raw.filter(has_id() & has_usable_age())
        .groupBy("zpid", DAY)
        .agg(F.min(listing_date()).alias("first_day"))
    )
    included_ranges = listing_ranges.join(broadcast(spans), DAY).select(
        greatest("first_day", "span_start").alias("first_day"),
        col("span_end").alias("last_day"),
        lit(True).alias("in_owner"),
    )
    # Trim the days covered by later captures so that a listing's ranges do not overlap.
    newest_first = Window.partitionBy("zpid").orderBy(desc(DAY))
    later_start = F.min("first_day").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_ranges = listing_ranges.select(
        "first_day", least(DAY, date_sub(later_start, 1)), lit(False)
    )

    # An unpartitioned window is safe: rows are aggregated by day before the running sums.
    cumulative_window = Window.orderBy("panel_day")
    return (
        included_ranges.union(all_ranges)
        .filter("first_day <= last_day")
        .selectExpr(
            "in_owner", "stack(2, first_day, 1, last_day + 1, -1) AS (panel_day, step)"
        )
        .groupBy("panel_day")
        .agg(
            expr("sum(IF(in_owner, step, 0))").alias("owned_step"),
            expr("sum(IF(in_owner, -step, step))").alias("missed_step"),
        )
        .unionByName(days, allowMissingColumns=True)
        .fillna(0, ["owned_step", "missed_step"])
        .select(
            "panel_day",
            "owner_capture",
            days_between("panel_day", "owner_capture").alias("lag_days"),
            "covering_captures",
            F.sum("owned_step").over(cumulative_window).alias("listings"),
            F.sum("missed_step").over(cumulative_window).alias("missed_listings"),
        )
        .filter("owner_capture IS NOT NULL")
    )
