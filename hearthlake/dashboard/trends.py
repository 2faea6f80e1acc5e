"""Inventory and price trends over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    isnotnull,
    try_divide,
    unix_date,
    when,
)

from hearthlake.functions.dates import day_array, month_start
from hearthlake.operators.days import (
    distinct_days,
    fill_missing_days,
    trailing_days_window,
)
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.medians import exact_medians, weighted_medians
from hearthlake.operators.metrics import expand_grouping_sets, market_metrics
from hearthlake.schemas import DAY
from hearthlake.session import materialize

_REGIONAL_GRAINS = {"region": ["state", "region_id"], "state": ["state"], "all": []}


def market_trend(panel: DataFrame) -> DataFrame:
    """Compute the five daily market metrics per city and across all cities."""
    return market_metrics(
        expand_grouping_sets(panel, {"city": ["city"], "all": []}),
        ["grain", DAY, "city"],
    )


def regional_rollup(panel: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Roll up monthly inventory and exact median price by region, by state and overall.

    Region and state are looked up by ZIP code and are null for unmatched ZIP codes. The panel is
    scanned once and pre-aggregated to day counts per listing, price and month.
    """
    keys = ["grain", "month_start", "state", "region_id"]
    listing_months = materialize(
        panel.groupBy(
            month_start(DAY).alias("month_start"), "zip_code", "zpid", "price"
        )
        .agg(count("*").alias("days"))
        .join(zip_areas.select("zip_code", "state", "region_id"), "zip_code", "left")
        .drop("zip_code")
    )
    by_grain = expand_grouping_sets(listing_months, _REGIONAL_GRAINS)
    inventory = by_grain.groupBy(*keys).agg(
        F.sum("days").alias("listing_days"), count_distinct("zpid").alias("listings")
    )
    prices = weighted_medians(by_grain, keys, "price", "days")
    return null_safe_join(
        inventory, prices.withColumnRenamed("median", "median_price"), keys, "left"
    )


def week_over_week(panel: DataFrame) -> DataFrame:
    """Compare each ZIP code's daily inventory and median price with those of seven days earlier.

    ZIP codes are also ranked by median price for each day. Prior-week inventory is null if that
    date is missing from the entire panel, and 0 if it is missing only for the ZIP code.
    """
    daily_metrics = exact_medians(
        panel,
        [DAY, "zip_code"],
        {"median_price": col("price")},
        count("*").alias("total_listings"),
    )
    prior_week_window = (
        Window.partitionBy("zip_code").orderBy(unix_date(DAY)).rangeBetween(-7, -7)
    )
    has_prior_week = array_contains(day_array(distinct_days(panel)), date_sub(DAY, 7))
    prior_inventory = F.max("total_listings").over(prior_week_window)
    rank = F.rank().over(Window.partitionBy(DAY).orderBy(desc("median_price")))
    return (
        daily_metrics.withColumns(
            {
                "listings_week_ago": coalesce(prior_inventory, when(has_prior_week, 0)),
                "price_week_ago": F.max("median_price").over(prior_week_window),
            }
        )
        .withColumn("price_ratio", try_divide("median_price", "price_week_ago"))
        .withColumn("price_rank", when(isnotnull("median_price"), rank).cast("bigint"))
    )


def inventory_moving_average(panel: DataFrame, window_days: int = 28) -> DataFrame:
    """Count daily total and new listings per city, with the total's rolling mean and maximum.

    Dates missing only for a city count as zero. Dates missing from the entire panel are skipped.
    """
    daily_counts = (
        panel.groupBy("city", DAY, "zpid")
        .agg(bool_or(col("listing_date") == col(DAY)).alias("is_new"))
        .groupBy("city", DAY)
        .agg(
            count("zpid").alias("listings"),
            count(when(col("is_new"), col("zpid"))).alias("new_listings"),
        )
    )
    window = trailing_days_window(["city"], window_days)
    filled_counts = fill_missing_days(
        daily_counts, ["city"], distinct_days(panel)
    ).fillna(0)
    return filled_counts.withColumns(
        {
            "stored_days": count("*").over(window),
            "average_listings": avg("listings").over(window),
            "peak_listings": F.max("listings").over(window),
        }
    )
