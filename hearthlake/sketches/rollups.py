"""Daily per-city sketches that roll up to months and totals without rescanning the panel.

Distinct counts and percentiles are non-additive, so they cannot be rolled up from the curated
table. Their sketches can be merged instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from hearthlake.functions.dates import month_start
from hearthlake.operators.days import distinct_days
from hearthlake.operators.metrics import expand_grouping_sets
from hearthlake.schemas import DAY
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake

# HyperLogLog with 2^14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_BITS = 14
# KLL sketch size (k): at most about 20 KB, with a rank error within 0.4%.
KLL_SIZE = 800
PERCENTILES = (10, 25, 50, 75, 90)
LISTING_SKETCHES = "listing_sketches"
PRICE_SKETCHES = "price_sketches"

_GRAINS = {"city_month": ["month_start", "city"], "month": ["month_start"], "all": []}


def listing_summaries(panel: DataFrame) -> DataFrame:
    """Compute the row count and an HLL sketch of listing IDs per day and city."""
    return panel.groupBy(DAY, "city").agg(
        count("*").alias("listing_days"), hll_sketch_agg("zpid", HLL_BITS).alias("ids")
    )


def price_summaries(panel: DataFrame) -> DataFrame:
    """Compute the count, minimum, maximum and a KLL sketch of non-null prices per day and city."""
    priced = panel.filter("price IS NOT NULL")
    return priced.groupBy(DAY, "city").agg(
        count("*").alias("priced_rows"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
        kll_sketch_agg_double("price", KLL_SIZE).alias("prices"),
    )


def store_listing_sketches(lake: Lake, panel: DataFrame) -> DayTable:
    """Append sketches for the panel's new days to `curated.listing_sketches`."""
    return _store_sketches(lake, LISTING_SKETCHES, listing_summaries, panel)


def store_price_sketches(lake: Lake, panel: DataFrame) -> DayTable:
    """Append sketches for the panel's new days to `curated.price_sketches`."""
    return _store_sketches(lake, PRICE_SKETCHES, price_summaries, panel)


def _store_sketches(
    lake: Lake,
    table_name: str,
    summarize: Callable[[DataFrame], DataFrame],
    panel: DataFrame,
) -> DayTable:
    summaries = summarize(panel)
    table = lake.table("curated", table_name, summaries.schema)
    table.add_days(summaries, distinct_days(panel))
    return table


def distinct_listings(summaries: DataFrame) -> DataFrame:
    """Estimate distinct listings per city and month, per month, and overall."""
    return _group_by_grain(summaries).agg(
        F.sum("listing_days").alias("listing_days"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("approx_listings"),
    )


def price_percentiles(summaries: DataFrame) -> DataFrame:
    """Estimate price percentiles per city and month, per month, and overall.

    Listings are weighted by their number of days in the panel.
    """
    merged = _group_by_grain(summaries).agg(
        F.sum("priced_rows").alias("priced_rows"),
        F.min("lowest_price").alias("lowest_price"),
        F.max("highest_price").alias("highest_price"),
        kll_merge_agg_double("prices", KLL_SIZE).alias("prices"),
    )
    estimates = {
        f"p{percentile}": kll_sketch_get_quantile_double(
            "prices", lit(percentile / 100)
        )
        for percentile in PERCENTILES
    }
    return merged.withColumns(estimates).drop("prices")


def _group_by_grain(summaries: DataFrame) -> GroupedData:
    monthly = summaries.withColumn("month_start", month_start(DAY))
    return expand_grouping_sets(monthly, _GRAINS).groupBy(
        "grain", "month_start", "city"
    )
