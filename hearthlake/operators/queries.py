"""Queries that compute the panel and its metrics from raw captures without writing a table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthlake.operators import metrics, panel
from hearthlake.operators.days import distinct_days
from hearthlake.sources.inputs import read_input


def expand_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel, with one row per listing and day on the market."""
    return panel.daily_panel(read_input(spark, data_dir, "raw_listings"))


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active listing count and four medians per day, city and ZIP code."""
    return metrics.market_metrics(expand_daily(spark, data_dir))


def unit_aware_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics with each lot area converted from its reported unit."""
    raw = read_input(spark, data_dir, "raw_listings")
    return metrics.market_metrics(panel.build_unit_aware_panel(raw))


def whole_number_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics using integer division, for comparison with tables built that way."""
    return metrics.market_metrics(expand_daily(spark, data_dir), integer_division=True)


def per_listing_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics counting each listing once per day, including late-arriving ones."""
    return metrics.market_metrics(
        panel.build_listing_panel(read_input(spark, data_dir, "raw_listings"))
    )


def active_on_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return listings active on `day`, by default the last month-end before the latest capture."""
    raw = read_input(spark, data_dir, "raw_listings")
    day = day or max(distinct_days(raw), default=date.today()).replace(
        day=1
    ) - timedelta(1)
    return panel.get_listings_for_day(raw, day)


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine with new listing counts, from earliest listing date to latest capture."""
    return panel.build_listing_calendar(read_input(spark, data_dir, "raw_listings"))


def listing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's price, days on market, price per square foot and lot acreage."""
    return metrics.listing_measures(read_input(spark, data_dir, "staged_listings"))
