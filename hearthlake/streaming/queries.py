"""Queries that run each streaming job on a data directory and write to a scratch location."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.session import new_scratch_dir
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake
from hearthlake.streaming import alerts, market, pages, refresh
from hearthlake.streaming.feeds import read_input_stream


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed pages into an empty lake and return the curated table."""
    lake = Lake.scratch(spark)
    refresh.refresh_from_stream(
        lake, read_input_stream(spark, data_dir, "search_pages")
    )
    return lake.curated.read()


def stream_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the landed pages, processing each fetch exactly once."""
    stream_df = read_input_stream(spark, data_dir, "search_pages")
    return pages.append_records(stream_df, new_scratch_dir(spark, "page-records"))


def stream_capture_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and completion times of each capture."""
    stream_df = read_input_stream(spark, data_dir, "search_pages")
    return pages.track_captures(stream_df, new_scratch_dir(spark, "capture-completion"))


def stream_rolling_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling four-week market metrics per ZIP code."""
    stream_df = read_input_stream(spark, data_dir, "raw_listings")
    return market.track_rolling_market(
        stream_df, new_scratch_dir(spark, "rolling-market")
    )


def stream_market_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's open and closed sessions on the market."""
    stream_df = read_input_stream(spark, data_dir, "raw_listings")
    return market.track_stays(stream_df, new_scratch_dir(spark, "market-stays"))


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for prices at least `alerts.MIN_DROP_PERCENT` below the listing's previous low."""
    stream_df = read_input_stream(spark, data_dir, "raw_listings")
    return alerts.track_price_drops(stream_df, new_scratch_dir(spark, "price-drops"))


def stream_new_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per saved filter and matching home for sale."""
    stream_df = read_input_stream(spark, data_dir, "raw_listings")
    filters_df = read_input(spark, data_dir, "dashboard_filters")
    return alerts.track_new_listings(
        stream_df, filters_df, new_scratch_dir(spark, "new-listings")
    )
