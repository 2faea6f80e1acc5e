"""Alert tables that are updated incrementally and corrected when captures arrive late."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from hearthlake.dashboard.filters import ANY, normalize_filters, join_filters
from hearthlake.functions.measures import has_id, has_real_price
from hearthlake.schemas import DAY
from hearthlake.sources.versioned_table import VersionedTable
from hearthlake.streaming.feeds import process_available_batches

MIN_DROP_PERCENT = 3

_PRICES_SCHEMA = "zpid bigint, as_of_date date, price double"
_PRICE_DROPS_SCHEMA = (
    f"{_PRICES_SCHEMA}, previous_low double, previous_low_date date, drop_ratio double"
)
_MATCHES_SCHEMA = "filter_id bigint, zpid bigint, first_matched date, price double"


def track_price_drops(raw: DataFrame, location: str) -> DataFrame:
    """Update and return alerts for prices at least 3% below the listing's previous low.

    New captures are compared with each listing's running minimum, without reading the price history.
    Only late or replayed batches read the history, and only for their own listings. Alerts dated
    before a batch's first day are never rewritten.
    """
    prices = VersionedTable(raw.sparkSession, f"{location}/prices", _PRICES_SCHEMA, DAY)
    lows = VersionedTable(raw.sparkSession, f"{location}/lows", _PRICES_SCHEMA, DAY)
    alerts = VersionedTable(
        raw.sparkSession, f"{location}/alerts", _PRICE_DROPS_SCHEMA, DAY
    )

    def get_daily_lows(df: DataFrame) -> DataFrame:
        return df.groupBy("zpid", DAY).agg(F.min("price").alias("price"))

    def get_all_time_lows(df: DataFrame) -> DataFrame:
        low = F.min(struct("price", DAY)).alias("low")
        return df.groupBy("zpid").agg(low).select("zpid", "low.*")

    def process_batch(batch_df: DataFrame, days: list[date]) -> None:
        prices.merge(batch_df, ["zpid", DAY], get_daily_lows, days)
        affected_days = {day for day in prices.partitions() if day >= days[0]}
        lows_as_of = lows.latest_capture()
        if lows_as_of and lows_as_of < days[0]:
            history_df = prices.read(affected_days).unionByName(lows.read())
        else:
            history_df = prices.read()
        drops_df = _detect_price_drops(history_df.join(batch_df, "zpid", "left_semi"))
        unchanged_df = alerts.read(affected_days).join(batch_df, "zpid", "left_anti")
        alerts.replace(
            unchanged_df.unionByName(drops_df.select(*unchanged_df.columns)),
            affected_days,
        )
        # Update the lows last, so a batch that fails earlier sees the same values on retry.
        lows.merge_changes(
            batch_df if lows_as_of else history_df,
            ["zpid"],
            get_all_time_lows,
            days[-1],
        )

    process_available_batches(
        raw.filter(has_id() & has_real_price()).select("zpid", DAY, "price"),
        location,
        process_batch,
    )
    return alerts.read()


def _detect_price_drops(prices_df: DataFrame) -> DataFrame:
    history_window = (
        Window.partitionBy("zpid")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    price, low = col("price"), col("low.price")
    return (
        prices_df.withColumn("low", F.min(struct("price", DAY)).over(history_window))
        .filter(100 * price <= (100 - MIN_DROP_PERCENT) * low)
        .withColumn("previous_low", low)
        .withColumn("previous_low_date", col(f"low.{DAY}"))
        .withColumn("drop_ratio", (low - price) / low)
    )


def track_new_listings(
    raw: DataFrame, filters_df: DataFrame, location: str
) -> DataFrame:
    """Update and return alerts, one per saved city or ZIP code filter and matching home for sale.

    Each alert records the first capture in which the listing matched and its lowest price that day.
    A listing that simply remains for sale causes no rewrite.
    """
    alerts = VersionedTable(
        raw.sparkSession, f"{location}/alerts", _MATCHES_SCHEMA, "first_matched"
    )
    has_city_or_zip = (col("wanted_city") != ANY) | (col("wanted_zip_code") != ANY)
    geo_filters_df = normalize_filters(filters_df).filter(has_city_or_zip)

    def get_earliest_matches(df: DataFrame) -> DataFrame:
        earliest = F.min(struct("first_matched", isnull("price"), "price"))
        earliest_df = df.groupBy("filter_id", "zpid").agg(earliest.alias("earliest"))
        return earliest_df.select(
            "filter_id", "zpid", "earliest.first_matched", "earliest.price"
        )

    def process_batch(batch_df: DataFrame, _days: list[date]) -> None:
        join_columns = {"city": col("city"), "zip_code": col("zipcode")}
        matches_df = join_filters(batch_df, geo_filters_df, join_columns).select(
            "filter_id", "zpid", col(DAY).alias("first_matched"), "price"
        )
        alerts.merge_changes(matches_df, ["filter_id", "zpid"], get_earliest_matches)

    for_sale_df = raw.filter(has_id() & (col("homestatus") == "FOR_SALE"))
    process_available_batches(
        for_sale_df.select("zpid", DAY, "city", "zipcode", "price"),
        location,
        process_batch,
    )
    return alerts.read()
