"""The five market metrics, and grouping sets for aggregating at several grains in one pass."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from hearthlake.functions.measures import days_on_market, lot_acres, price_per_square_ft
from hearthlake.operators import layout
from hearthlake.operators.panel import expand_daily
from hearthlake.schemas import DAY
from hearthlake.session import create_local_dataframe

MARKET_KEYS = (DAY, "city", "zip_code")
# A median's rank error is at most its group's row count divided by this value.
MEDIAN_ACCURACY = 10_000


def listing_measures(panel: DataFrame) -> DataFrame:
    """Return each panel row's four measures, for tracing a market median back to its listings."""
    return panel.select(
        *MARKET_KEYS,
        "zpid",
        "price",
        days_on_market().alias("days_on_market"),
        price_per_square_ft().alias("price_per_square_ft"),
        lot_acres().alias("lot_acres"),
    )


def market_metrics(
    panel: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    *,
    accuracy: int = MEDIAN_ACCURACY,
    integer_division: bool = False,
) -> DataFrame:
    """Compute the row count and four approximate medians per group in a single pass.

    The medians ignore nulls and use bounded-size sketches merged across tasks. `avg_lot_size` is
    also a median, and assumes every lot area is in square feet. `integer_division` truncates the
    two ratios to match engines that store prices and areas as integers.
    """

    def maybe_truncate(value: Column) -> Column:
        return value - value % 1 if integer_division else value

    value_exprs = {
        "median_listing_price": col("price"),
        "median_days_on_market": days_on_market(),
        "median_price_per_square_ft": maybe_truncate(price_per_square_ft()),
        "avg_lot_size": maybe_truncate(lot_acres()),
    }
    return panel.groupBy(*keys).agg(
        count("*").alias("total_listings"),
        *(
            percentile_approx(value, 0.5, accuracy).alias(name)
            for name, value in value_exprs.items()
        ),
    )


def compute_span_metrics(
    span_end_df: DataFrame, spans: Sequence[tuple[date, date]]
) -> DataFrame:
    """Compute `market_metrics` for (start, end) date spans, each sourced from a single capture.

    `span_end_df` holds the panel rows for the last day of each span. Earlier days contain the
    subset already listed by then, so each listing is shuffled once, by market, and then exploded
    into daily rows. Skewed markets too large for one task are not repartitioned; only their
    sketches are shuffled. Market sizes are computed eagerly.
    """
    spark = span_end_df.sparkSession
    spans_df = create_local_dataframe(spark, spans, f"span_start date, {DAY} date")
    listings_df = span_end_df.drop("span_start").join(broadcast(spans_df), DAY)
    start_date = greatest("listing_date", "span_start")
    market_hash = xxhash64("city", "zip_code")
    total_rows, skewed_markets = (
        listings_df.groupBy("span_start", market_hash.alias("place"))
        .agg(F.sum(datediff(DAY, start_date) + 1).alias("held"))
        .withColumn("crowded", when(col("held") > layout.ROWS_PER_TASK, col("place")))
        .agg(F.sum("held"), collect_set("crowded"))
        .head()
    )

    def compute_daily_metrics(df: DataFrame) -> DataFrame:
        panel = expand_daily(df, start_date, col(DAY))
        return market_metrics(panel, ["span_start", *MARKET_KEYS]).drop("span_start")

    num_tasks = max(
        spark.sparkContext.defaultParallelism, (total_rows or 0) // layout.ROWS_PER_TASK
    )
    non_skewed_df = listings_df.filter(~market_hash.isin(skewed_markets))
    metrics_df = compute_daily_metrics(
        non_skewed_df.repartition(num_tasks, "span_start", "city", "zip_code")
    )
    return (
        metrics_df.union(
            compute_daily_metrics(listings_df.filter(market_hash.isin(skewed_markets)))
        )
        if skewed_markets
        else metrics_df
    )


def expand_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate rows per grain, adding a `grain` column and nulling keys outside that grain.

    Equivalent to GROUPING SETS, but the result can be passed to any aggregation operator.
    """
    keys = {key for grain_keys in grains.values() for key in grain_keys}
    grains_by_key = {
        key: [grain for grain, grain_keys in grains.items() if key in grain_keys]
        for key in keys
    }
    return df.withColumn("grain", explode(lit(list(grains)))).withColumns(
        {key: when(col("grain").isin(grains_by_key[key]), col(key)) for key in keys}
    )
