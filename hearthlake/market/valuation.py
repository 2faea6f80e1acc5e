"""Asking-price analyses: valuation ratios, outlier detection and size elasticity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    isnotnull,
    log,
    regr_intercept,
    regr_slope,
    when,
)

from hearthlake.functions import measures
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.medians import exact_medians
from hearthlake.operators.ranking import get_latest_listings
from hearthlake.session import materialize

TYPICAL_SQUARE_FEET = 1500


def valuation_ratios(raw: DataFrame) -> DataFrame:
    """Compute median price-to-estimate, price-to-assessed and gross rental yield per ZIP code."""

    def positive_or_null(col_name: str) -> Column:
        return when(col(col_name) > 0, col(col_name))

    listings = get_latest_listings(
        raw.filter(measures.has_real_price()),
        "price",
        "zipcode",
        "zestimate",
        "rentzestimate",
        "taxassessedvalue",
    )
    price = col("price")
    ratios = {
        "median_price_to_estimate": price / positive_or_null("zestimate"),
        "median_price_to_assessed": price / positive_or_null("taxassessedvalue"),
        "median_gross_yield": 12 * positive_or_null("rentzestimate") / price,
    }
    return exact_medians(
        materialize(listings),
        ["zipcode"],
        ratios,
        count("*").alias("listings"),
        avg((price > positive_or_null("zestimate")).cast("double")).alias(
            "above_estimate_share"
        ),
    ).select("zipcode", "listings", *ratios, "above_estimate_share")


def price_outliers(
    raw: DataFrame, min_offers: int = 10, score_threshold: float = 5
) -> DataFrame:
    """Find offers whose price per square foot is an outlier for their ZIP code and home type.

    `score` is the deviation from the group median in median absolute deviations (MAD), which are
    robust to outliers. Groups with fewer than `min_offers` offers or a MAD of zero are skipped.
    """
    group_cols = ["zipcode", "hometype"]
    offers = materialize(
        raw.filter(measures.has_id() & isnotnull("price") & (col("livingarea") > 0))
        .select("zpid", *group_cols, "price", "livingarea")
        .distinct()
    ).withColumn("price_per_square_ft", measures.price_per_square_ft("livingarea"))
    unit_price = col("price_per_square_ft")
    deviation = unit_price - col("group_median")

    medians = exact_medians(
        offers, group_cols, {"group_median": unit_price}, count("*").alias("offers")
    )
    medians = materialize(medians.filter(col("offers") >= min_offers).drop("offers"))
    with_median = null_safe_join(offers, medians, group_cols)
    mads = exact_medians(
        with_median, group_cols, {"group_mad": F.abs(deviation)}
    ).filter("group_mad > 0")
    return (
        null_safe_join(with_median, mads, group_cols)
        .filter(F.abs(deviation) > score_threshold * col("group_mad"))
        .withColumn("score", deviation / col("group_mad"))
    )


def size_elasticity(raw: DataFrame, min_listings: int = 10) -> DataFrame:
    """Estimate the percent change in price for 1% more living area, per city and home type.

    The log-log regression uses partial aggregation, so no task has to hold a whole group.
    `typical_price` is the fitted price at 1,500 square feet.
    """
    offers = raw.filter(measures.is_offer_with_area())
    log_price = log("price")
    log_size = log(col("livingarea") / TYPICAL_SQUARE_FEET)
    return (
        get_latest_listings(offers, "price", "livingarea", "city", "hometype")
        .groupBy("city", "hometype")
        .agg(
            count("*").alias("listings"),
            regr_slope(log_price, log_size).alias("elasticity"),
            exp(regr_intercept(log_price, log_size)).alias("typical_price"),
            (F.min("livingarea") < F.max("livingarea")).alias("sizes_vary"),
        )
        .filter((col("listings") >= min_listings) & col("sizes_vary"))
        .drop("sizes_vary")
    )
