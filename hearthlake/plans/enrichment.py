"""Enrich listings with school ratings (staged layer) and crime rates (curated layer)."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, lit, unix_millis

from hearthlake.functions.dates import utc_day
from hearthlake.operators.days import distinct_days, trailing_days_window
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.medians import exact_medians
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.schemas import DAY
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake

CRIME_WINDOW_DAYS = 90


def listing_school_ratings(panel: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the ZIP code's rated school count and mean and best rating for each listing and day.

    Ratings are joined once per day and ZIP code rather than once per listing.
    """
    zip_ratings = zip_school_ratings(panel.select(DAY, "zip_code").distinct(), ratings)
    listing_days = panel.select(DAY, "zpid", "zip_code").distinct()
    joined = null_safe_join(listing_days, zip_ratings, [DAY, "zip_code"], "left")
    return joined.fillna({"rated_schools": 0})


def zip_school_ratings(markets: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate point-in-time school ratings by day and ZIP code, omitting those with no ratings.

    `markets` must be unique by day and ZIP code. A rating is effective from its publication until
    the school's next rating, which may assign the school to another ZIP code.
    """
    non_null_ratings = ratings.filter("rating IS NOT NULL")
    school_window = Window.partitionBy("school_id").orderBy("published_on")
    rating_intervals = (
        max_row_per_key(
            non_null_ratings, ["school_id", "published_on"], ["rating", "zip_code"]
        )
        .withColumn("replaced_on", lead("published_on").over(school_window))
        .filter("zip_code IS NOT NULL")
        .groupBy("zip_code", "published_on", "replaced_on", "rating")
        .agg(count("*").alias("schools"))
    )
    day = col(DAY)
    is_effective = (col("published_on") <= day) & (
        day < coalesce("replaced_on", lit(date.max))
    )
    return (
        null_safe_join(markets.select(DAY, "zip_code"), rating_intervals, ["zip_code"])
        .filter(is_effective)
        .groupBy(DAY, "zip_code")
        .agg(
            F.sum("schools").alias("rated_schools"),
            expr("sum(rating * schools) / sum(schools)").alias("mean_rating"),
            F.max("rating").alias("best_rating"),
        )
    )


def market_crime_rates(
    panel: DataFrame, reports: DataFrame, zip_areas: DataFrame
) -> DataFrame:
    """Compute listing count, median price and trailing 90-day crime rate by day and ZIP code."""
    markets = exact_medians(
        panel.filter("zip_code IS NOT NULL"),
        [DAY, "zip_code"],
        {"median_price": col("price")},
        count("*").alias("total_listings"),
    )
    return with_crime_rates(markets, reports, zip_areas)


def with_crime_rates(
    markets: DataFrame, reports: DataFrame, zip_areas: DataFrame
) -> DataFrame:
    """Add `incidents_90d` and `incidents_per_1000` to rows that are unique by day and ZIP code.

    Reports are deduplicated to their latest version, regardless of how late it was filed.
    """
    incidents = (
        max_row_per_key(
            reports, ["report_id"], ["reported_at", "occurred_at", "zip_code"]
        )
        .dropna(subset=["occurred_at", "zip_code"])
        .groupBy(utc_day(unix_millis("occurred_at")).alias(DAY), "zip_code")
        .agg(count("*").alias("incidents"))
    )
    # Both sides have one row per ZIP code and day, so a window can replace a range join.
    rolling_incidents = F.sum("incidents").over(
        trailing_days_window(["zip_code"], CRIME_WINDOW_DAYS)
    )
    populations = zip_areas.filter("population > 0").select("zip_code", "population")
    return (
        markets.withColumn("is_market", lit(True))
        .unionByName(incidents, allowMissingColumns=True)
        .withColumn("incidents_90d", coalesce(rolling_incidents, lit(0)))
        .filter("is_market")
        .join(populations, "zip_code", "left")
        .select(
            *markets.columns,
            "incidents_90d",
            expr("1000 * incidents_90d / population").alias("incidents_per_1000"),
        )
    )


def build_school_ratings(lake: Lake, panel: DataFrame, ratings: DataFrame) -> DayTable:
    """Write `staged.listing_schools` for the panel's days."""
    enriched_df = listing_school_ratings(panel, ratings)
    table = lake.table("staged", "listing_schools", enriched_df.schema)
    table.replace_days(enriched_df, distinct_days(panel))
    return table


def build_crime_rates(
    lake: Lake, panel: DataFrame, reports: DataFrame, zip_areas: DataFrame
) -> DayTable:
    """Overwrite `curated.market_crime` for the panel's days to pick up late-arriving reports."""
    enriched_df = market_crime_rates(panel, reports, zip_areas)
    table = lake.table("curated", "market_crime", enriched_df.schema)
    table.replace_days(enriched_df, distinct_days(panel))
    return table
