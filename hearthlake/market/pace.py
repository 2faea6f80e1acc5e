"""Time-on-market survival curves and market stress indicators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    product,
    struct,
    when,
)

from hearthlake.functions.measures import MAX_AGE_DAYS, has_id, has_usable_age
from hearthlake.operators.days import latest_day
from hearthlake.schemas import DAY


def survival_curves(raw: DataFrame) -> DataFrame:
    """Compute a Kaplan-Meier survival curve of days on market for each home type.

    Listings in the latest capture are right-censored: they are at risk up to their current age.
    """
    observation = when(has_usable_age(), struct(DAY, "daysonzillow", "hometype"))
    durations = (
        raw.filter(has_id())
        .groupBy("zpid")
        .agg(
            F.max(observation).alias("last"),
            (F.max(DAY) < latest_day(raw)).alias("has_exited"),
        )
        .filter("last IS NOT NULL")
        .select(
            "last.hometype",
            col("last.daysonzillow").alias("days_on_market"),
            "has_exited",
        )
        .groupBy("hometype", "days_on_market")
        .agg(count("*").alias("listings"), count_if("has_exited").alias("exits"))
    )
    window = Window.partitionBy("hometype")
    at_risk = F.sum("listings").over(window.orderBy(desc("days_on_market")))
    conditional_survival = (col("at_risk") - col("exits")) / col("at_risk")
    return (
        durations.select(
            "hometype", "days_on_market", at_risk.alias("at_risk"), "exits"
        )
        .filter("exits > 0")
        .withColumn(
            "survival",
            product(conditional_survival).over(window.orderBy("days_on_market")),
        )
    )


def stress_shares(raw: DataFrame, stale_after_days: int = 90) -> DataFrame:
    """Compute the shares of price-reduced, distressed and stale listings per capture and city."""
    indicators = {
        "cut": col("pricechange") < 0,
        "distressed": col("listing_sub_type_is_bankowned")
        | col("listing_sub_type_is_forauction")
        | col("ispreforeclosureauction"),
        "stale": col("daysonzillow").between(stale_after_days, MAX_AGE_DAYS),
    }
    indicators["any"] = (
        indicators["cut"] | indicators["distressed"] | indicators["stale"]
    )
    return (
        raw.filter(has_id())
        .groupBy(DAY, "city", "zpid")
        .agg(
            *(bool_or(condition).alias(name) for name, condition in indicators.items())
        )
        .groupBy(DAY, "city")
        .agg(
            count("*").alias("listings"),
            *(
                (count_if(name) / count("*")).alias(f"{name}_share")
                for name in indicators
            ),
        )
    )
