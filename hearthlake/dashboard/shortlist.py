"""Buyer shortlist: the Pareto frontier (skyline) of homes in each region.

School ratings and crime rates are ZIP-level attributes, so no pairwise comparison of homes is
needed. One sorted window pass finds each ZIP code's frontier on price and size. A second pass
compares those few homes against the region's ZIP codes with equal or worse schools and safety.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from hearthlake.functions.measures import is_offer_with_area
from hearthlake.operators.days import distinct_days
from hearthlake.operators.joins import null_safe_join
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.plans.enrichment import with_crime_rates, zip_school_ratings
from hearthlake.schemas import DAY
from hearthlake.session import materialize
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.lake import Lake

_MARKET_KEYS = [DAY, "zip_code"]
# Number of salt buckets for the initial pass, to mitigate skew from very large ZIP codes.
_NUM_SLICES = 256


def shortlist(
    raw: DataFrame, zip_areas: DataFrame, ratings: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the non-dominated homes for sale per capture and region.

    A home dominates another if it is at least as good on price, size, schools and safety, and
    strictly better on at least one. A null rating or crime rate ranks worse than any known value.
    """
    for_sale = raw.filter(is_offer_with_area() & (col("homestatus") == "FOR_SALE"))
    with_known_zip = for_sale.withColumnRenamed("zipcode", "zip_code").join(
        zip_areas, "zip_code", "semi"
    )
    listings = max_row_per_key(
        with_known_zip, [DAY, "zpid"], ["price", "livingarea", "zip_code"]
    )
    listings = listings.withColumn("has_better_place", lit(False))
    salted_frontier = _pareto_frontier(
        listings, pmod(xxhash64("zpid"), lit(_NUM_SLICES))
    )
    zip_frontier = materialize(
        _pareto_frontier(salted_frontier).drop("has_better_place")
    )

    markets = zip_frontier.select(_MARKET_KEYS).distinct()
    zip_metrics = materialize(
        with_crime_rates(markets, reports, zip_areas)
        .join(zip_school_ratings(markets, ratings), _MARKET_KEYS, "left")
        .join(zip_areas.select("zip_code", "region_id"), "zip_code")
        .select(*_MARKET_KEYS, "region_id", "mean_rating", "incidents_per_1000")
    )
    potential_dominators = null_safe_join(
        zip_frontier.drop("zpid").distinct(),
        _zip_dominance_pairs(zip_metrics),
        _MARKET_KEYS,
    ).select(
        DAY,
        col("challenged").alias("zip_code"),
        "price",
        "livingarea",
        "has_better_place",
    )
    candidates = zip_frontier.withColumn("has_better_place", lit(False))
    region_frontier = _pareto_frontier(
        candidates.unionByName(potential_dominators, allowMissingColumns=True)
    )
    return null_safe_join(
        region_frontier.dropna(subset="zpid"), zip_metrics, _MARKET_KEYS
    ).selectExpr(
        *(DAY, "zpid", "region_id", "zip_code AS zipcode"),
        *("price", "livingarea", "mean_rating", "incidents_per_1000"),
    )


def store_shortlist(
    lake: Lake,
    raw: DataFrame,
    zip_areas: DataFrame,
    ratings: DataFrame,
    reports: DataFrame,
) -> DayTable:
    """Overwrite the `curated.buyer_shortlist` partitions for the capture days in `raw`."""
    shortlist_df = shortlist(raw, zip_areas, ratings, reports)
    table = lake.table("curated", "buyer_shortlist", shortlist_df.schema)
    table.replace_days(shortlist_df, distinct_days(raw))
    return table


def _pareto_frontier(listings: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return each market's non-dominated rows by price and size. `has_better_place` breaks ties."""
    sort_key = struct("livingarea", (-col("price")).alias("saving"), "has_better_place")
    running_max = F.max(sort_key).over(
        Window.partitionBy(*_MARKET_KEYS, *extra_keys).orderBy("price")
    )
    return (
        listings.withColumn("is_best", sort_key == running_max)
        .filter("is_best")
        .drop("is_best")
    )


def _zip_dominance_pairs(zip_metrics: DataFrame) -> DataFrame:
    """Pair each ZIP code with those in its region that it weakly dominates (`challenged`).

    The collected list is bounded by the number of ZIP codes in a region, not by data volume.
    """
    zip_scores = struct(
        "zip_code",
        coalesce("mean_rating", lit(-math.inf)).alias("schools"),
        coalesce("incidents_per_1000", lit(math.inf)).alias("crime"),
    )
    regions = zip_metrics.groupBy(DAY, "region_id").agg(
        collect_list(zip_scores).alias("standings")
    )
    own, other = col("own"), col("other")
    weakly_dominated = F.filter(
        "standings", lambda x: (x.schools <= own.schools) & (x.crime >= own.crime)
    )
    exploded = regions.withColumn("own", explode("standings"))
    return exploded.withColumn("other", explode(weakly_dominated)).select(
        DAY,
        "own.zip_code",
        other.zip_code.alias("challenged"),
        ((own.schools > other.schools) | (own.crime < other.crime)).alias(
            "has_better_place"
        ),
    )
