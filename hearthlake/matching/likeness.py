"""Nearest-neighbour search for comparable and similar listings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log

from hearthlake.functions.geo import to_cartesian, great_circle_km, has_position
from hearthlake.functions.measures import is_offer_with_area
from hearthlake.operators.neighbours import nearest_neighbours
from hearthlake.operators.ranking import get_latest_listings
from hearthlake.schemas import DAY

# Feature scaling: a difference of this many rooms equals a factor of e in price or area.
ROOMS_PER_UNIT = 4


def find_comparables(raw: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's `k` geographically nearest listings of the same type and ZIP code.

    `implied_price` is the comparable's price per square foot times the listing's living area.
    """
    group_cols = ["zipcode", "hometype"]
    offers = raw.filter(is_offer_with_area() & has_position()).dropna(subset=group_cols)
    listings = get_latest_listings(
        offers, "price", "livingarea", "latitude", "longitude", *group_cols
    )
    pairs = nearest_neighbours(
        listings.drop(DAY), "zpid", group_cols, to_cartesian(), k, great_circle_km
    )
    return pairs.selectExpr(
        "own.zpid",
        "rank AS comp_rank",
        "other.zpid AS comp_zpid",
        "distance AS distance_km",
        "other.price / other.livingarea * own.livingarea AS implied_price",
    )


def find_similar_homes(raw: DataFrame, k: int = 5) -> DataFrame:
    """Find each listing's `k` nearest neighbours in its state by price, size and room counts."""
    offers = raw.filter(is_offer_with_area()).dropna(
        subset=["bedrooms", "bathrooms", "state"]
    )
    listings = get_latest_listings(
        offers, "price", "livingarea", "bedrooms", "bathrooms", "state"
    )
    features = [
        log("price"),
        log("livingarea"),
        col("bedrooms") / ROOMS_PER_UNIT,
        col("bathrooms") / ROOMS_PER_UNIT,
    ]
    pairs = nearest_neighbours(listings.drop(DAY), "zpid", ["state"], features, k)
    return pairs.selectExpr(
        "own.zpid", "rank AS similar_rank", "other.zpid AS similar_zpid", "distance"
    )
