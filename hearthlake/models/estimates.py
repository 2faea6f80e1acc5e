"""Regression estimates for missing or unreliable listing values: fair price and living area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from hearthlake.functions.measures import has_real_price
from hearthlake.models import features
from hearthlake.models.fitting import estimate_amount, is_held_out
from hearthlake.operators.ranking import get_latest_listings
from hearthlake.session import materialize

_LOCATION_COLUMNS = ("state", "city", "zipcode")


def fair_prices(raw: DataFrame, unseen: Column | None = None) -> DataFrame:
    """Return each unseen listing's asking price and a prediction from location, type and size.

    `unseen` is a predicate on `zpid` that selects the listings to score, by default the 20%
    holdout set. The model is trained on all other listings.
    """
    unseen = is_held_out() if unseen is None else unseen
    listings = get_latest_listings(
        raw.filter(has_real_price()),
        "price",
        "livingarea",
        *features.HOME_COLUMNS,
        *features.CONDITION_FLAGS,
        *_LOCATION_COLUMNS,
    )
    predictions = estimate_amount(
        materialize(listings),
        when(~unseen, col("price")),
        features.price_features(),
        places=[["state", "city"], ["zipcode"]],
    )
    return predictions.filter(unseen).selectExpr(
        "zpid", "price", "estimate AS predicted_price"
    )


def living_areas(raw: DataFrame) -> DataFrame:
    """Impute living area for homes where it is missing or zero, excluding vacant lots.

    Held-out homes are also scored and returned with their `known_area` to evaluate accuracy.
    """
    listings = get_latest_listings(
        raw, "livingarea", *features.HOME_COLUMNS, "taxassessedvalue", "rentzestimate"
    )
    homes = listings.filter("hometype IS DISTINCT FROM 'LOT'").withColumn(
        "known_area", when(col("livingarea") > 0, col("livingarea"))
    )
    target = when(~is_held_out(), col("known_area"))
    return (
        estimate_amount(materialize(homes), target, features.area_features())
        .filter(target.isNull())
        .selectExpr("zpid", "known_area", "estimate AS predicted_area")
    )
