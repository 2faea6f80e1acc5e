"""Listing features, limited to plausible ranges so that data entry errors cannot skew a model.

Features are never null and have no fitted state, so there is no data leakage between rows.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log,
    log1p,
    signum,
    try_divide,
    when,
)

from hearthlake.functions.measures import (
    SQUARE_FEET_PER_ACRE,
    clamp,
    has_usable_age,
    lot_unit,
)
from hearthlake.schemas import HOME_STATUSES, HOME_TYPES

CONDITION_FLAGS = (
    "listing_sub_type_is_bankowned",
    "listing_sub_type_is_forauction",
    "listing_sub_type_is_newhome",
    "ispreforeclosureauction",
)
# The raw input columns for each feature set.
HOME_COLUMNS = ("hometype", "bedrooms", "bathrooms", "lotareavalue", "lotareaunit")
OFFER_COLUMNS = (
    "homestatus",
    "hometype",
    "price",
    "zestimate",
    "taxassessedvalue",
    "rentzestimate",
    "pricechange",
    "daysonzillow",
)
_MONTHS_IN_TEN_YEARS = 120


def _null_if_out_of_range(value: Column, low: float, high: float) -> Column:
    return when(value.between(low, high), value)


def _log_if_in_range(col_name: str, low: float, high: float) -> Column:
    return log(_null_if_out_of_range(col(col_name), low, high))


def _impute_with_missing_flags(*values: Column) -> list[Column]:
    """Impute nulls with 0 and add a missing-value indicator after each feature."""
    pairs = [
        (coalesce(value, lit(0.0)), value.isNull().cast("double")) for value in values
    ]
    return [feature for pair in pairs for feature in pair]


def _one_hot_encode(col_name: str, categories: Iterable) -> list[Column]:
    """One-hot encode a column. Nulls and unknown categories encode as all zeros."""
    return [
        col(col_name).eqNullSafe(category).cast("double") for category in categories
    ]


def _home_features() -> list[Column]:
    bedrooms = _null_if_out_of_range(col("bedrooms"), 0, 20)
    bathrooms = _null_if_out_of_range(col("bathrooms"), 0, 20)
    sqft_per_unit = when(lot_unit() == "acres", SQUARE_FEET_PER_ACRE).when(
        lot_unit() == "sqft", 1
    )
    log_lot = log(_null_if_out_of_range(col("lotareavalue") * sqft_per_unit, 100, 1e9))
    size_features = _impute_with_missing_flags(
        bedrooms, log1p(bedrooms), bathrooms, log1p(bathrooms), log_lot
    )
    return size_features + _one_hot_encode("hometype", HOME_TYPES)


def price_features() -> list[Column]:
    """Build features from home attributes, excluding anything derived from a price or valuation."""
    condition_features = [
        flag
        for col_name in CONDITION_FLAGS
        for flag in _one_hot_encode(col_name, [True])
    ]
    return (
        _home_features()
        + _impute_with_missing_flags(_log_if_in_range("livingarea", 50, 1e5))
        + condition_features
    )


def area_features() -> list[Column]:
    """Build features for predicting living area, excluding the living area itself."""
    valuation_features = _impute_with_missing_flags(
        _log_if_in_range("taxassessedvalue", 1e3, 1e8),
        _log_if_in_range("rentzestimate", 50, 1e5),
    )
    return _home_features() + valuation_features


def offer_features() -> list[Column]:
    """Build an offer's features as of the capture date: status, type, age and relative price."""

    def log_price_ratio(valuation: Column, limit: float) -> Column:
        return clamp(log(try_divide("price", valuation)), -limit, limit)

    log_age = log1p(when(has_usable_age(), col("daysonzillow")))
    numeric_features = _impute_with_missing_flags(
        log_price_ratio(col("zestimate"), 0.3),
        log_price_ratio(col("taxassessedvalue"), 1.5),
        log_price_ratio(_MONTHS_IN_TEN_YEARS * col("rentzestimate"), 1.5),
        log_age,
        log_age**2,
        signum("pricechange"),
    )
    return (
        numeric_features
        + _one_hot_encode("homestatus", HOME_STATUSES)
        + _one_hot_encode("hometype", HOME_TYPES)
    )
