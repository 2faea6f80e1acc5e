"""Fix data quality issues in raw captures before staging."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hearthlake.functions.measures import has_real_price, has_usable_age, lot_unit
from hearthlake.operators.shaping import lots_in_square_feet, one_version_each
from hearthlake.quality.places import with_repaired_places


def without_filler(raw: DataFrame) -> DataFrame:
    """Null out placeholder prices and lot areas not in square feet, which would skew medians."""
    return raw.withColumns(
        {
            "price": when(has_real_price(), col("price")),
            "lotareavalue": when(lot_unit() == "sqft", col("lotareavalue")),
        }
    )


def clean_captures(raw: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Clean locations, lot areas and prices, and deduplicate listings within each capture.

    Rows without a usable listing age are dropped because no listing date can be derived.
    """
    return (
        raw.transform(with_repaired_places, zip_areas)
        .filter(has_usable_age())
        .transform(lots_in_square_feet)
        .transform(without_filler)
        .transform(one_version_each)
    )
