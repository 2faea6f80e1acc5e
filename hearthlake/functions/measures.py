"""Row-level listing measures, and predicates for filtering out invalid or placeholder values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, trim, try_divide, when

from hearthlake.functions.dates import days_between
from hearthlake.functions.text import ascii_lower
from hearthlake.schemas import DAY

SQUARE_FEET_PER_ACRE = 43560
# A listing age over ten years is corrupt and would explode one row into thousands of daily rows.
MAX_AGE_DAYS = 3650
# Asking prices below this threshold, typically 0 or 1, are placeholders.
MIN_REAL_PRICE = 1000


def has_id() -> Column:
    """Check that the listing id (`zpid`) is not null."""
    return col("zpid").isNotNull()


def has_real_price() -> Column:
    """Check that the asking price is present and is not a placeholder."""
    return col("price") >= MIN_REAL_PRICE


def is_offer_with_area() -> Column:
    """Check that a raw row has an id, a valid price and a positive living area."""
    return has_id() & has_real_price() & (col("livingarea") > 0)


def has_usable_age(age_col: str = "daysonzillow") -> Column:
    """Check that the listing age is between 0 and `MAX_AGE_DAYS`; null if the age is missing."""
    return col(age_col).between(0, MAX_AGE_DAYS)


def listing_date(
    as_of_date: Column | str = DAY, age_col: str = "daysonzillow"
) -> Column:
    """Subtract the listing age from `as_of_date`, returning null if the age is invalid."""
    return date_sub(as_of_date, when(has_usable_age(age_col), col(age_col)).cast("int"))


def days_on_market() -> Column:
    """Compute the listing age as of the panel row's date rather than the capture date."""
    return days_between("listing_date", DAY)


def price_per_square_ft(area_col: str = "living_area") -> Column:
    """Divide price by living area, returning null if the area is zero."""
    return try_divide("price", area_col)


def lot_acres(sqft_col: str = "lot_area_value") -> Column:
    """Convert a lot size to acres, assuming the input is in square feet."""
    return col(sqft_col) / SQUARE_FEET_PER_ACRE


def lot_unit() -> Column:
    """Trim and lowercase the raw lot area unit, which is normally `sqft` or `acres`."""
    return ascii_lower(trim("lotareaunit"))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to [low, high]. Null values stay null and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)
