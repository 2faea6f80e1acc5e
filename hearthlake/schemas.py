"""Listing record field definitions and the table schemas derived from them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DAY = "as_of_date"
SHOWINGS = "open_house_info_open_house_showing"

# The home types and statuses defined by the source.
HOME_TYPES = (
    "SINGLE_FAMILY",
    "CONDO",
    "TOWNHOUSE",
    "MULTI_FAMILY",
    "MANUFACTURED",
    "LOT",
)
HOME_STATUSES = ("FOR_SALE", "PENDING", "COMING_SOON", "PRE_FORECLOSURE")

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()


class NameCollision(ValueError):
    """Raised when two different JSON paths flatten to the same column name."""


class Field(NamedTuple):
    """A leaf field of a JSON record, with its key path and column data type."""

    path: tuple[str, ...]
    data_type: DataType

    @property
    def name(self) -> str:
        return flat_name(self.path)


class OverflowField(Field):
    """A companion string column for values that do not fit a field's data type."""

    @property
    def name(self) -> str:
        return flat_name([*self.path, "as_text"])


def flat_name(path: Sequence[str]) -> str:
    """Flatten a nested field path into a lowercase, underscore-separated column name."""
    return "_".join(path).lower()


def check_name_collisions(paths: Iterable[tuple[str, ...]]) -> None:
    """Raise `NameCollision` if two different paths share a column name."""
    path_by_name = {}
    for path in paths:
        existing_path = path_by_name.setdefault(flat_name(path), path)
        if existing_path != path:
            raise NameCollision(
                f"{existing_path} and {path} both flatten to {flat_name(path)!r}"
            )


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SHOWINGS_TYPE = ArrayType(build_schema(open_house_start=BIGINT, open_house_end=BIGINT))

# Fields returned by the search service: JSON path, data type, staged name (None if not staged).
_RECORD_FIELD_SPECS = (
    ("zpid", BIGINT, "zpid"),
    ("streetAddress", STRING, "street_address"),
    ("unit", STRING, "unit"),
    ("city", STRING, "city"),
    ("state", STRING, "state"),
    ("zipcode", STRING, "zip_code"),
    ("country", STRING, "country"),
    ("latitude", DOUBLE, "latitude"),
    ("longitude", DOUBLE, "longitude"),
    ("homeType", STRING, "home_type"),
    ("homeStatus", STRING, "home_status"),
    ("homeStatusForHDP", STRING, "home_status_for_hdp"),
    ("newConstructionType", STRING, "new_construction_type"),
    ("bedrooms", DOUBLE, "bedrooms"),
    ("bathrooms", DOUBLE, "bathrooms"),
    ("livingArea", DOUBLE, "living_area"),
    ("lotAreaValue", DOUBLE, "lot_area_value"),
    ("lotAreaUnit", STRING, None),
    ("price", DOUBLE, "price"),
    ("priceForHDP", DOUBLE, "price_for_hdp"),
    ("currency", STRING, "currency"),
    ("priceChange", DOUBLE, "price_change"),
    ("datePriceChanged", BIGINT, "date_price_changed"),
    ("priceReduction", STRING, "price_reduction"),
    ("zestimate", DOUBLE, "zestimate"),
    ("rentZestimate", DOUBLE, "rentzestimate"),
    ("taxAssessedValue", DOUBLE, "tax_assessed_value"),
    ("daysOnZillow", BIGINT, "days_on_zillow"),
    ("timeOnZillow", BIGINT, "time_on_zillow"),
    ("openHouse", STRING, "open_house"),
    ("open_house_info.open_house_showing", _SHOWINGS_TYPE, None),
    ("isShowcaseListing", BOOLEAN, "is_show_case_listing"),
    ("isUnmappable", BOOLEAN, "is_unmappable"),
    ("isFeatured", BOOLEAN, "is_featured"),
    ("isPremierBuilder", BOOLEAN, "is_premier_builder"),
    ("isPreforeclosureAuction", BOOLEAN, "is_pre_foreclosure_auction"),
    ("isNonOwnerOccupied", BOOLEAN, "is_non_owner_occupied"),
    ("isZillowOwned", BOOLEAN, "is_zillow_owned"),
    ("shouldHighlight", BOOLEAN, "should_highlight"),
    ("isRentalWithBasePrice", BOOLEAN, "is_rental_with_base_price"),
    ("listing_sub_type.is_FSBA", BOOLEAN, "listing_sub_type_is_fsba"),
    ("listing_sub_type.is_openHouse", BOOLEAN, "listing_sub_type_is_openhouse"),
    ("listing_sub_type.is_forAuction", BOOLEAN, "listing_sub_type_is_for_auction"),
    ("listing_sub_type.is_bankOwned", BOOLEAN, "listing_sub_type_is_bankowned"),
    ("listing_sub_type.is_newHome", BOOLEAN, "listing_sub_type_is_newhome"),
)

RECORD_FIELDS = tuple(
    Field(tuple(path.split(".")), data_type)
    for path, data_type, _ in _RECORD_FIELD_SPECS
)
STAGED_NAMES = {
    flat_name(path.split(".")): staged
    for path, _, staged in _RECORD_FIELD_SPECS
    if staged
}


def record_fields(*names: str) -> list[Field]:
    """Look up declared fields by raw column name, in the given order."""
    by_name = {field.name: field for field in RECORD_FIELDS}
    return [by_name[name] for name in names]


PAGES_SCHEMA = build_schema(
    fetch_id=BIGINT,
    search_id=BIGINT,
    as_of_date=DATE,
    page_num=BIGINT,
    fetched_at=TIMESTAMP,
    response_body=STRING,
)
RAW_SCHEMA = build_schema(
    **{field.name: field.data_type for field in RECORD_FIELDS}, as_of_date=DATE
)
STAGED_SCHEMA = build_schema(
    **{staged: RAW_SCHEMA[raw].dataType for raw, staged in STAGED_NAMES.items()},
    as_of_date=DATE,
    listing_date=DATE,
)
CURATED_SCHEMA = build_schema(
    as_of_date=DATE,
    city=STRING,
    zip_code=STRING,
    total_listings=BIGINT,
    median_listing_price=DOUBLE,
    median_days_on_market=BIGINT,
    median_price_per_square_ft=DOUBLE,
    avg_lot_size=DOUBLE,
)
