"""Input tables in a data directory, each a Parquet file or directory named `<name>.parquet`.

A lake root can also serve as a data directory, in which case `raw_listings` and `staged_listings`
are read from its raw and staged tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from hearthlake import schemas
from hearthlake.operators.days import with_known_days
from hearthlake.schemas import BIGINT, DATE, DOUBLE, STRING, TIMESTAMP, build_schema
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.files import Folder
from hearthlake.sources.lake import LAYERS

INPUT_SCHEMAS = {
    "search_pages": schemas.PAGES_SCHEMA,
    "raw_listings": schemas.RAW_SCHEMA,
    "staged_listings": schemas.STAGED_SCHEMA,
    "search_areas": build_schema(
        search_id=BIGINT,
        region_id=BIGINT,
        south=DOUBLE,
        north=DOUBLE,
        west=DOUBLE,
        east=DOUBLE,
    ),
    "catalog_partitions": build_schema(
        folder=STRING,
        layer=STRING,
        dataset=STRING,
        partition_value=STRING,
        registered_at=TIMESTAMP,
    ),
    "zip_areas": build_schema(
        zip_code=STRING,
        city=STRING,
        region_id=BIGINT,
        region_name=STRING,
        state=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
        population=BIGINT,
    ),
    "dashboard_filters": build_schema(
        filter_id=BIGINT, as_of_date=STRING, city=STRING, zip_code=STRING
    ),
    "school_ratings": build_schema(
        school_id=BIGINT,
        zip_code=STRING,
        school_level=STRING,
        rating=IntegerType(),
        published_on=DATE,
    ),
    "crime_reports": build_schema(
        report_id=BIGINT,
        zip_code=STRING,
        offense=STRING,
        occurred_at=TIMESTAMP,
        reported_at=TIMESTAMP,
    ),
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional input table exists in `data_dir`."""
    return f"{name}.parquet" in Folder(spark, data_dir).names()


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to skip inference from Parquet footers."""
    schema = INPUT_SCHEMAS[name]
    layer, _, table_name = name.partition("_")
    if layer in LAYERS:
        table = DayTable(spark, f"{data_dir}/{layer}/{table_name}", schema)
        if days := table.days():
            return with_known_days(table.read(days).select(*schema.names), days)
    return spark.read.schema(schema).parquet(input_path(data_dir, name))
