"""Run each layer job on a data directory using a scratch lake, and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthlake.operators.days import distinct_days
from hearthlake.operators.panel import compute_daily_totals
from hearthlake.operators.shaping import conform
from hearthlake.plans import curated, enrichment, evolution, raw, refresh
from hearthlake.sources.inputs import input_path, read_input
from hearthlake.sources.lake import LISTINGS, Lake

DAILY_PRICE_SUMMARY = """
    SELECT as_of_date,
           count(*) AS row_count,
           count(DISTINCT zpid) AS listings,
           count(DISTINCT city) AS cities,
           min(price) AS lowest_price,
           max(price) AS highest_price,
           avg(price) AS mean_price
    FROM listings
    GROUP BY as_of_date
"""


def build_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table from the landed pages."""
    lake = Lake.scratch(spark)
    raw.build_raw(lake, input_path(data_dir, "search_pages"))
    return lake.raw.read()


def ingest_inferred_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table from the landed pages using schema inference."""
    lake = Lake.scratch(spark)
    table = lake.table("raw", LISTINGS)
    pages = read_input(spark, data_dir, "search_pages")
    raw.load_pages(pages, table, quarantine=lake, infer_schema=True)
    return table.read()


def evolve_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages with schema evolution and report daily non-null counts for the new columns."""
    lake = Lake.scratch(spark)
    evolution.load_with_new_fields(
        read_input(spark, data_dir, "search_pages"), lake.raw
    )
    return evolution.new_column_report(lake.raw.read())


def overwrite_recaptured_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages into an existing raw table and report which days were kept, replaced or added."""
    lake = Lake.scratch(spark)
    existing = read_input(spark, data_dir, "raw_listings")
    lake.raw.add_days(existing)
    written_days = raw.load_pages(read_input(spark, data_dir, "search_pages"), lake.raw)
    return raw.summarize_load_outcomes(existing, lake.raw.read(), written_days)


def conform_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns, deduplicate and add listing dates, without expanding to daily rows."""
    return conform(read_input(spark, data_dir, "raw_listings"))


def stage_school_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing day with the school ratings effective in its ZIP code on that day."""
    panel = read_input(spark, data_dir, "staged_listings")
    ratings = read_input(spark, data_dir, "school_ratings")
    return enrichment.build_school_ratings(Lake.scratch(spark), panel, ratings).read()


def build_curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build market metrics for the staged days that the catalog does not list as curated."""
    lake = Lake.scratch(spark)
    panel = read_input(spark, data_dir, "staged_listings")
    catalog_entries = read_input(spark, data_dir, "catalog_partitions")
    return lake.curated.read(
        curated.curate(panel, lake.curated, catalog_partitions=catalog_entries)
    )


def market_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing count, median price and trailing 90-day crime rate by day and ZIP code."""
    return enrichment.build_crime_rates(
        Lake.scratch(spark),
        read_input(spark, data_dir, "staged_listings"),
        read_input(spark, data_dir, "crime_reports"),
        read_input(spark, data_dir, "zip_areas"),
    ).read()


def rebuild_market_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill market metrics by day, city and ZIP code from all raw captures."""
    lake = Lake.scratch(spark)
    refresh.rebuild_history(lake, read_input(spark, data_dir, "raw_listings"))
    return lake.curated.read()


def layer_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same `listings` query against the raw and staged layers and union the results."""
    lake = Lake.scratch(spark)
    lake.publish("raw", input_path(data_dir, "raw_listings"))
    lake.publish("staged", input_path(data_dir, "staged_listings"))
    raw_summary, staged_summary = (
        lake.sql(layer, DAILY_PRICE_SUMMARY).select(lit(layer).alias("layer"), "*")
        for layer in ("raw", "staged")
    )
    return raw_summary.unionByName(staged_summary)
