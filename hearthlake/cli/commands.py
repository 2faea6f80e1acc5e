"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from argparse import Namespace
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from hearthlake.catalogue import get_all_queries
from hearthlake.dashboard import overviews, shortlist
from hearthlake.dashboard.filters import apply_filter
from hearthlake.dashboard.supply import price_distribution
from hearthlake.dashboard.trends import market_trend
from hearthlake.history.current import current_listings, merge_captures
from hearthlake.history.versions import build_version_history
from hearthlake.models import outlook
from hearthlake.plans import (
    curated,
    enrichment,
    evolution,
    migration,
    raw,
    refresh,
    staged,
)
from hearthlake.quality.captures import validate_captures
from hearthlake.quality.panel_days import reconcile_curated
from hearthlake.schemas import DAY, RAW_SCHEMA
from hearthlake.session import build_session
from hearthlake.sketches import rollups
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.inputs import read_input
from hearthlake.sources.lake import Lake
from hearthlake.sources.pages import read_pages
from hearthlake.streaming import alerts, market, pages
from hearthlake.streaming.feeds import read_folder_stream, read_pages_stream
from hearthlake.streaming.refresh import refresh_from_stream

PAGE_STREAMS = {"records": pages.append_records, "completion": pages.track_captures}
CAPTURE_STREAMS = {
    "rolling-market": market.track_rolling_market,
    "stays": market.track_stays,
    "price-drops": alerts.track_price_drops,
}
ROLLUPS = {
    "listings": (rollups.LISTING_SKETCHES, rollups.distinct_listings),
    "prices": (rollups.PRICE_SKETCHES, rollups.price_percentiles),
}


def load_raw(args: Namespace) -> None:
    """Load landed pages into the raw table."""
    days = raw.build_raw(
        _build_lake(args),
        args.pages,
        file_format=args.format,
        infer_schema=args.infer_schema,
    )
    _print_write_summary({"raw": days})


def evolve(args: Namespace) -> None:
    """Load new capture days into the raw table, evolving its schema to add undeclared fields."""
    lake = _build_lake(args)
    pages_df = read_pages(lake.spark, args.pages, args.format)
    _print_write_summary({"raw": evolution.load_with_new_fields(pages_df, lake.raw)})


def import_records(args: Namespace) -> None:
    """Load exported listing records, flat or nested, into the raw table."""
    lake = _build_lake(args)
    records = lake.spark.read.load(args.records, args.records_format, header=True)
    _print_write_summary({"raw": raw.load_records(records, lake.raw, args.day)})


def stage(args: Namespace) -> None:
    """Expand the pending raw captures into the daily panel."""
    _print_write_summary(
        {"staged": staged.build_staged(_build_lake(args), args.days_per_commit)}
    )


def stage_as_of(args: Namespace) -> None:
    """Stage the union of all captures, with listing ages relative to a run date."""
    lake = _build_lake(args)
    _print_write_summary(
        {"staged": staged.stage_as_of(lake.raw.read(), lake.staged, args.run_date)}
    )


def repair(args: Namespace) -> None:
    """Backfill missing days within the staged table's date range."""
    lake = _build_lake(args)
    _print_write_summary({"staged": staged.repair_holes(lake.raw.read(), lake.staged)})


def curate(args: Namespace) -> None:
    """Compute market metrics for the pending staged days."""
    lake = _build_lake(args)
    entries = (
        lake.spark.read.parquet(args.catalog_export) if args.catalog_export else None
    )
    _print_write_summary({"curated": curated.build_curated(lake, entries)})


def refresh_layers(args: Namespace) -> None:
    """Run the raw, staged and curated jobs in order."""
    _print_write_summary(refresh.refresh(_build_lake(args), args.pages, args.format))


def stream(args: Namespace) -> None:
    """Stream newly landed pages through all three layers, then stop."""
    lake = _build_lake(args)
    page_stream = read_pages_stream(
        lake.spark, args.pages, args.format, args.files_per_batch
    )
    refresh_from_stream(lake, page_stream)


def rebuild(args: Namespace) -> None:
    """Rebuild the panel and its metrics from all raw captures, or resume an interrupted rebuild."""
    days = refresh.rebuild_history(
        _build_lake(args), days_per_commit=args.days_per_commit
    )
    _print_write_summary({"staged and curated": days})


def repair_curated(args: Namespace) -> None:
    """Repair and list stale, missing or orphaned curated partitions."""
    markets = curated.repair_curated(_build_lake(args))
    _write_or_show(
        markets.select(DAY, "outcome").distinct().filter("outcome <> 'kept'"),
        args.output,
    )


def migrate(args: Namespace) -> None:
    """Migrate a legacy staged table with inconsistent partition values and per-write schemas."""
    lake = _build_lake(args)
    entries = lake.spark.read.parquet(args.entries)
    _print_write_summary(
        {
            "staged": migration.migrate_staged(
                lake, args.legacy, entries, args.days_per_commit
            )
        }
    )


def validate(args: Namespace) -> None:
    """Split raw rows into clean and quarantine tables, and report rule violations."""
    lake = _build_lake(args)
    _write_or_show(
        validate_captures(lake, _read_since(lake.raw, args.since)), args.output
    )


def verify(args: Namespace) -> None:
    """Reconcile curated metrics with daily staged row counts, and fail on any mismatch."""
    lake = _build_lake(args)
    tables = (_read_since(table, args.since) for table in (lake.staged, lake.curated))
    if mismatches := sorted(
        reconcile_curated(*tables).filter("status <> 'ok'").collect()
    ):
        raise SystemExit(
            "\n".join(f"{row.as_of_date}: {row.status}" for row in mismatches)
        )


def add_schools(args: Namespace) -> None:
    """Enrich daily staged listings with their ZIP code's school ratings."""
    lake = _build_lake(args)
    ratings = read_input(lake.spark, args.data, "school_ratings")
    enrichment.build_school_ratings(lake, _read_since(lake.staged, args.since), ratings)


def add_crime(args: Namespace) -> None:
    """Enrich each ZIP code's daily supply and price with its recent crime rate."""
    lake = _build_lake(args)
    reports = read_input(lake.spark, args.data, "crime_reports")
    zip_areas = read_input(lake.spark, args.data, "zip_areas")
    enrichment.build_crime_rates(
        lake, _read_since(lake.staged, args.since), reports, zip_areas
    )


def store_shortlist(args: Namespace) -> None:
    """Store each region's Pareto-optimal homes by price, size, schools and safety."""
    lake = _build_lake(args)
    table_names = ("zip_areas", "school_ratings", "crime_reports")
    inputs = (read_input(lake.spark, args.data, name) for name in table_names)
    shortlist.store_shortlist(lake, _read_since(lake.raw, args.since), *inputs)


def store_overviews(args: Namespace) -> None:
    """Precompute and store overview metrics for every day, city and ZIP code filter combination."""
    lake = _build_lake(args)
    overviews.store_overviews(lake, _read_since(lake.staged, args.since))


def show_overview(args: Namespace) -> None:
    """Show the stored overview metrics for a day (default: latest), city and ZIP code."""
    metrics = overviews.look_up_overview(
        _build_lake(args), args.on, args.city, args.zip_code
    )
    _write_or_show(metrics, args.output)


def fit_outlook(args: Namespace) -> None:
    """Fit and store the four-week forecast models for listing exits and supply."""
    lake = _build_lake(args)
    _print_write_summary({"outlook_models": outlook.fit_outlook(lake, lake.raw.read())})


def publish_outlook(args: Namespace) -> None:
    """Forecast the four weeks after the latest capture using the stored models."""
    lake = _build_lake(args)
    _print_write_summary(
        {"market_outlook": outlook.publish_outlook(lake, lake.raw.read())}
    )


def track_outlook(args: Namespace) -> None:
    """Compare a capture's forecast (default: latest) with the pages landed since."""
    table = outlook.outlook_table(_build_lake(args))
    forecast_df = table.read([args.on] if args.on else table.days()[-1:])
    pages_df = read_pages(table.spark, args.pages, args.format)
    _write_or_show(outlook.track_outlook(forecast_df, pages_df), args.output)


def summarize(args: Namespace) -> None:
    """Store mergeable listing and price sketches for each new staged day."""
    lake = _build_lake(args)
    rollups.store_listing_sketches(lake, lake.staged.read())
    rollups.store_price_sketches(lake, lake.staged.read())


def roll_up(args: Namespace) -> None:
    """Estimate monthly distinct listings or price percentiles using only the stored sketches."""
    table_name, estimate = ROLLUPS[args.rollup]
    sketches = _build_lake(args).table("curated", table_name)
    if not sketches.days():
        raise SystemExit("the lake has no sketches yet; run summarize first")
    _write_or_show(estimate(sketches.read()), args.output)


def merge_current(args: Namespace) -> None:
    """Merge raw captures into a table with one current row per listing."""
    lake = _build_lake(args)
    table = current_listings(lake.spark, args.state)
    merge_captures(table, _read_since(lake.raw, args.since))
    _write_or_show(table.read(), args.output)


def write_versions(args: Namespace) -> None:
    """Rebuild the version history table of each listing's price and status."""
    _write_or_show(
        build_version_history(_build_lake(args).raw.read(), args.state).read(),
        args.output,
    )


def watch_pages(args: Namespace) -> None:
    """Run a streaming job to update its table from newly landed pages."""
    spark = build_session(args.master)
    page_stream = read_pages_stream(
        spark, args.pages, args.format, args.files_per_batch
    )
    _write_or_show(PAGE_STREAMS[args.page_job](page_stream, args.state), args.output)


def watch_captures(args: Namespace) -> None:
    """Run a streaming job to update its table from new captures."""
    _write_or_show(
        CAPTURE_STREAMS[args.capture_job](_read_capture_stream(args), args.state),
        args.output,
    )


def watch_filters(args: Namespace) -> None:
    """Generate alerts for new for-sale listings that match each saved filter."""
    capture_stream = _read_capture_stream(args)
    filters = read_input(capture_stream.sparkSession, args.data, "dashboard_filters")
    _write_or_show(
        alerts.track_new_listings(capture_stream, filters, args.state), args.output
    )


def show_metrics(args: Namespace) -> None:
    """Show the curated metrics, optionally filtered by day, city or ZIP code."""
    _write_or_show(
        apply_filter(
            _build_lake(args).curated.read(), args.on, args.city, args.zip_code
        ),
        args.output,
    )


def show_trend(args: Namespace) -> None:
    """Show daily market metrics, optionally filtered by city or ZIP code."""
    panel = apply_filter(
        _build_lake(args).staged.read(), city=args.city, zip_code=args.zip_code
    )
    _write_or_show(market_trend(panel), args.output)


def show_listings(args: Namespace) -> None:
    """Show the listings on the market on a day (default: latest), or their price distribution."""
    table = _build_lake(args).staged
    day_df = table.read([args.on] if args.on else table.days()[-1:])
    listings = apply_filter(day_df, city=args.city, zip_code=args.zip_code)
    _write_or_show(
        price_distribution(listings, args.band_width) if args.band_width else listings,
        args.output,
    )


def list_partitions(args: Namespace) -> None:
    """List a table's committed day partitions, using only directory listings by default."""
    table = _build_lake(args).table(args.layer, args.table)
    _write_or_show(
        table.inventory() if args.count_rows else table.partitions(), args.output
    )


def run_sql(args: Namespace) -> None:
    """Run SQL against the tables of one layer."""
    lake = _build_lake(args)
    lake.register(args.layer)
    _write_or_show(lake.sql(args.layer, args.statement), args.output)


def run_query(args: Namespace) -> None:
    """Run a named query against the tables in a data directory or lake."""
    _write_or_show(
        get_all_queries()[args.name](build_session(args.master), args.data), args.output
    )


def list_queries(_args: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _build_lake(args: Namespace) -> Lake:
    return Lake(build_session(args.master), args.root, args.database_prefix)


def _read_capture_stream(args: Namespace) -> DataFrame:
    return read_folder_stream(
        build_session(args.master), args.captures, RAW_SCHEMA, args.files_per_batch
    )


def _read_since(table: DayTable, start_date: date) -> DataFrame:
    return table.read(day for day in table.days() if day >= start_date)


def _print_write_summary(days_by_table: Mapping[str, Sequence[date]]) -> None:
    for table, days in days_by_table.items():
        date_range = f", {days[0]} to {days[-1]}" if days else ""
        print(f"{table}: {len(days)} day(s) written{date_range}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
