"""CLI subcommand and argument definitions."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from hearthlake.catalogue import get_all_queries
from hearthlake.cli import commands
from hearthlake.plans.staged import DAYS_PER_COMMIT
from hearthlake.sources.lake import LAYERS, LISTINGS

_DATE_ARG_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "--root": {"required": True, "help": "the folder that holds the lake's tables"},
    "--database-prefix": {
        "default": "",
        "help": "put before each layer's database name",
    },
    "--pages": {"required": True, "help": "the folder in which responses land"},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the pages",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "take the columns from the records",
    },
    "--records": {"required": True, "help": "the file or folder of exported records"},
    "--records-format": {"choices": ["parquet", "json", "csv"], "default": "parquet"},
    "--day": {
        **_DATE_ARG_OPTIONS,
        "help": "the capture day; by default the records' own, or today",
    },
    "--days-per-commit": {
        "type": int,
        "default": DAYS_PER_COMMIT,
        "help": "days in one write",
    },
    "--run-date": {**_DATE_ARG_OPTIONS, "help": "today by default"},
    "--since": {
        **_DATE_ARG_OPTIONS,
        "default": date.min,
        "help": "leave earlier days alone",
    },
    "--catalog-export": {
        "help": "Parquet partition entries; days listed as curated are skipped"
    },
    "--legacy": {"required": True, "help": "the folder of the table to take over"},
    "--entries": {
        "required": True,
        "help": "the legacy catalog's partition entries, as Parquet",
    },
    "--count-rows": {
        "action": "store_true",
        "help": "also count rows, which opens every file",
    },
    "--captures": {
        "required": True,
        "help": "the folder in which Parquet files of raw rows land",
    },
    "--state": {
        "required": True,
        "help": "the folder in which the job keeps its tables",
    },
    "--files-per-batch": {
        "type": int,
        "help": "by default all new files make one batch",
    },
    "--on": {**_DATE_ARG_OPTIONS, "help": "the day to show"},
    "--city": {"help": "exactly as the listings spell it"},
    "--zip-code": {"help": "with its leading zeros"},
    "--band-width": {
        "type": float,
        "help": "count the homes per price band of this width",
    },
    "--table": {"default": LISTINGS},
    "--data": {"required": True, "help": "the folder that holds <table>.parquet"},
    "--output": {
        "help": "a new folder for the whole result; without it a preview is shown"
    },
    "page_job": {"choices": list(commands.PAGE_STREAMS)},
    "capture_job": {"choices": list(commands.CAPTURE_STREAMS)},
    "rollup": {"choices": list(commands.ROLLUPS)},
    "layer": {"choices": LAYERS},
    "statement": {"help": "SQL that names the layer's main table as listings"},
    "name": {"choices": list(get_all_queries()), "metavar": "name"},
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace holds the subcommand's handler as `run`."""
    parser = ArgumentParser(
        prog="hearthlake", description="From search pages to market metrics."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    lake_args = ("--root", "--database-prefix")
    page_args = ("--pages", "--format")
    location_args = ("--city", "--zip-code")
    stream_args = ("--state", "--files-per-batch", "--output")
    add_command("raw", commands.load_raw, *lake_args, *page_args, "--infer-schema")
    add_command("evolve", commands.evolve, *lake_args, *page_args)
    add_command(
        "import",
        commands.import_records,
        *lake_args,
        "--records",
        "--records-format",
        "--day"
    )
    add_command("staged", commands.stage, *lake_args, "--days-per-commit")
    add_command("stage-as-of", commands.stage_as_of, *lake_args, "--run-date")
    add_command("repair", commands.repair, *lake_args)
    add_command("curated", commands.curate, *lake_args, "--catalog-export")
    add_command("refresh", commands.refresh_layers, *lake_args, *page_args)
    add_command("stream", commands.stream, *lake_args, *page_args, "--files-per-batch")
    add_command("rebuild", commands.rebuild, *lake_args, "--days-per-commit")
    add_command("repair-curated", commands.repair_curated, *lake_args, "--output")
    add_command(
        "migrate",
        commands.migrate,
        *lake_args,
        "--legacy",
        "--entries",
        "--days-per-commit"
    )
    add_command("validate", commands.validate, *lake_args, "--since", "--output")
    add_command("verify", commands.verify, *lake_args, "--since")
    add_command("schools", commands.add_schools, *lake_args, "--data", "--since")
    add_command("crime", commands.add_crime, *lake_args, "--data", "--since")
    add_command("shortlist", commands.store_shortlist, *lake_args, "--data", "--since")
    add_command("store-overviews", commands.store_overviews, *lake_args, "--since")
    add_command(
        "overview",
        commands.show_overview,
        *lake_args,
        "--on",
        *location_args,
        "--output"
    )
    add_command("fit-outlook", commands.fit_outlook, *lake_args)
    add_command("publish-outlook", commands.publish_outlook, *lake_args)
    add_command(
        "track-outlook",
        commands.track_outlook,
        *lake_args,
        *page_args,
        "--on",
        "--output"
    )
    add_command("summarize", commands.summarize, *lake_args)
    add_command("rollup", commands.roll_up, *lake_args, "rollup", "--output")
    add_command(
        "current", commands.merge_current, *lake_args, "--state", "--since", "--output"
    )
    add_command("versions", commands.write_versions, *lake_args, "--state", "--output")
    add_command(
        "watch-pages", commands.watch_pages, "page_job", *page_args, *stream_args
    )
    add_command(
        "watch-captures",
        commands.watch_captures,
        "capture_job",
        "--captures",
        *stream_args
    )
    add_command(
        "watch-filters", commands.watch_filters, "--captures", "--data", *stream_args
    )
    add_command(
        "metrics", commands.show_metrics, *lake_args, "--on", *location_args, "--output"
    )
    add_command("trend", commands.show_trend, *lake_args, *location_args, "--output")
    add_command(
        "listings",
        commands.show_listings,
        *lake_args,
        "--on",
        *location_args,
        "--band-width",
        "--output"
    )
    table_args = ("layer", "--table")
    add_command(
        "partitions",
        commands.list_partitions,
        *lake_args,
        *table_args,
        "--count-rows",
        "--output"
    )
    add_command("sql", commands.run_sql, *lake_args, "layer", "statement", "--output")
    add_command("query", commands.run_query, "name", "--data", "--output")
    add_command("queries", commands.list_queries)
    return parser
