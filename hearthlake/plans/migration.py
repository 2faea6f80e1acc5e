"""Migrate a legacy staged table with inconsistent partition values and column types."""

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, regexp_extract

from hearthlake.functions.dates import parse_day, partition_day
from hearthlake.operators.days import split_into_commit_batches
from hearthlake.operators.layout import is_clustered
from hearthlake.operators.ranking import max_row_per_key
from hearthlake.plans.staged import DAYS_PER_COMMIT
from hearthlake.quality.partitions import parse_listing_partitions
from hearthlake.schemas import DAY, STAGED_SCHEMA, build_schema
from hearthlake.session import create_local_dataframe, use_small_splits
from hearthlake.sources.files import Folder
from hearthlake.sources.lake import Lake
from hearthlake.sources.parquet import read_folders

# A migrated day's source label is this prefix followed by the legacy partition value.
LEGACY_SOURCE_PREFIX = "legacy:"
_MAX_CONCURRENT_FOOTER_READS = 16


class RowCountMismatch(RuntimeError):
    """Raised when a migrated partition's row count differs from its source."""


def migrate_staged(
    lake: Lake,
    legacy_path: str,
    catalog_partitions: DataFrame,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> list[date]:
    """Copy missing days from a legacy table into the staged table and return the days written.

    Legacy partition values may have a trailing time or space, so one day can have several
    partitions; the most recently registered in `catalog_partitions` is used. Partitions may have
    different types or missing columns. All are cast to the staged schema, and a failed cast raises.
    Row counts are validated against the source before each day is committed. Legacy files are never
    modified, and rows are shuffled only to compact small files.
    """
    legacy_root = Folder(lake.spark, legacy_path)
    if legacy_root.location == lake.staged.location:
        raise ValueError("a table cannot be migrated onto itself; choose another root")
    with lake.staged.lock(), use_small_splits(lake.spark):
        partition_by_day = _select_partition_per_day(legacy_root, catalog_partitions)
        written_days = []
        for batch in split_into_commit_batches(
            partition_by_day.keys() - lake.staged.days(), days_per_commit
        ):
            batch_df = _read_as_staged(
                lake.spark,
                [f"{legacy_root.location}/{partition_by_day[day]}" for day in batch],
            )
            sources = {
                day: LEGACY_SOURCE_PREFIX
                + _parse_partition_value(partition_by_day[day])
                for day in batch
            }
            verify = partial(_validate_row_counts, _count_rows_per_day(batch_df))
            written_days += lake.staged.replace_days(
                batch_df,
                batch,
                sources=sources,
                clustered=is_clustered(batch_df, DAY),
                verify=verify,
            )
        lake.staged.register()
        return written_days


def read_migrated_rows(lake: Lake) -> DataFrame:
    """Read the migrated staged rows, with their legacy partition value as `source_value`."""
    partition_values = {
        day: label.removeprefix(LEGACY_SOURCE_PREFIX)
        for day, label in lake.staged.sources().items()
        if label.startswith(LEGACY_SOURCE_PREFIX)
    }
    lineage_df = create_local_dataframe(
        lake.spark, partition_values.items(), f"{DAY} date, source_value string"
    )
    migrated_df = lake.staged.read(partition_values)
    return migrated_df.join(broadcast(lineage_df), DAY).select(
        *migrated_df.columns, "source_value"
    )


def _parse_partition_value(folder_name: str) -> str:
    return unquote(folder_name.removeprefix(f"{DAY}="))


def _select_partition_per_day(
    legacy_root: Folder, catalog_partitions: DataFrame
) -> dict[date, str]:
    """Map each day to its latest registered partition folder. Unregistered folders rank last."""
    folder_names = [name for name in legacy_root.names() if name.startswith(f"{DAY}=")]
    non_empty = [
        (name, _parse_partition_value(name))
        for name in folder_names
        if (legacy_root / name).data_files()
    ]
    folders = create_local_dataframe(
        legacy_root.spark, non_empty, "name string, partition_value string"
    )
    catalog_entries = parse_listing_partitions(catalog_partitions).filter(
        "layer = 'staged'"
    )
    candidates = (
        folders.join(
            catalog_entries.select("partition_value", "registered_at"),
            "partition_value",
            "left",
        )
        .withColumn(DAY, partition_day("partition_value"))
        .dropna(subset=DAY)
    )
    latest = max_row_per_key(
        candidates, [DAY], ["registered_at", "partition_value", "name"]
    )
    return dict(latest.select(DAY, "name").collect())


def _read_as_staged(spark: SparkSession, partition_paths: list[str]) -> DataFrame:
    """Read partitions and cast them to the staged schema, with one scan per source schema."""
    target_types = {
        column.name: column.dataType for column in STAGED_SCHEMA if column.name != DAY
    }

    def read_source_types(path: str) -> tuple:
        source_types = {
            field.name.lower(): field.dataType
            for field in spark.read.parquet(path).schema
        }
        return tuple(
            source_types.get(name, data_type)
            for name, data_type in target_types.items()
        )

    paths_by_schema = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for path, types in zip(
            partition_paths, pool.map(read_source_types, partition_paths)
        ):
            paths_by_schema[types].append(path)

    day = parse_day(
        regexp_extract("_metadata.file_path", f"/{DAY}=(.{{10}})[^/]*/[^/]*$", 1)
    )
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in STAGED_SCHEMA
    ]
    scans = (
        read_folders(spark, paths, build_schema(**dict(zip(target_types, types))))
        for types, paths in paths_by_schema.items()
    )
    typed_dfs = (scan.withColumn(DAY, day).selectExpr(*cast_exprs) for scan in scans)
    return reduce(lambda acc, df: acc.union(df), typed_dfs)


def _count_rows_per_day(df: DataFrame) -> dict[date, int]:
    return dict(df.groupBy(DAY).count().collect())


def _validate_row_counts(expected: Mapping[date, int], written: DataFrame) -> None:
    if mismatched_days := sorted(
        {day for day, _ in expected.items() ^ _count_rows_per_day(written).items()}
    ):
        raise RowCountMismatch(
            f"row counts differ on {', '.join(map(str, mismatched_days))}"
        )
