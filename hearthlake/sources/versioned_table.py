"""A versioned table for mutable results, where each load is committed atomically."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthlake.operators.days import distinct_days
from hearthlake.operators.layout import cluster_by
from hearthlake.session import intermediate
from hearthlake.sources.files import Folder, Journal, writer_lock
from hearthlake.sources.parquet import read_folders, write_partitions

_PARTITION_COLUMN = "part"


class VersionedTable:
    """A copy-on-write Parquet table partitioned by a date column.

    A load writes only the changed partitions to a new folder, then commits their paths to the
    journal. It can therefore read the rows it replaces, move rows between partitions, and fail
    safely at any point. Replaced folders are retained; see `unused_folders`.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema_ddl: str, partition_by: str
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema_ddl)
        self.partition_by = partition_by
        self._folder = Folder(spark, location)
        self._journal = Journal(self._folder / "_journal")

    def lock(self) -> AbstractContextManager[None]:
        """Return the exclusive writer lock. Hold it for the entire read-modify-write cycle."""
        return writer_lock(self._folder)

    def partitions(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions."""
        return sorted(self._paths())

    def latest_capture(self) -> date | None:
        """Return the latest capture date recorded by any load."""
        latest = self._journal.latest().get("latest_capture")
        return date.fromisoformat(latest) if latest else None

    def read(self, partitions: Iterable[date] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later loads do not affect it."""
        paths = self._paths()
        selected_days = sorted(
            paths if partitions is None else paths.keys() & set(partitions)
        )
        folders = [f"{self._folder.location}/{paths[day]}" for day in selected_days]
        return read_folders(self.spark, folders, self.schema)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[date] | None = None,
        latest_capture: date | None = None,
    ) -> None:
        """Atomically overwrite the given partitions (all by default) with `df`."""
        with self.lock():
            version = f"load-{uuid.uuid4().hex}"
            folder = self._folder / version
            df = df.select(
                *self.schema.names, col(self.partition_by).alias(_PARTITION_COLUMN)
            )
            write_partitions(
                cluster_by(df, _PARTITION_COLUMN), folder.location, _PARTITION_COLUMN
            )

            paths = self._paths()
            replaced_days = set(paths if partitions is None else partitions)
            retained_paths = {
                str(day): path
                for day, path in paths.items()
                if day not in replaced_days
            }
            new_paths = {
                path.rpartition("=")[2]: path for path in self._paths_of(version)
            }
            if conflicts := sorted(retained_paths.keys() & new_paths.keys()):
                raise ValueError(
                    f"rows fall in partitions that are not being replaced: {conflicts}"
                )
            latest = max(
                filter(None, [latest_capture, self.latest_capture()]), default=None
            )
            self._journal.append(
                {"partitions": retained_paths | new_paths, "latest_capture": latest}
            )

    def merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        partitions: Iterable[date],
        latest_capture: date | None = None,
    ) -> None:
        """Upsert by key. `combine` reduces existing and source rows to one row per key.

        `partitions` must cover all source rows. These partitions are rewritten along with any that
        already contain a source key; the rest of the table is unchanged.
        """
        with self.lock():
            affected_days = set(partitions)
            other_days = set(self.partitions()) - affected_days
            if other_days and self.partition_by not in keys:
                source_keys_df = source_df.select(*keys).distinct()
                matched_df = self.read(other_days).join(
                    source_keys_df, list(keys), "left_semi"
                )
                affected_days.update(distinct_days(matched_df, self.partition_by))
            union_df = (
                self.read(affected_days)
                .select(*source_df.columns)
                .unionByName(source_df)
            )
            self.replace(combine(union_df), affected_days, latest_capture)

    def merge_changes(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        latest_capture: date | None = None,
    ) -> None:
        """Upsert like `merge`, but rewrite only partitions that gain or lose a row.

        Use this when `combine` selects one row per key and most source rows change nothing.
        """
        with self.lock():
            target_df = self.read()
            matched_df = target_df.join(source_df, list(keys), "left_semi")
            merged_df = combine(matched_df.unionByName(source_df)).select(
                *self.schema.names
            )
            with intermediate(merged_df.subtract(target_df)) as changes_df:
                days = distinct_days(changes_df, self.partition_by)
                if days or latest_capture:
                    self.merge(changes_df, keys, combine, days, latest_capture)

    def add_distinct(self, df: DataFrame, partitions: Iterable[date]) -> None:
        """Insert rows that are not already in the table. All rows must belong to `partitions`."""
        columns = self.schema.names
        self.merge(
            df.select(*columns),
            columns,
            lambda union_df: union_df.distinct(),
            partitions,
        )

    def unused_folders(self) -> list[str]:
        """List folders left by replaced partitions and aborted loads, for a retention job to delete."""
        with self.lock():
            versions = [
                name for name in self._folder.names() if name.startswith("load-")
            ]
            paths = {path for version in versions for path in self._paths_of(version)}
            unused = paths - set(self._paths().values())
        return [f"{self._folder.location}/{path}" for path in sorted(unused)]

    def _paths(self) -> dict[date, str]:
        committed_paths = self._journal.latest().get("partitions", {})
        return {date.fromisoformat(day): path for day, path in committed_paths.items()}

    def _paths_of(self, version: str) -> list[str]:
        names = (self._folder / version).names()
        return [
            f"{version}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]
