"""Day-partitioned Parquet tables with one `as_of_date=YYYY-MM-DD` directory per partition."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager, suppress
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from hearthlake.functions.dates import on_days, partition_key
from hearthlake.operators.days import distinct_days, with_known_days
from hearthlake.operators.layout import cluster_by
from hearthlake.schemas import DATE, DAY
from hearthlake.session import create_local_dataframe
from hearthlake.sources import catalog
from hearthlake.sources.files import (
    LOCK_WAIT_SECONDS,
    Folder,
    Journal,
    confirm_leases,
    writer_lock,
)
from hearthlake.sources.parquet import read_folders, write_partitions

_log = logging.getLogger(__name__)


class SchemaConflict(ValueError):
    """Raised when a write would change a column's data type."""


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, adding the partition column if it is missing.

    Raises `SchemaConflict` if a column's type changes or the partition column is not a date.
    """
    fields = {}
    for field in [
        *existing.toNullable(),
        *incoming.toNullable(),
        StructField(DAY, DATE),
    ]:
        current = fields.setdefault(field.name.lower(), field)
        old = _canonical_type_name(current.dataType)
        new = _canonical_type_name(field.dataType)
        if old != new:
            raise SchemaConflict(f"{current.name} cannot be both {old} and {new}")
    return StructType(list(fields.values()))


def _canonical_type_name(dtype: DataType) -> str:
    """Return the type name with struct fields sorted, since Parquet resolves them by name."""
    if isinstance(dtype, ArrayType):
        return f"array<{_canonical_type_name(dtype.elementType)}>"
    if isinstance(dtype, StructType):
        fields = sorted(
            f"{field.name}:{_canonical_type_name(field.dataType)}" for field in dtype
        )
        return f"struct<{','.join(fields)}>"
    return dtype.simpleString()


def _exclude_days(by_day: Mapping[date, str], days: Iterable[date]) -> dict[date, str]:
    return {day: by_day[day] for day in by_day.keys() - days}


class _State(NamedTuple):
    """Table metadata stored in the journal.

    `void` holds the uncommitted or invalidated days. `old_files` maps days being overwritten to
    a digest of their file names from before the overwrite began.
    """

    schema: StructType | None
    void: set[date]
    sources: dict[date, str]
    old_files: dict[date, str]

    @classmethod
    def from_json(cls, entry: dict) -> "_State":
        def parse_day_map(key: str) -> dict[date, str]:
            return {
                date.fromisoformat(day): value
                for day, value in entry.get(key, {}).items()
            }

        schema = StructType.fromJson(entry["schema"]) if entry else None
        uncommitted_days = set(map(date.fromisoformat, entry.get("void", [])))
        return cls(
            schema,
            uncommitted_days,
            parse_day_map("sources"),
            parse_day_map("old_files"),
        )

    def as_json(self) -> dict:
        return {
            "schema": self.schema.jsonValue(),
            "void": sorted(self.void),
            "sources": {str(day): label for day, label in self.sources.items()},
            "old_files": {str(day): digest for day, digest in self.old_files.items()},
        }

    def voiding(
        self, days: list[date], schema: StructType, old_files: dict[date, str]
    ) -> "_State":
        digests = _exclude_days(self.old_files, days) | old_files
        return _State(
            schema, self.void.union(days), _exclude_days(self.sources, days), digests
        )

    def finishing(self, days: set[date], sources: Mapping[date, str]) -> "_State":
        labels = self.sources | {day: sources[day] for day in days if day in sources}
        return _State(
            self.schema, self.void - days, labels, _exclude_days(self.old_files, days)
        )


class DayTable:
    """A Parquet table that writes data and tracks progress by day partition.

    Parquet commits are not atomic across partitions, so a journal stored with the data marks the
    target partitions as uncommitted (`void`) until all of them are written. Uncommitted
    partitions are excluded from listings and reads, and the next run rewrites them. A partition
    being overwritten stays readable while its old files are unchanged, that is, until Spark has
    computed all the new files and swaps them in. Partitions written by other tools have no
    journal marker and are treated as committed.

    `declared` is the schema used before the first write. If `name` is set, every write also
    syncs the catalog table of that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        declared: StructType | None = None,
        name: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self._declared = declared or StructType()
        self._folder = Folder(spark, location)
        self._journal = Journal(self._folder / "_journal")
        self.location = self._folder.location

    @classmethod
    def registered(cls, spark: SparkSession, name: str) -> "DayTable":
        """Open a table that is already registered in the catalog."""
        return cls(
            spark, catalog.table_location(spark, name), spark.table(name).schema, name
        )

    def lock(
        self, wait_seconds: float = LOCK_WAIT_SECONDS
    ) -> AbstractContextManager[None]:
        """Return the exclusive writer lock. Hold it across finding and writing pending days."""
        return writer_lock(self._folder, wait_seconds)

    def days(self) -> list[date]:
        """List the committed days without reading data files. Empty if the table is missing."""
        return sorted(self._finished_locations())

    def sources(self) -> dict[date, str]:
        """Return the source label of each partition whose write recorded one."""
        return self._state().sources

    def schema(self) -> StructType:
        """Return the merged schema of all writes. Columns are null in days that predate them."""
        if journal_schema := self._state().schema:
            return journal_schema
        if locations := self._finished_locations().values():
            inferred_schema = self.spark.read.parquet(
                *locations, mergeSchema=True
            ).schema
            return merge_schemas(self._declared, inferred_schema)
        return self._declared

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read committed partitions, optionally pruning to `days` before Spark lists files."""
        locations = self._finished_locations()
        selected_days = sorted(
            locations if days is None else locations.keys() & set(days)
        )
        paths = [locations[day] for day in selected_days]
        schema = self.schema() or StructType([StructField(DAY, DATE)])
        df = read_folders(self.spark, paths, schema, basePath=self.location)
        return with_known_days(df, selected_days)

    def partitions(self) -> DataFrame:
        """Return each committed day's `partition_key` and file count without reading data files."""
        file_counts = [
            (day, str(day), len(self._data_files(location)))
            for day, location in sorted(self._finished_locations().items())
        ]
        return create_local_dataframe(
            self.spark, file_counts, f"{DAY} date, partition_key string, files bigint"
        )

    def inventory(self) -> DataFrame:
        """Return the `partitions` statistics plus `row_count`. Opens every data file."""
        rows_per_file = self.read().groupBy(DAY, input_file_name()).count()
        return rows_per_file.groupBy(
            DAY, partition_key(DAY).alias("partition_key")
        ).agg(F.sum("count").alias("row_count"), count("*").alias("files"))

    def add_days(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        *,
        clustered: bool = False,
    ) -> list[date]:
        """Write partitions like `replace_days`, but skip committed days to preserve history."""
        with self.lock():
            target_days = distinct_days(df) if days is None else days
            return self.replace_days(
                df, set(target_days) - set(self.days()), clustered=clustered
            )

    def replace_days(
        self,
        df: DataFrame,
        days: Iterable[date] | None = None,
        *,
        sources: Mapping[date, str] | None = None,
        clustered: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> list[date]:
        """Overwrite the partitions for `days` and return the days that received rows.

        `days` defaults to the distinct days in `df`; other partitions are left unchanged. A
        requested day with no rows is invalidated. New columns are added, and type changes are
        rejected before anything is written. Set `clustered` if each task already holds only a
        few days. `verify` receives the data read back from storage; if it raises, the written
        partitions stay uncommitted.
        """
        days = sorted(distinct_days(df) if days is None else days)
        with self.lock():
            if self.name:
                catalog.is_registered(self.spark, self.name, self._folder)
            written = []
            if days:
                df = df.filter(on_days(days))
                df = df if clustered else cluster_by(df, DAY)
                written = self._commit(df, days, sources or {}, verify)
            self.register()
            return written

    def withdraw_days(self, days: Iterable[date]) -> None:
        """Invalidate partitions so they are reprocessed. Their files remain until overwritten."""
        with self.lock():
            if days := sorted(self._locations().keys() & set(days)):
                self._journal.append(
                    self._state().voiding(days, self.schema(), {}).as_json()
                )
                if self.name and catalog.is_registered(
                    self.spark, self.name, self._folder
                ):
                    catalog.unregister_days(self.spark, self.name, days)

    def register(self) -> None:
        """Register the table, its columns and its partitions in the catalog. Idempotent."""
        if self.name and (schema := self.schema()):
            catalog.register_days(
                self.name, self._folder, schema, self._finished_locations()
            )

    def write_files(self, df: DataFrame) -> None:
        """Write the data files. Runs between a write's pending and commit journal entries."""
        confirm_leases()
        write_partitions(df, self.location, DAY)

    def _commit(
        self,
        df: DataFrame,
        days: list[date],
        sources: Mapping[date, str],
        verify: Callable[[DataFrame], None] | None,
    ) -> list[date]:
        previous, locations = self._state(), self._locations()
        digests = {
            day: self._files_digest(locations[day]) for day in days if day in locations
        }
        readable = {
            day: digests[day] for day in digests.keys() & self._finished_locations()
        }
        pending = previous.voiding(
            days, merge_schemas(self.schema(), df.schema), readable
        )
        self._journal.append(pending.as_json())
        try:
            self.write_files(df)
        except Exception:
            unchanged = self._untouched(readable)
            self._journal.append(
                pending.finishing(unchanged, previous.sources).as_json()
            )
            raise
        stale, locations = self._untouched(digests), self._locations()
        written = (locations.keys() & set(days)) - stale
        if verify:
            paths = [locations[day] for day in written]
            verify(
                read_folders(self.spark, paths, pending.schema, basePath=self.location)
            )
        self._journal.append(pending.finishing(written, sources).as_json())
        if stale:
            self.withdraw_days(stale)
        _log.info(
            "%s: %d day(s) written, %d withdrawn",
            self.location,
            len(written),
            len(stale),
        )
        return sorted(written)

    def _state(self) -> _State:
        return _State.from_json(self._journal.latest())

    def _locations(self) -> dict[date, str]:
        """Map each day to its partition path, preferring date-only names over timestamped ones."""
        locations = {}
        for name in self._folder.names():
            column, _, value = name.partition("=")
            if column == DAY:
                with suppress(ValueError):
                    locations.setdefault(
                        date.fromisoformat(value[:10]), f"{self.location}/{name}"
                    )
        return locations

    def _finished_locations(self) -> dict[date, str]:
        locations = self._locations()
        state = self._state()
        return _exclude_days(locations, state.void - self._untouched(state.old_files))

    def _data_files(self, location: str) -> list[str]:
        return (self._folder / location.rpartition("/")[2]).data_files()

    def _files_digest(self, location: str) -> str:
        return hashlib.sha256(
            "/".join(self._data_files(location)).encode()
        ).hexdigest()[:32]

    def _untouched(self, digests: Mapping[date, str]) -> set[date]:
        """Return the days whose file names still match `digests`.

        Every write generates new file names, so unchanged names imply unchanged data.
        """
        locations = self._locations() if digests else {}
        days = digests.keys() & locations
        return {
            day for day in days if self._files_digest(locations[day]) == digests[day]
        }
