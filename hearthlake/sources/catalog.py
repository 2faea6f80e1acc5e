"""Utilities for registering directories as catalog tables and running SQL in a given database."""

import json
from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.functions.text import sql_string
from hearthlake.schemas import DAY
from hearthlake.sources.files import Folder


class TableNameConflict(RuntimeError):
    """Raised when a table name is already registered at a different location."""


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def table_location(spark: SparkSession, name: str) -> str:
    """Return the fully qualified storage location of a registered table."""
    return Folder(spark, _describe_table(spark, name)["location"]).location


def is_registered(spark: SparkSession, name: str, folder: Folder) -> bool:
    """Return whether the table is registered at `folder`.

    Raises `TableNameConflict` if it is registered at a different location.
    """
    if not spark.catalog.tableExists(name):
        return False
    location = table_location(spark, name)
    if location != folder.location:
        raise TableNameConflict(
            f"{name} is registered at {location}, not at {folder.location}"
        )
    return True


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_string(location)}"
    )


def register_files(spark: SparkSession, name: str, location: str) -> None:
    """Register existing Parquet data as an external table. Idempotent."""
    folder = Folder(spark, location)
    if not is_registered(spark, name, folder):
        spark.sql(
            f"CREATE TABLE {name} USING parquet LOCATION {sql_string(folder.location)}"
        )
    if _describe_table(spark, name).get("partition_columns"):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_days(
    name: str, folder: Folder, schema: StructType, day_locations: Mapping[date, str]
) -> None:
    """Create a day-partitioned table if needed, and add any missing columns and partitions."""
    spark = folder.spark
    if is_registered(spark, name, folder):
        existing = {column.lower() for column in spark.table(name).columns}
        new_columns = StructType(
            [field for field in schema if field.name.lower() not in existing]
        )
        if new_columns.fields:
            spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_columns.toDDL()})")
    else:
        if database := name.rpartition(".")[0]:
            create_database(spark, database, folder.location.rpartition("/")[0])
        spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({DAY}) LOCATION {sql_string(folder.location)}"
        )
    registered_partitions = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    missing_partitions = [
        f"PARTITION ({DAY} = '{day}') LOCATION {sql_string(location)}"
        for day, location in day_locations.items()
        if f"{DAY}={day}" not in registered_partitions
    ]
    if missing_partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(missing_partitions)}"
        )
    spark.catalog.refreshTable(name)


def unregister_days(spark: SparkSession, name: str, days: Iterable[date]) -> None:
    """Drop an external table's day partitions from the catalog without deleting their files."""
    partitions = ", ".join(f"PARTITION ({DAY} = '{day}')" for day in days)
    if not partitions:
        return
    if _describe_table(spark, name)["type"] != "EXTERNAL":
        raise RuntimeError(
            f"{name} is a managed table; dropping days would delete their files"
        )
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partitions}")


def sql_in_database(
    spark: SparkSession, database: str, statement: str, args: dict | list | None = None
) -> DataFrame:
    """Run SQL with unqualified names resolved in `database`, then restore the current database."""
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement, args)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
