"""Data lake layout: one directory and one catalog database per layer, under a common root."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake import schemas
from hearthlake.session import new_scratch_dir
from hearthlake.sources import catalog
from hearthlake.sources.day_table import DayTable
from hearthlake.sources.files import Folder

LAYERS = ("raw", "staged", "curated", "quarantine")
LISTINGS = "listings"


class Lake:
    """The tables under one root. For example, `<root>/raw/listings` maps to `raw.listings`.

    Use `database_prefix` to namespace the databases of lakes that share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        if database_prefix and not database_prefix.isidentifier():
            raise ValueError(f"{database_prefix!r} cannot start a database name")
        self.spark = spark
        self.root = Folder(spark, root).location
        self.database_prefix = database_prefix
        self.raw = self.table("raw", LISTINGS, schemas.RAW_SCHEMA)
        self.staged = self.table("staged", LISTINGS, schemas.STAGED_SCHEMA)
        self.curated = self.table("curated", LISTINGS, schemas.CURATED_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake for a trial run, in shared scratch space with its own databases."""
        return cls(
            spark, new_scratch_dir(spark, "lake"), f"trial_{uuid.uuid4().hex[:12]}_"
        )

    def database(self, layer: str) -> str:
        """Return the database name for a layer."""
        if layer not in LAYERS:
            raise ValueError(
                f"unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        return self.database_prefix + layer

    def location(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root, *parts])

    def table(
        self, layer: str, name: str, declared: StructType | None = None
    ) -> DayTable:
        """Return a day-partitioned table in a layer. The table is created on its first write."""
        qualified_name = f"{self.database(layer)}.{name}"
        return DayTable(
            self.spark, self.location(layer, name), declared, qualified_name
        )

    def register(self, layer: str) -> None:
        """Discover a layer's day-partitioned tables in storage and register them in the catalog."""
        catalog.create_database(self.spark, self.database(layer), self.location(layer))
        for name in Folder(self.spark, self.location(layer)).names():
            table = self.table(layer, name)
            if table.days():
                table.register()

    def publish(self, layer: str, location: str, name: str = LISTINGS) -> None:
        """Register Parquet data from outside the root in a layer's database without copying it."""
        catalog.create_database(self.spark, self.database(layer), self.location(layer))
        catalog.register_files(self.spark, f"{self.database(layer)}.{name}", location)

    def sql(
        self, layer: str, statement: str, args: dict | list | None = None
    ) -> DataFrame:
        """Run SQL, resolving unqualified table names such as `listings` in a layer's database."""
        return catalog.sql_in_database(
            self.spark, self.database(layer), statement, args
        )
