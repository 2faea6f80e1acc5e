"""SparkSession helpers and the shared checkpoint directory for intermediate results."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.sources.files import Folder

# Whole-stage codegen over all 45 listing columns gives no speedup and is slow to compile.
WIDE_ROW_TUNING = {"spark.sql.codegen.maxFields": "40"}
# Tasks buffer the listings they read, which take up to 50 times their Parquet size in memory.
SMALL_SPLIT_BYTES = 16 << 20
# These settings do not affect results.
_DEFAULT_SETTINGS = {
    **WIDE_ROW_TUNING,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` to use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("hearthlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


@contextmanager
def tuning(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply performance-only settings, skipping any already set on the session."""
    with ExitStack() as stack:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                stack.enter_context(setting(spark, key, value))
        yield


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input splits at `SMALL_SPLIT_BYTES`, keeping any lower session limit."""
    key = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return setting(spark, key, min(configured_bytes, SMALL_SPLIT_BYTES))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlake-"))
    return context.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}"


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back, so it is computed once.

    The copy survives executor loss, truncates the lineage, and gives the optimizer its true size.
    """
    return _write_and_read_back(rows, new_scratch_dir(rows.sparkSession, "step"))


@contextmanager
def intermediate(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but as a context manager that deletes the files on exit."""
    spark = rows.sparkSession
    with Folder(spark, _get_application_dir(spark)).temporary_child() as location:
        yield _write_and_read_back(rows, location, partition_by)


def _write_and_read_back(
    rows: DataFrame, location: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(location, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a calendar, that needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values), schema)
