"""Builders for small test inputs. All listings, locations and responses are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hearthlake.sources.inputs import INPUT_SCHEMAS

_fetch_ids = count(1)


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 1 July 2024."""
    return date(2024, 7, 1) + timedelta(offset)


def instant(offset: int, minute: float = 0) -> datetime:
    return datetime(2024, 7, 1, tzinfo=UTC) + timedelta(days=offset, minutes=minute)


def epoch_millis(offset: int, minute: float = 0) -> int:
    return int(instant(offset, minute).timestamp() * 1000)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def listing(zpid: int | None, captured: int, age: int | None = 0, **columns) -> dict:
    """Build a raw listing row."""
    return {"zpid": zpid, "as_of_date": day(captured), "daysonzillow": age, **columns}


def make_raw_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_input_df(spark, "raw_listings", list(rows))


def make_response_body(*records, total_pages: int = 1) -> str:
    """Build a valid JSON response body."""
    return json.dumps({"props": list(records), "totalPages": total_pages})


def fetch(
    response: str | None,
    page: int = 1,
    captured: int = 0,
    search: int = 1,
    minute: int = 0,
) -> dict:
    """Build a landed response row with a unique fetch ID."""
    return {
        "fetch_id": next(_fetch_ids),
        "search_id": search,
        "as_of_date": day(captured),
        "page_num": page,
        "fetched_at": instant(captured, minute),
        "response_body": response,
    }


def make_pages_df(spark: SparkSession, *fetches: dict) -> DataFrame:
    return make_input_df(spark, "search_pages", list(fetches))


def write_landing_file(folder: Path, table_name: str, rows: list[dict]) -> str:
    """Write one Parquet file to a landing folder and return the folder path."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def get_file_mtimes(location: str) -> dict[str, int]:
    """Return the modification time of every file under a local table's folder."""
    root = Path(location.removeprefix("file:"))
    files = (path for path in root.rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in files}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]
