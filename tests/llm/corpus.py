"""Helpers for small test corpora. All generated text, addresses and numbers are synthetic."""

import hashlib
import random
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from hearthlake.llm.tables import is_held_out, read_table
from hearthlake.session import create_local_dataframe
from tests.builders import physical_plan
from tests.comparing import assert_same_rows, run_duckdb

VOCABULARY = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "lmnrs", "aeiou")
]
# Column names that the operators use internally.
CLASHING_NAMES = (
    """doc row key rank size score saving label bucket node digest group position keep
    slot block offset epoch n_lines text_hash is_target is_trusted ids value hash identity stretch
    payload original n_words kept spans reading_order kept_text address""".split()
)


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def random_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) tuples, or from plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Fail each task's first attempt, then return the same rows with each batch reversed."""

    def fail_once(batches):
        for batch in batches:
            is_retry = TaskContext.get().attemptNumber() > 0
            yield batch.take(
                pa.array(range(len(batch))[:: -1 if is_retry else 1], pa.int64())
            )
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_once, df.schema)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assert_native(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [
        name for name in ("Python", "Arrow", "Pandas", "NestedLoop") if name in plan
    ]


def assert_columns_match_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB result on the columns the query returns."""
    expected = run_duckdb(query, data_dir)
    assert expected.num_rows
    assert_same_rows(actual.select(expected.column_names), expected)


def held_out(df: DataFrame, data_dir: str) -> pd.DataFrame:
    """Return the rows for documents held out from training, joined with their labels."""
    labels = read_table(df.sparkSession, data_dir, "labels").where(
        is_held_out(col("doc_id"))
    )
    return df.toPandas().merge(labels.toPandas(), on="doc_id")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives
