"""Preprocess raw documents into a source-mixed stream of token ids for training.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py <data> <output>

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. Results are checkpointed to Parquet, so no stage depends on an
executor that ran an earlier one. All stages but the last preserve their input columns. Stages
accept nulls, duplicate rows, very long texts, extra columns of any name, and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from hearthlake import build_session
from hearthlake.llm.bpe import encode_documents, load_ranks
from hearthlake.llm.line_dedup import drop_repeated_lines
from hearthlake.llm.mixing import mix_sources, compute_tempered_mixture
from hearthlake.llm.near_dedup import drop_near_duplicates
from hearthlake.llm.tables import read_table, checkpoint_step, training_labels
from hearthlake.llm.toxicity import drop_toxic, fit_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the `labels` table and drop the rows it predicts as toxic.

    Null and empty texts are kept, and duplicate rows get the same prediction. If there are no
    toxic labels, all rows are kept.
    """
    labels = training_labels(read_table(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document, and recompute `n_chars`.

    All rows are kept, including duplicates. Text that is null or loses all its lines becomes empty.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, and all null, empty and blank texts form one cluster.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above the mean size, then interleave all sources into reading order.

    Null counts as a separate source, null text is treated as empty, and duplicate rows each get
    their own position.
    """
    return mix_sources(docs, *compute_tempered_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `source`, `reading_order`, `n_tokens` and `ids`.

    Sorting by `reading_order` restores the order in which `docs` was stored. Null or empty text
    yields no token ids. Other columns are dropped.
    """
    reading_order = struct(
        regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1)
        .try_cast("int")
        .alias("part"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    indexed_docs = docs.select(
        "doc_id", "source", "text", reading_order.alias("reading_order")
    )
    return encode_documents(
        indexed_docs, load_ranks(), carry=["doc_id", "source", "reading_order"]
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
