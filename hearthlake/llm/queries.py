"""Queries that run each operator with production settings on the full tables in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from hearthlake.llm.bpe import decode_documents, encode_documents, load_ranks
from hearthlake.llm.line_dedup import compute_keep_bitmaps, apply_keep_bitmaps
from hearthlake.llm.lm_scoring import cross_entropy_difference
from hearthlake.llm.mixing import schedule_documents, compute_tempered_mixture
from hearthlake.llm.near_dedup import near_duplicate_classes
from hearthlake.llm.pii import KINDS, find_personal_data
from hearthlake.llm.quality import evaluate_quality
from hearthlake.llm.tables import id_and_text, is_held_out, read_table, training_labels
from hearthlake.llm.toxicity import fit_toxicity, score_toxicity
from hearthlake.llm.warc import index_pages, read_archives, write_archives
from hearthlake.session import new_scratch_dir


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, with high-quality documents as the target."""
    docs = read_table(spark, data_dir, "documents")
    return cross_entropy_difference(docs, _read_high_quality_labels(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: seed counts by kind, seed digest, all spans as kind:start:end."""
    seed_spans = F.filter("spans", lambda span: span.is_seed)

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_seeds(kind: str) -> Column:
        matching_spans = F.filter(seed_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_seeds, KINDS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        (size("spans") - size(seed_spans)).cast("bigint").alias("n_discovered"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files in shared scratch storage, then read them back and index them."""
    location = new_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), location)
    return index_pages(read_archives(spark, location)).drop("url")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and order documents for a mixture that downweights the largest sources."""
    docs = read_table(spark, data_dir, "documents")
    schedule = schedule_documents(docs, *compute_tempered_mixture(docs))
    return schedule.select("doc.doc_id", "doc.source", *schedule.drop("doc").columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of each result."""
    docs = id_and_text(read_table(spark, data_dir, "documents"))
    return apply_keep_bitmaps(docs, compute_keep_bitmaps(docs)).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and verdicts, using high-quality labels as reference."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"),
        _read_high_quality_labels(spark, data_dir),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document token counts and digests of the ids (little-endian uint32) and bytes."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in id_lists)
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
        )

    ranks = load_ranks()
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return decode_documents(encoded, ranks).select(
        "doc_id",
        "n_tokens",
        hash_token_ids("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, identifying clusters by smallest `doc_id`."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "class_size"
    )


def _read_high_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "labels"), "quality").filter(
        "label = 1"
    )
