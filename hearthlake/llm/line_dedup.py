"""Cross-document line deduplication, built with native DataFrame functions.

Duplicates are detected on line hashes and recorded in one small keep bitmap per document, so the
text is only read for hashing and, optionally, for applying the bitmaps.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    asc_nulls_last,
    btrim,
    col,
    collect_list,
    first,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hearthlake.llm.expressions import let, short_digest
from hearthlake.llm.tables import (
    id_and_text,
    checkpoint_step,
    shuffle_partitions,
    text_or_empty,
)
from hearthlake.operators.joins import null_safe_join

_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def compute_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Texts are split on line feeds. The dedup key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key of at least `min_chars` code points is kept only in the document with the
    lowest `doc_id` that contains it, including any repeats there. Shorter keys are always kept.

    Returns `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep`: the bitmap, run-length encoded
    as (`start`, `length`) runs of kept lines, with zero-based line numbers.

    Produces one row per distinct id and text, regardless of length. Rows that share an id count as
    one document and are not deduplicated against each other; null ids sort last. Null or empty text
    is one empty line. Empty input returns no rows. Other columns are ignored.
    """
    lines = checkpoint_step(_hashed_lines(docs, min_chars))
    candidates = lines.filter(col("line_hash").isNotNull())
    # Deduplicate within salted buckets first to limit skew: a line may be in a third of all docs.
    n_buckets = shuffle_partitions(docs.sparkSession)
    salted = candidates.withColumn(
        "slice", pmod(xxhash64(*_DOCUMENT_KEYS), lit(n_buckets))
    )
    bucket_flags = checkpoint_step(
        _flag_first_document(salted.distinct(), "line_hash", "slice")
    )
    global_flags = _flag_first_document(bucket_flags.filter("is_first"), "line_hash")

    duplicates = bucket_flags.unionByName(global_flags).filter("NOT is_first")
    all_docs = lines.filter("position = 0").withColumn(
        "position", lit(None).cast("int")
    )
    columns = [*_DOCUMENT_KEYS, "n_lines", "position"]
    return (
        duplicates.select(columns)
        .unionByName(all_docs.select(columns))
        .groupBy(*_DOCUMENT_KEYS, "n_lines")
        .agg(sort_array(collect_list("position")).alias("zeros"))
        .select(
            *_DOCUMENT_KEYS,
            col("n_lines").cast("bigint"),
            size("zeros").cast("bigint").alias("n_dropped"),
            _run_length_encode(col("zeros"), col("n_lines")).alias("keep"),
        )
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines using the output of `compute_keep_bitmaps`.

    Returns the input row as the struct `doc`, plus `n_lines`, `n_dropped` and `kept_text`. All rows
    of `docs` are preserved, including duplicates. `kept_text` is empty if the text was null or all
    its lines were dropped. Rows without a matching bitmap keep their full text and get null counts.
    """
    keyed_docs = docs.select(
        struct("*").alias("doc"),
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    text = text_or_empty("doc.text")
    runs = let(
        split(text, "\n"),
        lambda lines: transform(
            "keep", lambda run: F.slice(lines, run.start + 1, run.length)
        ),
    )
    kept_text = when(col("n_dropped") > 0, array_join(flatten(runs), "\n")).otherwise(
        text
    )
    joined = null_safe_join(keyed_docs, bitmaps, _DOCUMENT_KEYS, "left")
    return joined.select("doc", "n_lines", "n_dropped", kept_text.alias("kept_text"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove cross-document duplicate lines from `text`, preserving all rows and columns."""
    deduplicated = apply_keep_bitmaps(docs, compute_keep_bitmaps(docs, min_chars))
    updated_doc = col("doc").withField("text", col("kept_text"))
    return deduplicated.select(updated_doc.alias("doc")).select("doc.*")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line, with a null `line_hash` if its key is shorter than `min_chars`."""

    def hash_key(stripped: Column) -> Column:
        # `lower` is much faster, but is only safe for ASCII because it also changes other letters.
        key = when(
            octet_length(stripped) == length(stripped), lower(stripped)
        ).otherwise(translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
        return when(length(stripped) >= min_chars, short_digest(key))

    hashes = transform(
        split("text", "\n"),
        lambda line: let(btrim(line, lit(string.whitespace)), hash_key),
    )
    hashed = id_and_text(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), hashes.alias("hashes")
    )
    # Arrays are never empty, but a non-outer explode would make Spark rehash every line to check.
    return hashed.withColumn("n_lines", size("hashes")).select(
        *_DOCUMENT_KEYS,
        "n_lines",
        posexplode_outer("hashes").alias("position", "line_hash"),
    )


def _flag_first_document(lines: DataFrame, *keys: str) -> DataFrame:
    """Stream each key's lines in `doc_id` order and set `is_first` for the first document's."""
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("doc_id"), "position")
    first_id = first("doc_id").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return lines.repartitionByRange(*keys).withColumn(
        "is_first", first_id.eqNullSafe(col("doc_id"))
    )


def _run_length_encode(zero_positions: Column, n_bits: Column) -> Column:
    """Run-length encode a bitmap, given the positions of its zeros in ascending order."""
    runs = zip_with(
        array_prepend(zero_positions, -1),
        array_append(zero_positions, n_bits),
        lambda low, high: struct(
            (low + 1).alias("start"), (high - low - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
