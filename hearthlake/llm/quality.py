"""Heuristic quality filters and a hashed n-gram likelihood ratio, using only DataFrame functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is
estimated from trusted documents and another from the whole raw corpus (as in Xie et al., 2023,
"Data Selection for Language Models via Importance Resampling"). A document's score is the mean
log-likelihood ratio over its n-grams. Selection uses a fixed threshold instead of resampling.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from hearthlake.llm.expressions import WHITESPACE_CHARS, array_sum, integer_array, let
from hearthlake.llm.tables import id_and_text, sample_by_id

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"
# Log ratios are summed as integer multiples of this unit so that scores are exactly reproducible.
_LOG_UNIT = 1e-4


def evaluate_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    threshold: float = -0.1,
    hash_bits: int = 16,
    smoothing: float = 10.0,
    max_trusted: int = 200_000,
) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it.

    Words are delimited by ASCII whitespace. Returns `doc_id` and:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (matches of `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text;
    - `base_failed`: fewer than 20 words, or more than 30% of words in repeated 8-grams;
    - `kept`: not `base_failed`, and `log_ratio` at or above `threshold`;
    - `log_ratio`: log-likelihood ratio of the trusted model to the raw model, in nats per n-gram.

    Both models have 2 ** `hash_bits` buckets. The raw model is fitted on all documents. The trusted
    model is fitted on those whose `doc_id` is in `trusted_ids`, sampled down to `max_trusted`.
    `smoothing` is added to each bucket's trusted count and to the count expected from raw text, so
    that sparse buckets get a log ratio near 0.

    Each input row produces one output row regardless of text length, and identical texts get
    identical results. Null ids are never trusted. Null and empty texts have zero counts and a log
    ratio of 0, and fail the filters. With no trusted documents, all log ratios are 0. Empty input
    returns no rows. Other columns are ignored.
    """
    if not 1 <= hash_bits <= 22 or smoothing <= 0:
        raise ValueError("hash_bits must be from 1 to 22, and smoothing positive")
    texts = id_and_text(docs)
    trusted = trusted_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
    log_ratios = _log_ratios(
        texts, sample_by_id(trusted, max_trusted), hash_bits, smoothing
    )

    def compute_ngram_metrics(
        words: Column, unigrams: Column, bigrams: Column
    ) -> Column:
        ngrams = concat(unigrams, bigrams)
        total = array_sum(
            ngrams, lambda ngram: get(log_ratios, _bucket(ngram, hash_bits))
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            _count_repeated_words(words, bigrams).alias("n_repeat_words"),
            (_LOG_UNIT * total / greatest(2 * size(words) - 1, lit(1))).alias(
                "log_ratio"
            ),
        )

    def compute_word_metrics(words: Column) -> Column:
        return let(
            transform(words, lambda word: F.hash(word)),
            lambda unigrams: let(
                _combine_shifted_hashes(unigrams, 1, F.hash),
                partial(compute_ngram_metrics, words, unigrams),
            ),
        )

    def compute_metrics(tokens: Column) -> Column:
        word_chars = (length("text") - (size(tokens) - 1)).cast("bigint")
        word_metrics = let(array_remove(tokens, ""), compute_word_metrics)
        return let(
            word_metrics, lambda metrics: metrics.withField("word_chars", word_chars)
        )

    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    n_dup_lines = let(lines, lambda arr: size(arr) - size(array_distinct(arr)))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    # The inline generator ensures metrics are computed once, even if a later filter uses them.
    with_metrics = texts.select(
        "*", inline(transform(array(_split_on_whitespace()), compute_metrics))
    )
    return with_metrics.select(
        "doc_id",
        "n_words",
        "word_chars",
        regexp_count("text", lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        n_dup_lines.cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & (col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )


def _log_ratios(
    texts: DataFrame, trusted_ids: DataFrame, hash_bits: int, smoothing: float
) -> Column:
    """Return a constant array of per-bucket log ratios. Its size is independent of the corpus."""
    trusted_flags = broadcast(trusted_ids.withColumn("is_trusted", lit(True)))
    prev_word = get("words", col("place") - 1)
    bigram = when(col("place") > 0, F.hash(F.hash(prev_word), F.hash("word")))
    counts = (
        texts.join(trusted_flags, "doc_id", "left")
        .select("is_trusted", array_remove(_split_on_whitespace(), "").alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .dropna(subset="word")
        .select("is_trusted", explode(array(F.hash("word"), bigram)).alias("ngram"))
        .dropna(subset="ngram")
        .groupBy(_bucket(col("ngram"), hash_bits))
        .agg(count("is_trusted").alias("trusted"), count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * (1 << hash_bits)
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (trusted_fraction * raw_count + smoothing)
        log_ratios[bucket] = round(math.log(ratio) / _LOG_UNIT)
    return integer_array(log_ratios)


def _split_on_whitespace() -> Column:
    """Split `text` on every ASCII whitespace character, keeping empty tokens."""
    return split(regexp_replace("text", r"[\x09-\x0D]", " "), " ")


def _bucket(ngram: Column, hash_bits: int) -> Column:
    return ngram.bitwiseAND((1 << hash_bits) - 1)


def _combine_shifted_hashes(
    hashes: Column, distance: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each hash with the one `distance` positions ahead, stopping at the array's end."""
    shifted_hashes = F.slice(hashes, distance + 1, size(hashes))
    return transform(
        shifted_hashes, lambda shifted, index: combine(get(hashes, index), shifted)
    )


def _count_repeated_words(words: Column, bigrams: Column) -> Column:
    """Count the words covered by a sliding window whose 64-bit hash occurs more than once.

    Identical windows have the same first and last bigrams. Most texts have no two such windows, so
    that check short-circuits the full computation.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            neighbours = (
                get(sorted_windows, index - 1).hash,
                get(sorted_windows, index + 1).hash,
            )
            return window.hash.eqNullSafe(neighbours[0]) | window.hash.eqNullSafe(
                neighbours[1]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_until_next_window(start: Column, index: Column) -> Column:
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return array_sum(transform(starts, count_until_next_window))

    window_hashes = transform(words, lambda word: xxhash64(word))
    for width in (1, 2, 4):
        window_hashes = let(
            window_hashes,
            partial(_combine_shifted_hashes, distance=width, combine=xxhash64),
        )
    indexed_windows = transform(
        window_hashes,
        lambda value, index: struct(value.alias("hash"), index.alias("start")),
    )
    n_repeated = let(
        let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    boundary_hashes = _combine_shifted_hashes(bigrams, REPEAT_WINDOW - 2, F.hash)
    all_distinct = let(
        boundary_hashes, lambda arr: size(array_distinct(arr)) == size(arr)
    )
    return when(all_distinct, expr("0L")).otherwise(n_repeated)
