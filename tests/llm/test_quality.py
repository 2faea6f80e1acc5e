"""Test quality rules against manual and SQL results, and the likelihood ratio against counts."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from hearthlake.duckdb_sql import duckdb_sql
from hearthlake.llm.quality import evaluate_quality
from hearthlake.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_columns_match_sql,
    assert_native,
    documents,
    held_out,
    with_clashing_columns,
)


def numbered_words(start, stop):
    return " ".join(f"w{number:03d}" for number in range(start, stop))


def test_quality_metrics_match_hand_computed_values(spark):
    nine_words = numbered_words(0, 9)
    cases = [
        (1, None, 0, 0, 0, 0, 0, True),
        (2, " \n\t\n \n", 0, 0, 0, 0, 0, True),
        (3, "é # <b>\n\né # <b>\n\n é # <b>", 6, 18, 9, 1, 0, True),
        (4, numbered_words(0, 19), 19, 76, 0, 0, 0, True),
        (5, numbered_words(0, 20), 20, 80, 0, 0, 0, False),
        (5, numbered_words(0, 20), 20, 80, 0, 0, 0, False),
        (
            6,
            f"{nine_words} {numbered_words(100, 142)} {nine_words}",
            60,
            240,
            0,
            0,
            18,
            False,
        ),
        (
            7,
            f"{nine_words} {numbered_words(100, 141)} {nine_words}",
            59,
            236,
            0,
            0,
            18,
            True,
        ),
        (8, "a " * 8, 8, 8, 0, 0, 0, True),
        (None, "a " * 9, 9, 9, 0, 0, 9, True),
        (9, "a b c\n" * 100_000, 300_000, 300_000, 0, 99_999, 300_000, True),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    expected = [(case[0], *case[2:], not case[-1], 0.0) for case in cases]
    assert_same_rows(evaluate_quality(docs, docs.limit(0)), expected)


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    texts = ["the cat sat on the mat", "the dog sat", "buy now buy now buy", "the cat"]
    docs = documents(spark, texts)
    ngrams = [[*text.split(), *pairwise(text.split())] for text in texts]
    trusted_counts = Counter(ngrams[0] + ngrams[1])
    raw_counts = Counter(sum(ngrams, []))
    trusted_share = trusted_counts.total() / raw_counts.total()
    expected = [
        sum(
            math.log(
                (trusted_counts[ngram] + 1) / (trusted_share * raw_counts[ngram] + 1)
            )
            for ngram in doc_ngrams
        )
        / len(doc_ngrams)
        for doc_ngrams in ngrams
    ]
    result = evaluate_quality(docs, docs.filter("doc_id < 2"), smoothing=1).orderBy(
        "doc_id"
    )
    assert [row.log_ratio for row in result.collect()] == pytest.approx(
        expected, abs=1e-4
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), documents(spark, [])).isEmpty()


def test_sample_documents_match_sql_and_held_out_labels(spark, sample_dir):
    result = quality_verdicts(spark, sample_dir)
    assert_native(result)
    assert_columns_match_sql(result, duckdb_sql("llm", "quality_measures"), sample_dir)
    holdout = held_out(result.filter("NOT base_failed"), sample_dir)
    assert (holdout.quality == 0).any() and (
        holdout.kept == (holdout.quality == 1)
    ).mean() > 0.97
