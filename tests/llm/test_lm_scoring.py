"""Tests for cross-entropy difference against brute-force leave-one-out bigram models."""

import math
from collections import Counter
from itertools import pairwise

from hearthlake.llm import lm_scoring
from hearthlake.llm.lm_scoring import cross_entropy_difference
from hearthlake.llm.queries import lm_scores
from hearthlake.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    area_under_curve,
    documents,
    held_out,
    random_text,
    with_clashing_columns,
    words,
)


def ids(spark, *doc_ids):
    return create_local_dataframe(
        spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint"
    )


def brute_force_scores(rows, target_ids, prior):
    tokenized = [(doc_id, (text or "").lower().split()) for doc_id, text in rows]
    target_mask = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    word_counts = Counter(
        word
        for (_, tokens), is_target in zip(tokenized, target_mask)
        if is_target
        for word in tokens
    )
    vocabulary = {word for word, n in word_counts.items() if n >= 2}
    doc_bigrams = [
        list(
            pairwise(
                [
                    "END",
                    *(word if word in vocabulary else "UNK" for word in tokens),
                    "END",
                ]
            )
        )
        for _, tokens in tokenized
    ]
    target_size = sum(
        len(bigrams)
        for bigrams, is_target in zip(doc_bigrams, target_mask)
        if is_target
    )

    def compute_cross_entropy(bigrams, corpus, scale):
        bigram_counts = Counter(bigram for doc in corpus for bigram in doc)
        context_counts = Counter(bigram[0] for bigram in bigram_counts.elements())
        unigram_counts = Counter(bigram[1] for bigram in bigram_counts.elements())
        loss = 0.0
        for previous, word in bigrams:
            unigram_prob = (scale * unigram_counts[word] + 1) / (
                scale * bigram_counts.total() + len(vocabulary) + 2
            )
            smoothed_count = (
                scale * bigram_counts[previous, word] + prior * unigram_prob
            )
            loss -= math.log2(
                smoothed_count / (scale * context_counts[previous] + prior)
            )
        return loss / len(bigrams)

    for doc_index, bigrams in enumerate(doc_bigrams):
        train_indices = [i for i in range(len(doc_bigrams)) if i != doc_index]
        target_loss = compute_cross_entropy(
            bigrams, [doc_bigrams[i] for i in train_indices if target_mask[i]], 1
        )
        scale = target_size / sum(map(len, doc_bigrams))
        background_loss = compute_cross_entropy(
            bigrams, [doc_bigrams[i] for i in train_indices], scale
        )
        n_unknown = sum(word == "UNK" for _, word in bigrams)
        losses = target_loss, background_loss, target_loss - background_loss
        yield rows[doc_index][0], target_mask[doc_index], len(
            bigrams
        ), n_unknown, *losses


def test_scores_match_brute_force(spark, many_blocks_and_shards, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_COUNTS_BEFORE_MERGE", 50)
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_SLICE", 100)
    rows = [(n, " ".join(word[:2] for word in words(n, 60))) for n in range(30)]
    rows += [
        (30, None),
        (31, ""),
        (32, " \t\n"),
        (None, "ba BA  ba\nÉté été"),
        rows[0],
        (1, "ba"),
    ]
    target_ids = {0, 1, 2, 3, 4, 5, 6, 31, 99}
    docs = with_clashing_columns(documents(spark, rows)).repartition(3)
    result = cross_entropy_difference(docs, ids(spark, *target_ids, None, 0), 5.0)
    assert_same_rows(result, brute_force_scores(rows, target_ids, 5.0))


def test_blocks_with_few_or_no_words_use_full_vocabulary(spark, many_blocks_and_shards):
    texts = [
        random_text(0, 1500),
        " " * 1000,
        random_text(1, 1500),
        "bala " * 200,
        random_text(2, 200),
        None,
    ]
    rows = list(enumerate(texts))
    result = cross_entropy_difference(documents(spark, rows), ids(spark, 0, 2), 5.0)
    assert_same_rows(result, brute_force_scores(rows, {0, 2}, 5.0))


def test_large_target_vocabulary_includes_every_word_seen_twice(spark):
    texts = [" ".join(f"w{part}x{n}" for n in range(100_000)) for part in range(11)] * 2
    texts += ["once", "w0x0 w10x99999 once never"]
    result = cross_entropy_difference(documents(spark, texts), ids(spark, *range(23)))
    assert_same_rows(result.select("doc_id", "n_unknown"), enumerate([0] * 22 + [1, 2]))


def test_long_text_is_scored_without_truncation(spark):
    docs = documents(
        spark, [random_text(0, 3000), random_text(1, 900_000) + " unheard"]
    )
    row = cross_entropy_difference(docs, ids(spark, 0)).filter("doc_id = 1").first()
    assert row.n_tokens == 900_002 and math.isfinite(row.score)


def test_empty_target_scores_zero_and_empty_input_returns_no_rows(spark):
    result = cross_entropy_difference(documents(spark, ["one two", None]), ids(spark))
    assert_same_rows(result.select("doc_id", "score"), [(0, 0.0), (1, 0.0)])
    assert cross_entropy_difference(documents(spark, []), ids(spark, 1)).isEmpty()


def test_scores_predict_quality_of_held_out_documents(spark, large_sample_dir):
    scores = held_out(lm_scores(spark, large_sample_dir), large_sample_dir)
    assert area_under_curve(-scores.score, scores.quality) > 0.85
