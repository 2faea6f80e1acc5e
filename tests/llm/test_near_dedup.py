"""Tests for near-duplicate detection against brute-force pairwise alignment."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import near_dedup, order_minhash
from hearthlake.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from hearthlake.llm.queries import near_duplicates
from hearthlake.llm.tables import read_table
from hearthlake.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    random_text,
    with_clashing_columns,
    words,
)


def lcs_length(left, right):
    lengths = [0] * (len(right) + 1)
    for item in left:
        diagonal = 0
        for j, candidate in enumerate(right, start=1):
            length = diagonal + 1 if item == candidate else max(lengths[j - 1 : j + 1])
            diagonal, lengths[j] = lengths[j], length
    return lengths[-1]


def brute_force_clusters(rows):
    def hash_kmers(text):
        tokens = (text or "").lower().split()
        return [
            hash(tuple(tokens[start : start + 5]))
            for start in range(max(len(tokens) - 4, 1))
        ]

    def is_near_duplicate(left, right):
        return any(
            meets_lcs_threshold(sequences, left, right)
            for sequences in (all_kmers, distinct_kmers)
        )

    def meets_lcs_threshold(sequences, left, right):
        intersection = kmer_sets[left] & kmer_sets[right]
        if not intersection:
            return False
        shared = [
            [kmer for kmer in sequences[side] if kmer in intersection]
            for side in (left, right)
        ]
        threshold = Fraction(4, 9) * (len(sequences[left]) + len(sequences[right]))
        if len(shared[0]) < threshold:
            return False
        return shared[0] == shared[1] or lcs_length(*shared) >= threshold

    all_kmers = [hash_kmers(text) for _, text in rows]
    distinct_kmers = [list(dict.fromkeys(kmers)) for kmers in all_kmers]
    kmer_sets = list(map(set, all_kmers))
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if clusters[left] is not clusters[right] and is_near_duplicate(left, right):
            merged = clusters[left] | clusters[right]
            for index in merged:
                clusters[index] = merged
    return [
        (doc_id, min(rows[index][0] for index in cluster), len(cluster))
        for (doc_id, _), cluster in zip(rows, clusters)
    ]


def apply_random_edits(original, n_edits, rng):
    tokens = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(tokens)


def test_banded_alignment_matches_full_lcs(monkeypatch):
    monkeypatch.setattr(order_minhash, "_STRIP_COLUMNS", 8)
    rng = random.Random(0)
    for _ in range(1500):
        alphabet_size = rng.choice([2, 4, 30])
        left, right = (
            [rng.randrange(alphabet_size) for _ in range(rng.randint(1, 45))]
            for _ in "ab"
        )
        gaps = len(left) + len(right) - 2 * lcs_length(left, right)
        assert order_minhash.aligns_within(np.array(left), np.array(right), gaps)
        assert not order_minhash.aligns_within(
            np.array(left), np.array(right), gaps - 1
        )


def test_parity_hamming_distance_is_lower_bound_on_gaps():
    rng = random.Random(1)
    for _ in range(500):
        left, right = (
            [rng.randrange(6) for _ in range(rng.randint(1, 70))] for _ in "ab"
        )
        labelled = map(order_minhash.label_occurrences, map(np.uint64, (left, right)))
        bitmaps = list(map(order_minhash.parity_bits, labelled))
        min_length = min(map(len, bitmaps))
        bits = [
            order_minhash.fold_parity_bits(
                int.from_bytes(b, "little"), len(b), min_length
            )
            for b in bitmaps
        ]
        gaps = len(left) + len(right) - 2 * lcs_length(left, right)
        assert (bits[0] ^ bits[1]).bit_count() <= gaps


def test_signatures_are_sensitive_to_order_and_repetition():
    parts = [random_text(seed, 200) for seed in range(10)]
    texts = [parts, [*parts[:9], random_text(99, 200)], parts[::-1], parts * 3]
    sequences = order_minhash.kmer_sequences(pa.array(map(" ".join, texts)), 5)
    multipliers = order_minhash.generate_hash_multipliers(1000)
    original, *variants = (
        order_minhash.compute_signatures(
            order_minhash.label_occurrences(sequence), multipliers, 4
        )
        for sequence in sequences
    )
    edited_rate, reordered_rate, repeated_rate = (
        (original == variant).mean() for variant in variants
    )
    assert edited_rate == pytest.approx((9 / 11) ** 4, abs=0.06)
    assert reordered_rate < 0.03 and repeated_rate < 0.03


@pytest.mark.parametrize(("chunk_texts", "broadcast_rows"), [(1024, 10**6), (4, 0)])
def test_loosely_connected_clusters_match_brute_force(
    spark, monkeypatch, chunk_texts, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "CHUNK_TEXTS", chunk_texts)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng, original = random.Random(2), words(0, 120)
    swapped = original[60:] + original[:60]
    texts = [apply_random_edits(original, rng.randint(2, 6), rng) for _ in range(150)]
    texts += [apply_random_edits(swapped, rng.randint(0, 2), rng) for _ in range(20)]
    texts += [
        apply_random_edits(words(1, 7) * 30, rng.randint(0, 6), rng) for _ in range(15)
    ]
    texts += [f"{random_text(2, 60)} {random_text(seed, 40)}" for seed in range(10, 40)]
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows)
    assert 40 < len({row[1] for row in expected}) < 170
    assert_same_rows(near_duplicate_classes(documents(spark, rows)), expected)


def test_repetitive_texts_match_with_or_without_repeats(spark):
    prefix, phrase = words(6, 40), words(7, 20)
    edited_phrase = [*phrase[:10], "changed", *phrase[11:]]
    repetitive_prefix = words(8, 10) * 100
    cases = [
        (prefix + phrase * 30, 0, 3),
        (prefix + edited_phrase * 30, 0, 3),
        (prefix + phrase, 0, 3),
        (repetitive_prefix + words(9, 20), 3, 2),
        (repetitive_prefix + words(10, 20), 3, 2),
        (prefix + words(11, 20) * 30, 5, 1),
    ]
    clusters = near_duplicate_classes(
        documents(spark, [" ".join(case[0]) for case in cases])
    )
    assert_same_rows(
        clusters, [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)]
    )


def test_handles_edge_cases_and_ties(spark):
    long_doc = words(3, 300_000)
    original = words(4, 54)
    cases = [
        (1, None, 1, 3),
        (2, "", 1, 3),
        (3, " \n", 1, 3),
        (4, "Two words", 4, 4),
        (4, "Two words", 4, 4),
        (5, " two\nWORDS", 4, 4),
        (None, "two words", 4, 4),
        (4, "words two", 4, 1),
        (None, "no id at all", None, 1),
        (6, " ".join(long_doc), 6, 2),
        (7, " ".join(long_doc[100:200] + long_doc[:100] + long_doc[200:]), 6, 2),
        (8, " ".join(long_doc[:200_000] + words(5, 100_000)), 8, 1),
        (9, " ".join(original), 9, 2),
        (10, " ".join(original[:44]), 9, 2),
        (11, " ".join(original[11:]), 11, 1),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    assert_same_rows(
        near_duplicate_classes(docs), [(case[0], *case[2:]) for case in cases]
    )
    expected = documents(
        spark, [cases[index][:2] for index in (0, 3, 7, 8, 9, 11, 12, 14)]
    )
    assert_same_rows(drop_near_duplicates(docs), with_clashing_columns(expected))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()


def test_sample_document_clusters_match_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        near_duplicates(spark, sample_dir),
        [row[:2] for row in brute_force_clusters(rows)],
    )
