"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two word bigram models are trained, one on the target documents and one on the whole corpus. They
share a vocabulary and a smoothing rule, and the background counts are scaled to the target size,
so a difference in loss reflects the text rather than the models.

    P(word | previous) = (count(previous, word) + prior * P(word)) / (count(previous) + prior)
    P(word)            = (count(word) + 1) / (tokens + vocabulary size)

Counts are exact, and neither they nor the vocabulary are collected on a single node: one sharded
lookup assigns token ids and a second counts n-grams. Scoring is leave-one-out: each document's own
counts are subtracted first so that they do not bias its score.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlake.llm.blocks import hash_strings, lengths_to_offsets, split_words
from hearthlake.llm.lookup import (
    assign_shards,
    pack_integers,
    run_lookup,
    unpack_integers,
)
from hearthlake.llm.tables import id_and_text, checkpoint_step
from hearthlake.operators.joins import broadcast_if_small, null_safe_join

# Token ids. The boundary token ends a document and is also the context for its first word.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
_TOKEN_TYPE = np.dtype("<u4")
# Words seen once are treated as out-of-vocabulary, so the target has counts for the unknown token.
_MIN_WORD_COUNT = 2
_COUNTS_BEFORE_MERGE = 1 << 20
# Score whole documents in slices of about this many tokens so the arrays stay in the CPU cache.
_TOKENS_PER_SLICE = 1 << 14
_TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "is_target": pa.bool_(),
        "text": pa.binary(),
        "vocabulary_size": pa.int64(),
        "n_ids": pa.int64(),
    }
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "is_target": pa.bool_(),
        "n_tokens": pa.int64(),
        "n_unknown": pa.int64(),
        "target_bits": pa.float64(),
        "background_bits": pa.float64(),
        "score": pa.float64(),
    }
)


def cross_entropy_difference(
    docs: DataFrame, target_ids: DataFrame, prior: float = 200.0
) -> DataFrame:
    """Score each document by its target model loss minus its background model loss.

    `target_ids` holds the `doc_id` of each in-domain document. Tokens are lowercased words plus one
    boundary token. The vocabulary contains every word that occurs at least twice in the target,
    with no size limit; all other words map to a single unknown token.

    Returns `doc_id`, `is_target`, `n_tokens`, `n_unknown`, the mean per-token losses `target_bits`
    and `background_bits`, and their difference `score`. Lower scores are closer to the target.

    Produces one row per input row, regardless of length. Duplicate rows are all counted and get the
    same score. Null or empty text has only the boundary token. Null ids are never in the target. If
    the target is empty, all scores are 0. Empty input returns no rows. Other columns are ignored.
    """
    if prior <= 0:
        raise ValueError("prior must be positive")
    ids = checkpoint_step(
        target_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    target_flags = broadcast_if_small(
        ids.withColumn("is_target", lit(True)), ids.count()
    )
    texts = null_safe_join(id_and_text(docs), target_flags, ["doc_id"], "left")
    texts = texts.fillna({"is_target": False})
    tokens = checkpoint_step(
        run_lookup(texts, _VocabularyLookup(), from_arrow_schema(_TOKENS_SCHEMA))
    )
    sizes = tokens.select("vocabulary_size", "n_ids").first() or (
        _FIRST_WORD,
        _FIRST_WORD,
    )
    encoded = tokens.select("doc_id", "is_target", "text")
    return run_lookup(
        encoded, _BigramLossLookup(*sizes, prior), from_arrow_schema(_SCORES_SCHEMA)
    )


class _VocabularyLookup:
    """Lookup that builds the vocabulary and encodes each `text` as token ids plus a boundary token.

    Ids are assigned round-robin across shards, in descending word frequency within each shard. This
    gives common words small ids but leaves gaps, so every row also carries `vocabulary_size` (the
    number of ids in use) and `n_ids` (their exclusive upper bound).
    """

    def ask(
        self, block: pa.RecordBatch, n_shards: int
    ) -> tuple[bytes, dict[int, bytes]]:
        words = split_words(block["text"])
        hashes = hash_strings(words.distinct)
        lengths = np.diff(words.offsets)
        is_target = block["is_target"].to_numpy(zero_copy_only=False)
        target_counts = np.bincount(
            words.codes[np.repeat(is_target, lengths)], minlength=len(hashes)
        )
        table = np.stack([hashes, target_counts.astype(np.uint64)])
        shard_ids = hashes % np.uint64(n_shards)
        shards, _ = assign_shards(shard_ids, n_shards)
        packed = [pack_integers(values) for values in (words.codes, lengths, shard_ids)]
        state = block["doc_id"].to_pylist(), is_target, packed
        # Query every shard, even one that owns none of these words, to get its vocabulary size.
        requests = {
            n: pack_integers(table[:, shards.get(n, [])]) for n in range(n_shards)
        }
        return pickle.dumps(state), requests

    def open_shard(self, requests: Iterator[bytes]) -> Callable[[bytes], bytes]:
        hashes, counts = _sum_request_counts(requests, 2)
        size = np.count_nonzero(counts >= _MIN_WORD_COUNT)
        vocabulary = pd.Index(hashes[np.argsort(-counts, kind="stable")[:size]])

        def handle_request(request: bytes) -> bytes:
            """Return the shard's vocabulary size, then each word's 1-based rank (0 if unknown)."""
            requested_hashes = unpack_integers(request).reshape(2, -1)[0]
            return pack_integers(
                np.append(size, vocabulary.get_indexer(requested_hashes) + 1)
            )

        return handle_request

    def finish(self, state: bytes, responses: list[bytes]) -> pa.RecordBatch:
        doc_ids, is_target, packed = pickle.loads(state)
        codes, lengths, shard_ids = map(unpack_integers, packed)
        decoded = [unpack_integers(response) for response in responses]
        sizes = [int(response[0]) for response in decoded]
        n_shards = len(decoded)
        n_ids = _FIRST_WORD + max(sizes) * n_shards
        if n_ids >= math.isqrt(np.iinfo(np.int64).max):
            raise OverflowError(
                f"a pair of {n_ids} token ids does not fit a 64-bit key"
            )

        _, response_idx = assign_shards(shard_ids.astype(np.uint64), n_shards)
        ranks = np.concatenate([response[1:] for response in decoded])[response_idx] - 1
        ids = np.where(ranks < 0, _UNKNOWN, _FIRST_WORD + ranks * n_shards + shard_ids)
        tokens = np.insert(
            ids.astype(_TOKEN_TYPE)[codes], np.cumsum(lengths), _BOUNDARY
        )
        texts = [doc.tobytes() for doc in np.split(tokens, np.cumsum(lengths + 1)[:-1])]
        totals = [np.full(len(texts), n) for n in (_FIRST_WORD + sum(sizes), n_ids)]
        return pa.record_batch(
            [doc_ids, is_target, texts, *totals], schema=_TOKENS_SCHEMA
        )


class _BigramLossLookup:
    """Lookup that aggregates n-gram counts across blocks and computes per-document losses."""

    def __init__(self, vocabulary_size: int, n_ids: int, prior: float):
        self.vocabulary_size = vocabulary_size
        self.n_ids = n_ids
        self.prior = prior

    def _pairs(self, previous: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Encode token id pairs as integer keys, with `n_ids` as the wildcard token."""
        return np.multiply(previous, self.n_ids + 1, dtype=np.int64) + tokens

    def _keys(self, bigrams: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
        """Build ascending keys from sorted, distinct bigrams and unigrams, ending with (*, *)."""
        return np.concatenate(
            [bigrams, self._pairs(self.n_ids, np.append(unigrams, self.n_ids))]
        )

    def _counts(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram keys in `tokens` and their counts."""
        bigrams, n_bigrams = np.unique(
            self._pairs(np.roll(tokens, 1), tokens), return_counts=True
        )
        unigrams, n_unigrams = np.unique(tokens, return_counts=True)
        return self._keys(bigrams, unigrams), np.concatenate(
            [n_bigrams, n_unigrams, [len(tokens)]]
        )

    def _ngrams(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's distinct keys and each token's bigram and unigram index into them."""
        bigrams, bigram_idx = np.unique(
            self._pairs(np.roll(tokens, 1), tokens), return_inverse=True
        )
        unigram_idx, unigrams = pd.factorize(tokens, sort=True)
        return self._keys(bigrams, unigrams), bigram_idx, len(bigrams) + unigram_idx

    def ask(
        self, block: pa.RecordBatch, n_shards: int
    ) -> tuple[bytes, dict[int, bytes]]:
        tokens = np.frombuffer(b"".join(block["text"].to_pylist()), _TOKEN_TYPE)
        is_target = block["is_target"].to_numpy(zero_copy_only=False)
        keys, counts = self._counts(tokens)
        target_keys, target_counts = self._counts(
            tokens[np.repeat(is_target, _document_lengths(tokens))]
        )
        table = np.stack([keys, np.zeros_like(keys), counts])
        table[1, np.searchsorted(keys, target_keys)] = target_counts
        shards, _ = assign_shards(pd.util.hash_array(keys), n_shards)
        state = block["doc_id"].to_pylist(), is_target, pack_integers(tokens), n_shards
        requests = {
            shard: pack_integers(table[:, indices]) for shard, indices in shards.items()
        }
        return pickle.dumps(state), requests

    def open_shard(self, requests: Iterator[bytes]) -> Callable[[bytes], bytes]:
        totals = _sum_request_counts(requests, 3)

        def handle_request(request: bytes) -> bytes:
            keys = unpack_integers(request).reshape(3, -1)[0]
            return pack_integers(totals[1:, np.searchsorted(totals[0], keys)])

        return handle_request

    def finish(self, state: bytes, responses: list[bytes]) -> pa.RecordBatch:
        doc_ids, is_target, packed_tokens, n_shards = pickle.loads(state)
        tokens = unpack_integers(packed_tokens)
        keys, bigram_idx, unigram_idx = self._ngrams(tokens)
        _, response_idx = assign_shards(pd.util.hash_array(keys), n_shards)
        decoded = np.hstack(
            [unpack_integers(response).reshape(2, -1) for response in responses]
        )
        counts = decoded[:, response_idx]

        lengths = _document_lengths(tokens)
        offsets = lengths_to_offsets(lengths)
        split_points = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_SLICE)) + 1
        means = np.empty((3, len(lengths)))
        for start, end in pairwise([0, *split_points, len(lengths)]):
            span = slice(offsets[start], offsets[end])
            means[:, start:end] = self._mean_losses(
                *counts,
                bigram_idx[span],
                unigram_idx[span],
                lengths[start:end],
                is_target[start:end],
            )
        n_unknown = np.diff(
            np.searchsorted(np.flatnonzero(tokens == _UNKNOWN), offsets)
        )
        return pa.record_batch(
            [doc_ids, is_target, lengths, n_unknown, *means], schema=_SCORES_SCHEMA
        )

    def _mean_losses(
        self,
        target: np.ndarray,
        background: np.ndarray,
        bigram_idx: np.ndarray,
        unigram_idx: np.ndarray,
        lengths: np.ndarray,
        is_target: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each document's mean target loss, mean background loss and their difference."""
        doc_idx = np.repeat(np.arange(len(lengths)), lengths)
        doc_bigram_counts = _count_occurrences(doc_idx * len(target) + bigram_idx)
        doc_word_counts = _count_occurrences(doc_idx * len(target) + unigram_idx)

        def compute_losses(
            counts: np.ndarray, in_model: np.ndarray | bool
        ) -> np.ndarray:
            scale = target[-1] / max(counts[-1], 1)
            bigram = scale * (counts[bigram_idx] - in_model * doc_bigram_counts)
            word = scale * (counts[unigram_idx] - in_model * doc_word_counts)
            previous = counts[np.roll(unigram_idx, 1)] - in_model * np.roll(
                doc_word_counts, 1
            )
            total = scale * (counts[-1] - in_model * lengths[doc_idx])
            unigram_prob = (word + 1) / (total + self.vocabulary_size)
            return -np.log2(
                (bigram + self.prior * unigram_prob) / (scale * previous + self.prior)
            )

        target_loss = compute_losses(target, is_target[doc_idx])
        background_loss = compute_losses(background, True)
        return [
            np.bincount(doc_idx, loss) / lengths
            for loss in (target_loss, background_loss, target_loss - background_loss)
        ]


def _document_lengths(tokens: np.ndarray) -> np.ndarray:
    """Return the token count of each document in a block."""
    return np.diff(np.flatnonzero(tokens == _BOUNDARY), prepend=-1)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes, _ = pd.factorize(values)
    return np.bincount(codes)[codes]


def _sum_request_counts(requests: Iterator[bytes], n_rows: int) -> np.ndarray:
    """Sum a shard's packed count tables by key, merging incrementally to limit memory use."""
    tables, n_unmerged = [], 0
    for request in requests:
        tables.append(unpack_integers(request).reshape(n_rows, -1))
        n_unmerged += tables[-1].shape[1]
        if n_unmerged > _COUNTS_BEFORE_MERGE:
            tables, n_unmerged = [_sum_by_key(tables)], 0
    return _sum_by_key(tables)


def _sum_by_key(tables: list[np.ndarray]) -> np.ndarray:
    """Sum tables (keys in row 0, counts in the other rows) into one with sorted, distinct keys."""
    table = np.hstack(tables)
    table = table[:, np.argsort(table[0])]
    starts = np.flatnonzero(np.diff(table[0], prepend=table[0, :1] - 1))
    return np.vstack([table[0, starts], np.add.reduceat(table[1:], starts, axis=1)])
