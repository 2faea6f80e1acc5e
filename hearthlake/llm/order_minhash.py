"""Sketching and pairwise alignment primitives for near-duplicate detection.

A text is represented as a sequence of k-mers (shingles of k consecutive words). Similarity is the
fraction of matching columns in the optimal alignment of two sequences by insertions and deletions:
`matches / (len(one) + len(other) - matches)`. This equals Jaccard similarity when the shared k-mers
appear in the same order, and is lower when they are reordered.

In repetitive text, a single edit can recur in every repetition. Such texts get a second,
deduplicated variant with first occurrences only, and a pair's similarity is the maximum over its
variants.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from hearthlake.llm.blocks import hash_strings, split_words

# Odd multiplier for order-sensitive combining of 64-bit hashes: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 21
_PARITY_BITS_PER_KMER = 8
_STRIP_COLUMNS = 2048


def kmer_sequences(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Return each text's k-mer hashes in order. Texts of 0 to k - 1 words produce one k-mer."""
    words = split_words(texts)
    powers = _HASH_MULTIPLIER ** np.arange(k, dtype=np.uint64)
    return [
        np.convolve(
            hashes if len(hashes) >= k else np.pad(hashes, (0, k - len(hashes))),
            powers,
            "valid",
        )
        for hashes in words.by_text(hash_strings(words.distinct))
    ]


def kmer_variants(kmers: np.ndarray) -> list[np.ndarray]:
    """Return the original sequence and, if it has duplicates, a copy of first occurrences only."""
    unique_kmers = pd.unique(kmers)
    return [kmers] if len(unique_kmers) == len(kmers) else [kmers, unique_kmers]


def pair_variants(one: list, other: list) -> list[tuple]:
    """Pair the corresponding variants of two texts.

    A text without duplicate k-mers uses its single variant as both original and deduplicated.
    """
    if len(one) == len(other) == 1:
        return [(one[0], other[0])]
    return [(one[-1], other[-1]), (one[0], other[0])]


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that duplicates get distinct hashes."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    occurrence_index = np.empty(len(kmers), np.uint64)
    occurrence_index[order] = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    return pd.util.hash_array(kmers + occurrence_index)


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different permutation of well-mixed 64-bit hashes."""
    return pd.util.hash_array(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def compute_signatures(
    labelled: np.ndarray, multipliers: np.ndarray, signature_size: int
) -> np.ndarray:
    """Compute one Order MinHash signature (Marçais et al., 2019) per hash function.

    A signature hashes the `signature_size` labelled k-mers that the function ranks lowest, in text
    order. Two signatures match only if the texts share those k-mers in the same order.
    """
    signature_size = min(signature_size, len(labelled))
    batch_size = max(_HASH_BATCH_SIZE // len(labelled), 1)
    positions = []
    for start in range(0, len(multipliers), batch_size):
        ranks = np.outer(multipliers[start : start + batch_size], labelled)
        positions.append(
            np.sort(np.argpartition(ranks, signature_size - 1)[:, :signature_size])
        )
    signatures = labelled[np.concatenate(positions)] @ _HASH_MULTIPLIER ** np.arange(
        signature_size, dtype=np.uint64
    )
    return (signatures + multipliers).view(np.int64)


def parity_bits(labelled: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each labelled k-mer toggles one bit."""
    n_bits = 1 << max((_PARITY_BITS_PER_KMER * len(labelled) - 1).bit_length(), 6)
    counts = np.bincount(labelled.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1, bitorder="little").tobytes()


def fold_parity_bits(bits: int, n_bytes: int, target_bytes: int) -> int:
    """XOR-fold a parity bitmap, given as an integer, down to `target_bytes`."""
    while n_bytes > target_bytes:
        n_bytes //= 2
        bits = (bits >> 8 * n_bytes) ^ (bits & ((1 << 8 * n_bytes) - 1))
    return bits


def max_gap_fraction(similarity: float) -> float:
    """Return the maximum fraction (inclusive) of a pair's k-mers left unmatched at `similarity`."""
    return (1 - similarity) / (1 + similarity) + 1e-12


def aligns_within(one: np.ndarray, other: np.ndarray, max_gaps: int) -> bool:
    """Return whether the edit distance, using only insertions and deletions, is within `max_gaps`.

    A k-mer missing from the other sequence is a gap in any alignment. The rest are aligned in a
    band around the diagonal, which widens until alignment succeeds or it covers the remaining gap
    budget.
    """
    codes, unique_kmers = pd.factorize(np.concatenate([one, other]))
    sequences = codes[: len(one)], codes[len(one) :]
    is_shared = np.logical_and(
        *(np.bincount(seq, minlength=len(unique_kmers)) for seq in sequences)
    )
    columns, rows = (seq[is_shared[seq]].tolist() for seq in sequences)
    max_gaps -= len(codes) - len(columns) - len(rows)
    if abs(len(columns) - len(rows)) > max_gaps:
        return False
    if columns == rows:
        return True
    band = _STRIP_COLUMNS // 8
    while (
        len(columns) + len(rows) - 2 * _matches_in_band(columns, rows, band) > max_gaps
    ):
        if band >= max_gaps:
            return False
        band = min(8 * band, max_gaps)
    return True


def _matches_in_band(columns: list[int], rows: list[int], band: int) -> int:
    """Count the matches in an alignment at least as good as any within `band` of the diagonal.

    Uses the bit-parallel longest common subsequence algorithm (Hyyrö, 2004). To keep memory usage
    low for long inputs, it processes one strip of columns at a time, over only the rows in the band.
    """
    carries = bytearray(len(rows))
    matches = 0
    for start in range(0, len(columns), _STRIP_COLUMNS):
        strip = columns[start : start + _STRIP_COLUMNS]
        position_masks = {}
        for position, code in enumerate(strip):
            position_masks[code] = position_masks.get(code, 0) | 1 << position
        unmatched = strip_mask = (1 << len(strip)) - 1
        for row in range(
            max(start - band, 0), min(start + len(strip) + band, len(rows))
        ):
            match_bits = unmatched & position_masks.get(rows[row], 0)
            sum_bits = unmatched + match_bits + carries[row]
            carries[row] = sum_bits >> len(strip)
            unmatched = (sum_bits | (unmatched - match_bits)) & strip_mask
        matches += len(strip) - unmatched.bit_count()
    return matches
