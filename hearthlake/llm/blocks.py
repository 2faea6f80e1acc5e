"""Arrow helpers for splitting text into size-bounded blocks and tokenizing it into word arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20


def split_into_blocks(
    rows: pa.Array | pa.RecordBatch, row_sizes: np.ndarray
) -> Iterator:
    """Yield slices of about `BLOCK_BYTES`, given each row's size in bytes."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(row_sizes)[:-1] // BLOCK_BYTES)) + 1
    )
    for start, end in pairwise([0, *boundaries, len(rows)]):
        yield rows.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `BLOCK_BYTES` of `text` each."""
    for batch in filter(len, batches):
        yield from split_into_blocks(batch, pc.binary_length(batch["text"]).to_numpy())


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches of about `BLOCK_BYTES`."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(
            len(value) if isinstance(value, bytes) else 32 for value in row
        )
        if buffer_bytes >= BLOCK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_pylist()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    The words of text i are `distinct[codes[offsets[i]:offsets[i + 1]]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Map each text's words, in order, to `values`, which has one entry per distinct word."""
        return np.split(values[self.codes], self.offsets[1:-1])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace into lowercase words."""
    token_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)
