"""Byte-level BPE tokenization using a global shuffle of distinct pre-tokens (words).

Merges never cross pre-token boundaries, so each distinct pre-token only needs to be encoded once.
Texts are exploded into pre-tokens with positions, each distinct pre-token is shuffled to a single
shard for encoding, and the ids are joined back and ordered by position (see `lookup`). Decoding
looks ids up in a token-bytes table, which is only vocabulary-sized and is therefore broadcast.
"""

import base64
import os
import pickle
import re
import sys
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from hearthlake.llm.blocks import split_into_blocks, hash_strings, lengths_to_offsets
from hearthlake.llm.lookup import (
    assign_shards,
    pack_integers,
    run_lookup,
    unpack_integers,
)
from hearthlake.llm.tables import text_or_empty

# Pre-tokenization pattern and rank file name for the public 50k byte-level vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Word terminator in serialized word lists. This byte never occurs in valid UTF-8.
_WORD_END = b"\xff"
_BYTES_PER_JOINED_ID = 16


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a `.tiktoken` rank file, defaulting to the 50k vocabulary in `$TOKENIZER_DIR`."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as lines:
        entries = filter(None, map(bytes.split, lines))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    carry: Sequence[str] = ("doc_id",),
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Tokenize documents, returning the `carry` columns, `n_tokens` and `ids` that match tiktoken.

    No special tokens are used. Each input row produces one output row, so document ids may be null
    or duplicated, and empty input produces empty output. Null or empty text produces an empty `ids`
    array, and long text is never truncated. The pass-through columns in `carry` must be sortable;
    all other input columns are dropped.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    if {"text", "n_tokens", "ids"} & {name.lower() for name in carry}:
        raise ValueError("rename text, n_tokens or ids in order to carry them")
    input_df = docs.select(*carry, text_or_empty().alias("text"))
    token_schema = StructType.fromDDL("n_tokens bigint, ids array<int>")
    lookup = _PreTokenLookup(
        docs.sparkSession.sparkContext.broadcast(ranks), _pre_tokenizer(pattern)
    )
    return run_lookup(
        input_df, lookup, StructType([*input_df.drop("text").schema, *token_schema])
    )


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each row's `ids` to bytes, adding or replacing the `decoded` column.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id,
    decodes to null.
    """
    id_to_token = dict(zip(ranks.values(), ranks))
    token_bytes = pa.array(
        map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
    )
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(token_bytes)

    def decode_block(id_lists: pa.Array) -> pa.Array:
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values[offsets[0] : offsets[-1]]
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(broadcast_vocab.value))
        )
        tokens = broadcast_vocab.value.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        blocks = split_into_blocks(
            id_lists, _BYTES_PER_JOINED_ID * np.diff(id_lists.offsets).astype(int)
        )
        return pa.concat_arrays(list(map(decode_block, blocks)))

    return encoded.withColumn("decoded", decode("ids"))


class _PreTokenLookup:
    """Sharded lookup that encodes each distinct pre-token in the corpus once."""

    def __init__(self, ranks: Broadcast, pre_tokenize: Callable[[str], list[str]]):
        self.ranks = ranks
        self.pre_tokenize = pre_tokenize
        self.word_end = max(ranks.value.values()) + 1

    def ask(
        self, block: pa.RecordBatch, n_shards: int
    ) -> tuple[bytes, dict[int, bytes]]:
        doc_words = [
            pa.array(self.pre_tokenize(text.as_py()), pa.string())
            for text in block["text"]
        ]
        words = pa.concat_arrays(doc_words).dictionary_encode()
        shards, positions = assign_shards(hash_strings(words.dictionary), n_shards)
        distinct_words = words.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        requests = {
            shard: zstandard.compress(_WORD_END.join([*distinct_words[indices], b""]))
            for shard, indices in shards.items()
        }
        # Copy the rows, since pickling a slice would include the buffers of its entire batch.
        passthrough = block.drop_columns("text").take(np.arange(len(block)))
        packed_positions = pack_integers(positions[words.indices.to_numpy()])
        return (
            pickle.dumps(
                (
                    passthrough,
                    lengths_to_offsets(list(map(len, doc_words))),
                    packed_positions,
                )
            ),
            requests,
        )

    def open_shard(self, requests: Iterator[bytes]) -> Callable[[bytes], bytes]:
        def unpack_words(request: bytes) -> list[bytes]:
            return zstandard.decompress(request).split(_WORD_END)[:-1]

        encode = _encoding(r"(?s).+", self.ranks.value).encode_ordinary
        ids_by_word = dict.fromkeys(chain.from_iterable(map(unpack_words, requests)))
        for word in ids_by_word:
            ids_by_word[word] = array(
                "I", [*encode(word.decode()), self.word_end]
            ).tobytes()
        return lambda request: zstandard.compress(
            np.frombuffer(
                b"".join(map(ids_by_word.get, unpack_words(request))), np.uint32
            )
            .astype(np.min_scalar_type(self.word_end))
            .tobytes()
        )

    def finish(self, block_state: bytes, responses: list[bytes]) -> pa.RecordBatch:
        passthrough, word_offsets, packed_positions = pickle.loads(block_state)
        stream = b"".join(map(zstandard.decompress, responses))
        stream = np.frombuffer(stream, np.min_scalar_type(self.word_end))
        is_end = stream == self.word_end
        lengths = np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        ids_by_word = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), stream[~is_end].astype(np.int32)
        )
        encoded_words = ids_by_word.take(unpack_integers(packed_positions))
        token_offsets = encoded_words.offsets.to_numpy()[word_offsets].astype(np.int64)
        ids = pa.ListArray.from_arrays(token_offsets, encoded_words.values)
        return passthrough.append_column(
            "n_tokens", np.diff(token_offsets)
        ).append_column("ids", ids)


def _encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _pre_tokenizer(pattern: str) -> Callable[[str], list[str]]:
    """Build a pre-tokenizer that matches tiktoken even if `regex` uses a different Unicode version.

    In the rare case that a text contains a letter or digit recognized by only one library, it
    falls back to a slower pattern that lists tiktoken's two character classes explicitly.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    fallback_pattern, mismatched_chars = pattern, set()
    for category in (r"\p{L}", r"\p{N}"):
        members = set(
            bytes(_encoding(category, byte_ranks).encode_ordinary(all_chars)).decode()
        )
        mismatched_chars |= members.symmetric_difference(
            regex.findall(category, all_chars)
        )
        fallback_pattern = fallback_pattern.replace(category, _character_class(members))
    default_regex = regex.compile(pattern)
    mismatch_regex = (
        re.compile(_character_class(mismatched_chars)) if mismatched_chars else None
    )

    def pre_tokenize(text: str) -> list[str]:
        if (
            mismatch_regex
            and not text.isascii()
            and mismatch_regex.search("".join(set(text)))
        ):
            return regex.findall(fallback_pattern, text, flags=regex.VERSION1)
        return default_regex.findall(text)

    return pre_tokenize


def _character_class(characters: set[str]) -> str:
    """Build a regex character class that matches any of the given characters."""
    indexed_codepoints = enumerate(sorted(map(ord, characters)))
    runs = (
        list(run)
        for _, run in groupby(indexed_codepoints, lambda entry: entry[1] - entry[0])
    )
    return "[" + "".join(rf"\U{run[0][1]:08x}-\U{run[-1][1]:08x}" for run in runs) + "]"
