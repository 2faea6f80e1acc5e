"""Near-duplicate document clustering with Order MinHash and banded alignment.

Exact duplicates are merged first. Distinct texts with a matching signature share a bucket and form
candidate pairs. A pair is linked if its alignment meets the similarity threshold, and each
connected component is a cluster (a "class" in the output).

A skewed bucket can hold much of the corpus, so its pairs are never fully materialized. Members are
compared in tiles of bounded size, where parity bitmaps prune pairs with no false negatives: each
differing bit implies a k-mer that no alignment can match. The rest are aligned in two passes:

1. Align each text with two promising candidates. This is linear work and merges nearly all near
   duplicates.
2. In buckets that still span several clusters, align every remaining cross-cluster pair. This makes
   the result identical to aligning all candidate pairs.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby, islice, product, repeat
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hearthlake.llm.blocks import rows_to_batches, batches_to_rows, iter_text_blocks
from hearthlake.llm.expressions import short_digest
from hearthlake.llm.order_minhash import (
    aligns_within,
    fold_parity_bits,
    max_gap_fraction,
    generate_hash_multipliers,
    kmer_sequences,
    label_occurrences,
    pair_variants,
    parity_bits,
    kmer_variants,
    compute_signatures,
)
from hearthlake.llm.tables import id_and_text, checkpoint_step, text_or_empty
from hearthlake.operators.components import connected_components
from hearthlake.operators.joins import broadcast_if_small, null_safe_join

# Buckets are split into chunks of about this many texts; a very long text counts as several.
CHUNK_TEXTS = 1024
_KMERS_PER_EXTRA_LOAD = 16_384
# In the first pass, stop scanning a tile for a text once this many candidates are found.
_MAX_LINK_CANDIDATES = 4
_TILE_KEYS = ["bucket", "low_chunk", "high_chunk"]
_CANDIDATE_PAIRS_SCHEMA = pa.schema(
    {"one": pa.int64(), "other": pa.int64(), "least_gaps": pa.float64()}
)


class NearDedupConfig(NamedTuple):
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    A pair at the `similarity` threshold shares at least one of `n_signatures` signatures, each of
    `picks` k-mers, with a probability of about 1 - (1 - similarity ** picks) ** n_signatures
    (0.999997 with the defaults).
    """

    similarity: float = 0.8
    kmer_words: int = 5
    picks: int = 4
    n_signatures: int = 24


def near_duplicate_classes(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns `doc_id`, `class_id` (the cluster's minimum id) and `class_size` (its row count).

    Texts are compared as lowercase words, without truncation. A text shorter than one k-mer only
    matches texts with the same words, and null, empty and blank texts form one cluster. A pair is
    linked if it is at or above the similarity threshold, with or without its repeated k-mers.

    Each input row produces one output row based on its own text, so ids may be duplicated or null;
    `class_id` is null only if no member has an id. Empty input returns no rows. Other columns are
    ignored.
    """
    texts = _with_digest(docs)
    clusters = _cluster_texts(texts, config).select("digest", "class_id", "class_size")
    return null_safe_join(texts.drop("text"), clusters, ["digest"]).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per `near_duplicate_classes` cluster, choosing the lowest id.

    Ties are broken by text digest, then by a hash of the whole row.
    """
    representatives = (
        _cluster_texts(_with_digest(docs), config)
        .where("is_kept")
        .select("doc_id", "digest")
    )
    digest = short_digest(text_or_empty()).alias("digest")
    dedup_key = struct(col("doc_id").cast("bigint").alias("doc_id"), digest)
    keyed_docs = docs.select(struct("*").alias("doc"), dedup_key.alias("identity"))
    # Partial aggregation deduplicates within each task before the shuffle, which the join reuses.
    deduplicated = keyed_docs.groupBy("identity").agg(
        min_by("doc", xxhash64(col("doc").cast("string"))).alias("doc")
    )
    keys_to_keep = representatives.select(struct("doc_id", "digest").alias("identity"))
    return deduplicated.join(keys_to_keep, "identity").select("doc.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    return id_and_text(docs).withColumn("digest", short_digest(col("text")))


def _cluster_texts(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return `digest`, minimum `doc_id`, `class_id`, `class_size` and `is_kept` per unique text."""
    if not 0 < config.similarity <= 1 or min(config[1:]) < 1:
        raise ValueError(
            "similarity must be in (0, 1], and the other settings at least 1"
        )
    nodes = _sketch_distinct_texts(texts, config)
    members = _shared_buckets(nodes)

    def verify(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(pairs, nodes, texts, config)

    candidates = _generate_candidate_pairs(
        _tiles_within_chunks(members), nodes, config, best_only=True
    )
    best_pairs = candidates.groupBy("one", col("one") < col("other")).agg(
        min_by("other", struct("least_gaps", "other")).alias("other")
    )
    vertices = nodes.select("node", "digest", "doc_id", "n_rows")
    grouped_nodes = connected_components(vertices, "node", verify(best_pairs)).drop(
        "component_size"
    )
    grouped_nodes = checkpoint_step(
        grouped_nodes.withColumnRenamed("component", "group")
    )

    groups = grouped_nodes.select("node", "group")
    remaining_pairs = _generate_candidate_pairs(
        _tiles_across_groups(members, groups), nodes, config, best_only=False
    )
    group_edges = verify(remaining_pairs)
    for endpoint in ("one", "other"):
        endpoint_groups = groups.withColumnRenamed("node", endpoint)
        group_edges = (
            group_edges.join(endpoint_groups, endpoint)
            .withColumn(endpoint, col("group"))
            .drop("group")
        )

    # Sort null ids last and use the digest to break ties between rows with the same id.
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    group_stats = grouped_nodes.groupBy("group").agg(
        F.min(sort_key).alias("first"), F.sum("n_rows").alias("n")
    )
    group_stats = checkpoint_step(
        connected_components(group_stats, "group", group_edges)
    )
    clusters = group_stats.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("class_size")
    )
    labels = null_safe_join(
        group_stats.select("group", "component"), clusters, ["component"]
    )
    return null_safe_join(grouped_nodes, labels, ["group"]).select(
        "digest",
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (col("digest") == col("first.digest")).alias("is_kept"),
    )


def _sketch_distinct_texts(texts: DataFrame, config: NearDedupConfig) -> DataFrame:
    """Return one row per distinct text, with a `node` id, `buckets`, `n_kmers` and `parity`.

    The `n_kmers` and `parity` arrays have one entry per k-mer variant of the text.
    """
    multipliers = generate_hash_multipliers(config.n_signatures)

    def compute_buckets(variants: list[np.ndarray]) -> np.ndarray:
        return np.unique(
            [
                compute_signatures(variant, multipliers, config.picks)
                for variant in variants
            ]
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sequences = kmer_sequences(block["text"], config.kmer_words)
            labelled = [
                list(map(label_occurrences, kmer_variants(kmers)))
                for kmers in sequences
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "digest": block["digest"],
                    "n_kmers": [list(map(len, variants)) for variants in labelled],
                    "buckets": list(map(compute_buckets, labelled)),
                    "parity": [
                        list(map(parity_bits, variants)) for variants in labelled
                    ],
                }
            )

    sketch_schema = "n_kmers array<bigint>, buckets array<bigint>, parity array<binary>"
    sketch_aggs = [first(name).alias(name) for name in ("n_kmers", "buckets", "parity")]
    sketches = (
        texts.mapInArrow(
            sketch_batches, f"doc_id bigint, digest binary, {sketch_schema}"
        )
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"), *sketch_aggs)
    )
    return checkpoint_step(sketches.withColumn("node", monotonically_increasing_id()))


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `load` and `bucket_load` for members of non-singleton buckets."""
    load = 1 + floor(col("n_kmers")[0] / _KMERS_PER_EXTRA_LOAD)
    members = nodes.select(
        "node", load.alias("load"), explode("buckets").alias("bucket")
    )
    shared_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("n"), F.sum("load").alias("bucket_load"))
        .where("n > 1")
    )
    return checkpoint_step(
        null_safe_join(members, shared_buckets.drop("n"), ["bucket"])
    )


def _assign_chunk(n_chunks: Column) -> Column:
    """Hash nodes to chunks, salted by bucket so that links within chunks connect large clusters."""
    return pmod(xxhash64("bucket", "node"), n_chunks)


def _tiles_within_chunks(members: DataFrame) -> DataFrame:
    """Assign each member to its own chunk's tile only, as a singleton group."""
    chunk = _assign_chunk(ceil(col("bucket_load") / CHUNK_TEXTS))
    chunk_columns = dict.fromkeys(["chunk", "low_chunk", "high_chunk"], chunk)
    return members.withColumns({**chunk_columns, "group": col("node")})


def _tiles_across_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build tiles that cover each cross-group pair in a bucket exactly once.

    The bucket's largest group gets dedicated chunks, which need not be compared with each other.
    """
    members = checkpoint_step(members.join(groups, "node"))
    largest_groups = (
        members.groupBy("bucket", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "group")).alias("largest"),
            count("*").alias("n_groups"),
        )
        .where("n_groups > 1")
    )
    n_largest_chunks = ceil(col("largest.load") / CHUNK_TEXTS)
    n_other_chunks = ceil((col("bucket_load") - col("largest.load")) / CHUNK_TEXTS)
    in_largest_group = col("group") == col("largest.group")
    chunk = when(
        in_largest_group, n_other_chunks + _assign_chunk(n_largest_chunks)
    ).otherwise(_assign_chunk(n_other_chunks))
    n_tiles = when(in_largest_group, n_other_chunks).otherwise(
        n_other_chunks + n_largest_chunks
    )
    return (
        null_safe_join(members, largest_groups, ["bucket"])
        .withColumn("chunk", chunk)
        .withColumn("met", explode(sequence(expr("0L"), n_tiles - 1)))
        .withColumn("low_chunk", least("chunk", "met"))
        .withColumn("high_chunk", greatest("chunk", "met"))
    )


def _generate_candidate_pairs(
    tiles: DataFrame, nodes: DataFrame, config: NearDedupConfig, best_only: bool
) -> DataFrame:
    """Return the pairs in each tile that pass the parity filter.

    With `best_only`, keep only each member's best link to a lower node id and to a higher one.
    """
    gap_threshold = max_gap_fraction(config.similarity)

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, low, high), rows in groupby(
            batches_to_rows(batches), itemgetter(0, 1, 2)
        ):
            chunks = {low: [], high: []}
            for *_, chunk, node, group, n_kmers, parity in rows:
                bitmaps = (int.from_bytes(bitmap, "little") for bitmap in parity)
                chunks[chunk].append(
                    (node, group, list(zip(n_kmers, bitmaps, map(len, parity))))
                )
            if best_only:
                yield from _select_best_links(chunks[low], gap_threshold)
            else:
                pairs = (
                    combinations(chunks[low], 2)
                    if low == high
                    else product(*chunks.values())
                )
                yield from _filter_candidate_links(pairs, gap_threshold)

    return (
        tiles.join(nodes.select("node", "n_kmers", "parity"), "node")
        .select(*_TILE_KEYS, "chunk", "node", "group", "n_kmers", "parity")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "node")
        .mapInArrow(
            lambda batches: rows_to_batches(
                generate_pairs(batches), _CANDIDATE_PAIRS_SCHEMA
            ),
            from_arrow_schema(_CANDIDATE_PAIRS_SCHEMA),
        )
    )


def _filter_candidate_links(
    pairs: Iterable[tuple], gap_threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield cross-group pairs whose lower bound on the gap fraction is within `gap_threshold`."""
    for (node, group, sketches), (other_node, other_group, other_sketches) in pairs:
        if group == other_group:
            continue
        for (n, bits, size), (m, other_bits, other_size) in pair_variants(
            sketches, other_sketches
        ):
            if abs(n - m) > gap_threshold * (n + m):
                continue
            if size != other_size:
                bits = fold_parity_bits(bits, size, other_size)
                other_bits = fold_parity_bits(other_bits, other_size, size)
            min_gap_fraction = (bits ^ other_bits).bit_count() / (n + m)
            if min_gap_fraction <= gap_threshold:
                yield node, other_node, min_gap_fraction
                break


def _select_best_links(
    members: list[tuple], gap_threshold: float
) -> Iterator[tuple[int, int, float]]:
    """Yield up to two promising links per member: one to a lower node id and one to a higher.

    `members` must be sorted by ascending node id.
    """
    for index, member in enumerate(members):
        for others in (members[:index], members[:index:-1]):
            candidates = islice(
                _filter_candidate_links(zip(repeat(member), others), gap_threshold),
                _MAX_LINK_CANDIDATES,
            )
            if best_link := min(candidates, key=itemgetter(2), default=None):
                yield best_link


def _verify_pairs(
    pairs: DataFrame, nodes: DataFrame, texts: DataFrame, config: NearDedupConfig
) -> DataFrame:
    """Return the (`one`, `other`) pairs whose texts meet the similarity threshold."""
    endpoints = least("one", "other").alias("one"), greatest("one", "other").alias(
        "other"
    )
    pairs = checkpoint_step(pairs.select(*endpoints).distinct())
    if not (n_pairs := pairs.count()):
        return pairs
    node_ids = pairs.select(explode(array("one", "other")).alias("node")).distinct()
    lookup_keys = nodes.select("node", "doc_id", "digest").join(node_ids, "node")
    node_texts = null_safe_join(
        texts, broadcast_if_small(lookup_keys, 2 * n_pairs), ["doc_id", "digest"]
    )
    node_texts = checkpoint_step(
        node_texts.select("node", "text").dropDuplicates(["node"])
    )
    gap_threshold = max_gap_fraction(config.similarity)

    def is_similar(left_kmers: np.ndarray, right_kmers: np.ndarray) -> bool:
        return any(
            aligns_within(left, right, int(gap_threshold * (len(left) + len(right))))
            for left, right in pair_variants(
                kmer_variants(left_kmers), kmer_variants(right_kmers)
            )
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sequences = (
                kmer_sequences(block[column], config.kmer_words)
                for column in ("text", "twin")
            )
            yield block.select(["one", "other"]).filter(
                np.array(list(map(is_similar, *sequences)))
            )

    with_left_text = null_safe_join(pairs, node_texts.toDF("one", "text"), ["one"])
    with_both_texts = null_safe_join(
        with_left_text, node_texts.toDF("other", "twin"), ["other"]
    )
    return with_both_texts.mapInArrow(verify_batches, "one bigint, other bigint")
