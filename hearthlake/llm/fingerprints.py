"""Merkle tree document fingerprints, built with native DataFrame functions.

    document -> sections -> paragraphs -> sentences

A node's hash is the SHA-256 of a one-letter level prefix and its child hashes (or its text, for a
sentence). Equal root hashes imply equal texts, and an edit only affects its ancestor nodes.

Paragraphs are split on line feeds. A section ends after an empty paragraph or one whose hash
starts with 0 or 1. These boundaries are content-defined rather than positional, so inserting a
paragraph leaves other sections unchanged, and text without blank lines still splits into sections.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from hearthlake.llm.expressions import array_sum, let
from hearthlake.llm.tables import id_and_text, checkpoint_step

# Sentences retain punctuation and whitespace, so concatenating them reproduces the paragraph.
_SENTENCE = r"(?s)(?=.)[^.!?]*+[.!?]*+"


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree for a text of any length. Null or empty text is one empty paragraph.

    Returns a struct of `hash` and `sections`. A section has `hash`, `n_chars`, `first_paragraph`
    and `paragraphs`; a paragraph has `hash`, `n_chars` and `sentences`; a sentence has `hash` and
    `n_chars`. A section's `n_chars` includes a line feed after each paragraph.
    """
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _hash_children("D", sections), sections.alias("sections")
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `fingerprint` (hex root hash) and `sections` (subtrees) per document.

    Produces one row per input row, so ids may be null or duplicated. Null and empty texts have the
    same fingerprint. Empty input returns no rows. Other columns are ignored.
    """
    trees = id_and_text(docs).select("doc_id", inline(array(merkle_tree(col("text")))))
    return trees.withColumnRenamed("hash", "fingerprint")


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two trees' leaves, weighted by character count.

    Equal root hashes score 1. Sentence order and duplicates are ignored; compare root hashes to
    detect those.
    """

    def get_leaf_keys(root: Column) -> Column:
        sentences = flatten(flatten(root["sections"]["paragraphs"])["sentences"])
        # String keys are compared through a hash set; structs would be compared pairwise.
        return transform(
            sentences, lambda leaf: concat_ws(":", leaf.n_chars, leaf.hash)
        )

    def sum_chars(keys: Column) -> Column:
        return array_sum(keys, lambda key: substring_index(key, ":", 1).cast("bigint"))

    def compute_jaccard(pair: Column) -> Column:
        intersection = array_intersect(pair[0], pair[1])
        union = array_union(pair[0], pair[1])
        return coalesce(try_divide(sum_chars(intersection), sum_chars(union)), lit(0.0))

    similarity = let(array(get_leaf_keys(tree), get_leaf_keys(other)), compute_jaccard)
    return when(tree["hash"] == other["hash"], 1.0).otherwise(similarity)


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null for equal trees.

    Only the first differing section is traversed.
    """

    def find_first_mismatch(nodes: Column, other_nodes: Column) -> Column:
        matches = zip_with(
            nodes["hash"], other_nodes["hash"], lambda x, y: x.eqNullSafe(y)
        )
        return (array_position(matches, False) - 1).cast("int")

    def find_changed_paragraph(index: Column) -> Column:
        left = get(tree["sections"], index)
        right = get(other["sections"], index)
        offset = coalesce(
            find_first_mismatch(left.paragraphs, right.paragraphs), lit(0)
        )
        return coalesce(left.first_paragraph, right.first_paragraph) + offset

    section_index = find_first_mismatch(tree["sections"], other["sections"])
    return when(
        tree["hash"] != other["hash"], let(section_index, find_changed_paragraph)
    )


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute the paragraph-level diff of two `fingerprint_documents` outputs, by `doc_id`.

    Documents and sections with matching hashes are skipped. Returns `doc_id`, `change` (`removed`
    or `added`), and the paragraph's index and span in the version that contains it: `paragraph`,
    `start` and `end`. Spans are zero-based code point offsets with an exclusive end.

    Moved paragraphs are not reported. A document present on only one side is reported as entirely
    added or removed. Duplicate rows count once. Rows with a null id cannot be matched and are
    ignored.
    """

    def select_trees(trees: DataFrame) -> DataFrame:
        return trees.select("doc_id", "fingerprint", "sections").dropna(subset="doc_id")

    def explode_changed_documents(trees: DataFrame, other: DataFrame) -> DataFrame:
        keys = ["doc_id", "fingerprint"]
        changed = (
            select_trees(trees)
            .join(select_trees(other), keys, "left_anti")
            .dropDuplicates(keys)
        )
        running_total = F.sum("n_chars").over(
            Window.partitionBy(keys).orderBy("first_paragraph")
        )
        sections = changed.select(*keys, inline("sections"))
        return checkpoint_step(
            sections.withColumn("section_start", running_total - col("n_chars"))
        )

    def explode_changed_sections(sections: DataFrame, other: DataFrame) -> DataFrame:
        keys = ["doc_id", "fingerprint", "first_paragraph", "section_start"]
        exploded = sections.join(other, ["doc_id", "hash"], "left_anti").select(
            *keys, posexplode("paragraphs").alias("index", "node")
        )
        size = col("node.n_chars")
        running_total = F.sum(size + 1).over(Window.partitionBy(keys).orderBy("index"))
        end = col("section_start") + running_total - 1
        paragraph_index = col("first_paragraph") + col("index")
        spans = (
            paragraph_index.alias("paragraph"),
            (end - size).alias("start"),
            end.alias("end"),
        )
        return checkpoint_step(exploded.select("doc_id", "node.hash", *spans))

    def label_unmatched(
        paragraphs: DataFrame, other: DataFrame, change: str
    ) -> DataFrame:
        unmatched = paragraphs.join(other, ["doc_id", "hash"], "left_anti")
        label = lit(change).alias("change")
        return unmatched.select("doc_id", label, "paragraph", "start", "end")

    old = explode_changed_documents(before, after)
    new = explode_changed_documents(after, before)
    old, new = explode_changed_sections(old, new), explode_changed_sections(new, old)
    return label_unmatched(old, new, "removed").unionByName(
        label_unmatched(new, old, "added")
    )


def _hash(level: str, content: Column) -> Column:
    return sha2(concat(lit(level), content), 256).alias("hash")


def _hash_children(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _build_paragraph_node(text: Column) -> Column:
    leaves = transform(
        regexp_extract_all(text, lit(_SENTENCE), 0),
        lambda sentence: struct(
            _hash("L", sentence), length(sentence).alias("n_chars")
        ),
    )
    return let(
        leaves,
        lambda nodes: struct(
            _hash_children("P", nodes),
            length(text).alias("n_chars"),
            nodes.alias("sentences"),
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def get_section_end(node: Column, index: Column) -> Column:
        is_last = index == F.size(paragraphs) - 1
        return when(is_last | (node.n_chars == 0) | (node.hash < "2"), index + 1)

    def build_section(start: Column, end: Column) -> Column:
        return let(
            F.slice(paragraphs, start + 1, end - start),
            lambda nodes: struct(
                _hash_children("S", nodes),
                array_sum(nodes, lambda node: node.n_chars + 1).alias("n_chars"),
                start.alias("first_paragraph"),
                nodes.alias("paragraphs"),
            ),
        )

    return let(
        F.filter(transform(paragraphs, get_section_end), lambda end: end.isNotNull()),
        lambda ends: transform(
            ends, lambda end, i: build_section(coalesce(get(ends, i - 1), lit(0)), end)
        ),
    )
