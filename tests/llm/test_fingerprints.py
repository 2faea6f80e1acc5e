"""Tests for Merkle fingerprints against a hashlib reference implementation."""

import re

from pyspark.sql.functions import col

from hearthlake.llm.fingerprints import (
    fingerprint_documents,
    first_changed_paragraph,
    tree_similarity,
    diff_paragraphs,
    merkle_tree,
)
from hearthlake.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    assert_native,
    documents,
    random_text,
    sha256,
    with_clashing_columns,
)

PARAGRAPHS = [
    f"{random_text(seed, 6)}. Café {random_text(-seed, 3)}!" for seed in range(1, 61)
]


def root_of(text):
    sections, section = [], ""
    for paragraph in (text or "").split("\n"):
        sentences = filter(None, re.findall(r"[^.!?]*[.!?]*", paragraph))
        paragraph_hash = sha256(
            "P" + "".join(sha256("L" + sentence) for sentence in sentences)
        )
        section += paragraph_hash
        if not paragraph or paragraph_hash[0] in "01":
            sections, section = [*sections, section], ""
    return sha256(
        "D"
        + "".join(sha256("S" + hashes) for hashes in filter(None, [*sections, section]))
    )


def test_root_hashes_match_iff_texts_match(spark):
    texts = [None, "", "\n", "\n\n", "a", "a\n", "a.b", "a.\nb", "a\r\n...?!"]
    texts.append("\n".join(PARAGRAPHS))
    rows = [*enumerate(texts), (None, "a"), (4, "a"), (4, "b")]
    result = fingerprint_documents(with_clashing_columns(documents(spark, rows)))
    assert_native(result)
    assert_same_rows(result.drop("sections"), [(i, root_of(text)) for i, text in rows])
    assert len(set(map(root_of, texts))) == len(texts) - 1


def test_tree_similarity_and_first_changed_paragraph(spark):
    long_text = "\n".join(f"Paragraph {number:05d}." for number in range(40_000))
    cases = [
        ("One. Two.", "One. Two.", 1.0, None),
        (None, "", 1.0, None),
        ("", "\n", 0.0, 1),
        ("One. Two.", "", 0.0, 0),
        ("One. Two.", "One. Six.", 4 / 14, 0),
        ("One.\nTwo.", "Two.\nOne.", 1.0, 0),
        ("One.\nTwo.", "One.\nTwo.\nSix.", 8 / 12, 2),
        (long_text, long_text.replace("39998", "other"), 39_999 / 40_001, 39_998),
    ]
    pairs = create_local_dataframe(
        spark,
        [(n, *case[:2]) for n, case in enumerate(cases)],
        "n int, one string, other string",
    )
    trees = pairs.withColumns(
        {name: merkle_tree(col(name)) for name in ("one", "other")}
    )
    left, right = col("one"), col("other")
    result = trees.select(
        "n", tree_similarity(left, right), first_changed_paragraph(left, right)
    )
    assert_same_rows(result, [(n, *case[2:]) for n, case in enumerate(cases)])


def test_diff_locates_added_and_removed_paragraphs(spark):
    edited = [
        *PARAGRAPHS[:3],
        "Inserted.",
        *PARAGRAPHS[3:50],
        "Rewritten.",
        *PARAGRAPHS[51:],
    ]
    old = "\n".join(PARAGRAPHS)
    new = "\n".join(edited)
    before = documents(
        spark, [(1, old), (1, old), (2, old), (3, "Gone."), (None, "No id.")]
    )
    after = documents(spark, [(1, new), (2, old)])

    def find_span(text, paragraph):
        return text.index(paragraph), text.index(paragraph) + len(paragraph)

    assert_same_rows(
        diff_paragraphs(fingerprint_documents(before), fingerprint_documents(after)),
        [
            (1, "added", 3, *find_span(new, "Inserted.")),
            (1, "added", 51, *find_span(new, "Rewritten.")),
            (1, "removed", 50, *find_span(old, PARAGRAPHS[50])),
            (3, "removed", 0, 0, 5),
        ],
    )


def test_insertion_preserves_other_section_hashes(spark):
    texts = ["\n".join(PARAGRAPHS), "\n".join(["Inserted.", *PARAGRAPHS])]
    trees = fingerprint_documents(documents(spark, texts)).orderBy("doc_id").collect()
    before, after = ({section.hash for section in tree.sections} for tree in trees)
    assert len(before) > 3 and len(before - after) <= 1


def test_empty_input_returns_no_rows(spark):
    trees = fingerprint_documents(documents(spark, []))
    assert trees.isEmpty() and diff_paragraphs(trees, trees).isEmpty()
