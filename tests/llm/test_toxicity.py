"""Test compression-based toxicity scoring, using nonsense words as synthetic insults."""

import random

import pytest

from hearthlake.llm.queries import toxicity_scores
from hearthlake.llm.tables import training_labels
from hearthlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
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

INSULTS = ["gruxwit", "pfoozle", "zwych", "quagwhiffer", "jövxü"]
LABELS_SCHEMA = "doc_id bigint, label int"


def make_toxic_text(seed, word_count=100):
    tokens = words(seed, word_count)
    rng = random.Random(seed)
    for position in rng.sample(range(word_count), 3):
        tokens[position] = rng.choice(INSULTS)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 5 == 0 else random_text(n, 100) for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (999, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    return fit_toxicity(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA))


def test_detects_toxic_passages_at_any_position(spark, model):
    long_text = random_text(1000, 200_000)
    cases = [
        (1, make_toxic_text(1001), 1),
        (1, make_toxic_text(1001), 1),
        (2, make_toxic_text(1002).upper().replace(" ", "!! "), 1),
        (3, f"{long_text} {make_toxic_text(1003)}", 1),
        (None, make_toxic_text(1004), 1),
        (4, long_text, 0),
        (4, random_text(1005, 100), 0),
        (5, None, 0),
        (6, "", 0),
        (7, "?!" * 50_000 + "x" * 100_000, 0),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    scores = score_toxicity(docs, model)
    assert_same_rows(
        scores.selectExpr("doc_id", "predicted", "score BETWEEN 0 AND 1"),
        [(doc_id, label, True) for doc_id, _, label in cases],
    )
    non_toxic_docs = documents(spark, [case[:2] for case in cases if not case[2]])
    assert_same_rows(drop_toxic(docs, model), with_clashing_columns(non_toxic_docs))


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_empty_or_single_class_labels_flag_no_documents(spark, labels):
    docs = documents(spark, [make_toxic_text(1), random_text(2, 50), None])
    degenerate_model = fit_toxicity(
        docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        score_toxicity(docs, degenerate_model).select("predicted"), [(0,)] * 3
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert score_toxicity(
        docs, fit_toxicity(docs, create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()


def test_training_excludes_held_out_null_and_conflicting_labels(spark):
    # Of these IDs, only 6 is in the held-out split.
    rows = [(5, 1), (5, 1), (6, 1), (7, None), (8, 0), (8, 1), (9, 0), (None, 1)]
    labels = create_local_dataframe(spark, rows, "doc_id bigint, toxic int")
    assert_same_rows(training_labels(labels, "toxic"), [(5, 1), (9, 0)])


def test_auc_and_accuracy_on_held_out_sample_documents(spark, large_sample_dir):
    scores = held_out(toxicity_scores(spark, large_sample_dir), large_sample_dir)
    assert scores.held_out.all()
    assert area_under_curve(scores.score, scores.toxic) > 0.95
    assert (scores.predicted == scores.toxic).mean() > 0.97
