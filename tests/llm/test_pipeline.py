"""End-to-end tests for the corpus pipeline on a synthetic corpus with injected test cases."""

from collections import Counter

import pytest

import corpus_pipeline
from hearthlake.llm.bpe import decode_documents
from hearthlake.llm.tables import read_table, checkpoint_step
from hearthlake.session import create_local_dataframe
from tests.llm.corpus import random_text, with_clashing_columns, words
from tests.llm.test_toxicity import make_toxic_text

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
FOOTER = "Subscribe to our newsletter"


def write_tables(spark, data_dir, texts, labels):
    sources = ["web"] * 7 + ["books", "news", None]
    rows = [(i, text, None, sources[n % 10], None) for n, (i, text) in enumerate(texts)]
    docs = with_clashing_columns(create_local_dataframe(spark, rows, DOCS_SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    texts = [
        (n, make_toxic_text(n) if n % 5 == 0 else f"{random_text(n, 200)}\n{FOOTER}")
        for n in range(400)
    ]
    texts += [
        (400, " ".join([*words(1, 199), "changed"])),
        (401, None),
        (402, ""),
        (403, FOOTER),
    ]
    texts += [(None, random_text(404, 50)), texts[2], (405, random_text(405, 100_000))]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), texts, labels)
    outputs = {"documents": read_table(spark, data_dir, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = checkpoint_step(
            stage(spark, list(outputs.values())[-1], data_dir)
        )
    return outputs


def get_dropped_ids(results, from_stage, to_stage):
    counts = [
        Counter(row.doc_id for row in results[name].collect())
        for name in (from_stage, to_stage)
    ]
    assert not counts[1] - counts[0]
    return sorted((counts[0] - counts[1]).elements(), key=str)


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        df.dtypes == results["documents"].dtypes for df in [*results.values()][:-1]
    )


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert set(get_dropped_ids(results, "documents", "toxicity")) == set(
        range(0, 400, 5)
    )


def test_line_dedup_keeps_footer_once_and_updates_n_chars(results):
    assert get_dropped_ids(results, "toxicity", "line_dedup") == []
    rows = results["line_dedup"].collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [1]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_near_dedup_keeps_one_document_per_cluster(results):
    assert get_dropped_ids(results, "line_dedup", "near_dedup") == [2, 400, 402, 403]


def test_mixing_downsamples_only_largest_source(results):
    before, after = (
        Counter(row.source for row in results[name].collect())
        for name in ("near_dedup", "mixing")
    )
    assert set(before - after) == {"web"} and not after - before


def test_tokens_decode_to_mixed_documents_in_order(spark, results, ranks):
    files = sorted(results["mixing"].inputFiles())
    mixed = [
        (row.doc_id, row.text)
        for file in files
        for row in spark.read.parquet(file).collect()
    ]
    decoded = (
        decode_documents(results["tokenization"], ranks)
        .orderBy("reading_order")
        .collect()
    )
    assert [(row.doc_id, row.decoded.decode()) for row in decoded] == mixed


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert result.isEmpty() and "ids" in result.columns
