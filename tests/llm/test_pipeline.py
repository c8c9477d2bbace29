"""Tests for the corpus pipeline: stage by stage on handcrafted rows, and end to end on the sample data."""

import pytest

import corpus_pipeline
from tests.helpers import rows
from tests.llm.corpus import create_documents_with_ids
from threadtone.llm.queries import read_table
from threadtone.scratch import materialize


@pytest.fixture(scope="module")
def good_texts(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "documents").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    high_quality_df = labelled_df.filter(
        "quality = 1 AND n_chars > 3000 AND text NOT RLIKE '[0-9]'"
    )
    return [row["text"] for row in high_quality_df.orderBy("doc_id").take(3)]


def test_each_stage_produces_expected_rows(spark, sample_dir, good_texts):
    first, second, third = good_texts
    # The low-quality text and the password are synthetic test data.
    low_quality_text = first.replace(" ", "$$$ ")
    text_with_secret = third + " password=hunter22"
    input_rows = [
        (1, first),
        (1, first),
        (2, None),
        (3, ""),
        (4, "123 " * 60),
        (5, first[:100]),
        (6, low_quality_text),
    ]
    input_rows += [
        (7, second),
        (8, second.replace(" ", "  ")),
        (9, text_with_secret),
        (10, first * 100),
        (None, second),
    ]
    docs = create_documents_with_ids(spark, input_rows).selectExpr(
        "*", "'x' AS score", "'y' AS kept", "'z' AS spans", "0 AS fingerprint"
    )

    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])
    assert doc_ids_by_stage == [
        [None, 1, 1, 5, 6, 7, 8, 9, 10],
        [None, 1, 1, 7, 8, 9],
        [1, 7, 9],
        [1, 7, 9],
    ]
    expected = [(1, first), (7, second), (9, third + " [SECRET]")]
    assert rows(docs, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert rows(pieces_df.filter("start = 0"), "doc_id") == [(1,), (7,), (9,)]


def test_empty_tables_produce_no_pieces(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_most_sample_documents_and_excludes_low_quality(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir).filter("start = 0")
    assert packed_df.count() > 0.6 * read_table(spark, sample_dir, "documents").count()
    assert (
        packed_df.join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("quality = 0")
        .count()
        == 0
    )
