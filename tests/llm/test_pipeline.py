"""Test that each pipeline stage removes the data it targets and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from formleaf import workspace
from tests.llm.corpora import (
    FOREIGN_TEXTS,
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    make_corpus,
    generate_text,
)

PASSAGE = generate_text("passage", 60)
SYNTHETIC_TEXTS = {
    1: generate_text(1, 120_000),
    2: "1234 5678 !!!",
    3: None,
    4: generate_text(4, 200),
    5: generate_text(4, 200).upper(),
    6: generate_text(6, 3000),
    7: generate_text(6, 3000) + " with another ending",
    8: f"{generate_text(8, 100)} {PASSAGE}",
    9: f"{PASSAGE}\n{generate_text(9, 100)}",
    10: PASSAGE,
}


def make_documents(spark, rows):
    metadata_exprs = (
        "'en' AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    return make_corpus(spark, rows).selectExpr("*", *metadata_exprs)


def run_stages(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        docs = workspace.pin(stage(spark, docs, ""))
        yield docs


def test_each_stage_removes_expected_documents(spark):
    docs = make_documents(spark, SYNTHETIC_TEXTS.items())
    *cleaned_dfs, packed_df = run_stages(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in cleaned_dfs)
    assert [sorted(row.doc_id for row in df.collect()) for df in cleaned_dfs] == [
        [1, 4, 5, 6, 7, 8, 9, 10],
        [1, 5, 6, 7, 8, 9, 10],
        [1, 5, 6, 8, 9, 10],
        [1, 5, 6, 8, 9],
    ]
    for row in cleaned_dfs[-1].collect():
        text = generate_text(9, 100) if row.doc_id == 9 else SYNTHETIC_TEXTS[row.doc_id]
        assert row[1:] == (text, "en", "web", len(text))
    assert {row.doc_id for row in packed_df.collect()} == {1, 5, 6, 8, 9}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    conflicting_columns = "score", "kept", "fingerprint", "n_words", "length"
    docs = add_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS), *conflicting_columns
    )
    *_, cleaned_df, packed_df = run_stages(spark, docs)
    assert cleaned_df.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in packed_df.collect()) == [0, 4, 5, 7, 7]


def test_language_filter_drops_only_unlabelled_languages(spark, given_dir):
    source_df = spark.read.parquet(f"{given_dir}/documents.parquet")
    docs = source_df.unionByName(
        make_corpus(spark, zip((-1, -2), FOREIGN_TEXTS)), allowMissingColumns=True
    )
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * source_df.count()


def test_passage_deduplication_adds_no_columns(spark):
    docs = make_corpus(spark, [(1, PASSAGE), (2, f"{PASSAGE} and more")])
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert sorted(deduplicated_df.collect()) == [(1, PASSAGE), (2, "and more")]


def test_empty_input_returns_no_rows_and_leaves_no_intermediate_output(
    spark, tmp_path, monkeypatch
):
    column_types = {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "n_chars": "int64",
    }
    pq.write_table(
        pa.schema(column_types).empty_table(), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(workspace, "shared_root", lambda _: f"{tmp_path}/shared")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(list((tmp_path / "shared").iterdir())) == 1
