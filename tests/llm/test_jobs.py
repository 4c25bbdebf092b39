"""Tests for the built-in corpus jobs and the pipeline on sample, edge-case and empty tables."""

import pandas as pd
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

import corpus_pipeline
from lumenfold.llm import queries, queries_sql
from lumenfold.llm.language_id import fit_language_model
from lumenfold.sources.tables import read_table
from tests.helpers import assert_same_rows, read_pandas, run_sql, to_sorted_pandas
from tests.llm.samples import replace_random_words

JOB_INPUT_TABLES = {
    queries.document_shards: "documents",
    queries.repeated_passages: "documents",
    queries.document_languages: "documents",
    queries.url_verdicts: "pages",
    queries.archived_pages: "pages",
    queries.embedding_duplicates: "embeddings",
    queries.packed_pieces: "documents",
    queries.benchmark_overlap: "documents",
    queries.near_duplicate_groups: "documents",
    queries.document_tokens: "documents",
    queries.infilled_documents: "documents",
    queries.source_mix: "documents",
}
REFERENCE_SQL = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_WITHOUT_ALIASES_SQL,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, sample_dir, odd_corpus, job):
    for data_dir in (sample_dir, odd_corpus):
        assert_same_rows(job(spark, data_dir), run_sql(REFERENCE_SQL[job], data_dir))


@pytest.mark.parametrize("job", JOB_INPUT_TABLES)
def test_job_returns_one_result_per_row_on_edge_case_and_empty_input(
    spark, odd_corpus, empty_corpus, job
):
    actual = job(spark, odd_corpus)
    if "start" in actual.columns:
        actual = actual.where("start = 0")
    input_ids = read_table(spark, odd_corpus, JOB_INPUT_TABLES[job]).select(
        actual.columns[0]
    )
    assert_same_rows(actual.toArrow().select([0]), input_ids)
    assert job(spark, empty_corpus).collect() == []


def test_each_stage_removes_expected_injected_content(
    spark, odd_corpus, tmp_path, encode
):
    docs = read_pandas(odd_corpus, "documents")
    benchmark = read_pandas(odd_corpus, "benchmark")
    english_words = (
        docs.text[(docs.lang == "en") & (docs.doc_id < 1000)]
        .str.split()
        .explode()
        .dropna()
    )
    unique_texts = [
        " ".join(english_words.sample(200, random_state=seed)) for seed in range(6)
    ]
    question = max(benchmark.text.dropna(), key=len)
    # Synthetic documents built from the vocabulary of the existing ones.
    injected = {
        -10: f"{unique_texts[5]}:{question}",
        -9: f"{unique_texts[0]};{question}",
        -8: unique_texts[1],
        -7: unique_texts[1],
        -6: replace_random_words(unique_texts[1], 2, 0),
        -5: f"{unique_texts[2]}|{unique_texts[3]}",
        -4: f"{unique_texts[4]}#{unique_texts[3]}",
        -3: "12 345 - 678",
        -2: " ".join(english_words.sample(100_000, replace=True, random_state=0)),
    }
    for doc_id, text in injected.items():
        docs.loc[len(docs)] = {
            **docs.iloc[0],
            "doc_id": doc_id,
            "text": text,
            "n_chars": len(text),
        }
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    benchmark.to_parquet(tmp_path / "benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    trimmed_texts = {-4: f"{unique_texts[4]}#", -9: f"{unique_texts[0]};"}
    expected_changes = [
        {-3: None},
        {-7: None, -6: None},
        trimmed_texts,
        {-10: None, -9: None},
    ]
    for (name, _), change in zip(corpus_pipeline.STAGES, expected_changes):
        injected = {
            doc_id: text for doc_id, text in (injected | change).items() if text
        }
        stage_output = to_sorted_pandas(spark.read.parquet(f"{tmp_path}/out/{name}"))
        assert list(stage_output) == list(docs) and set(stage_output.score) == set(
            stage_output.spans
        ) == {"mine"}
        injected_rows = stage_output[stage_output.doc_id < 0]
        assert dict(zip(injected_rows.doc_id, injected_rows.text)) == injected
        assert list(injected_rows.n_chars) == list(injected_rows.text.str.len())
    n_tokens = sum(len(encode(text)) + 1 for text in stage_output.text)
    assert pieces.agg(F.sum("length"), F.sum(F.length("ids"))).first() == (
        n_tokens,
        4 * n_tokens,
    )


def test_unlabelled_corpus_requires_saved_model(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    docs = read_table(spark, sample_dir, "documents")
    model_path = f"{tmp_path}/model.json"
    docs.withColumn("lang", F.expr("string(NULL)")).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    read_pandas(sample_dir, "benchmark").to_parquet(tmp_path / "benchmark.parquet")
    with pytest.raises(ValueError, match="No language"):
        corpus_pipeline.run(spark, str(tmp_path))
    fit_language_model(docs, n_steps=40).save(spark, model_path)
    filtered_df = corpus_pipeline.run(spark, str(tmp_path), saved_model=model_path)
    assert filtered_df.count() > 0.95 * docs.count()


def test_rerun_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    calls, output_dir = [], f"{tmp_path}/out"

    def flaky_stage(spark, docs, sf_dir):
        calls.append(docs.first().n)
        # Simulate a failure on the second call.
        return docs.selectExpr("n + 1 AS n" if len(calls) != 2 else "n DIV 0 AS n")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, flaky_stage) for name in "abc"]
    )
    for name in ("documents", "benchmark"):
        pd.DataFrame({"n": [0]}).to_parquet(tmp_path / f"{name}.parquet")
    with pytest.raises(ArithmeticException):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == [(3,)]
    pd.DataFrame({"n": [10, 10]}).to_parquet(tmp_path / "documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path), output_dir).collect() == [(13,)] * 2
    )
    assert calls == [0, 1, 1, 2, 10, 11, 12]


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, odd_corpus, name, stage):
    docs = read_table(spark, odd_corpus, "documents").where("text IS NULL OR text = ''")
    assert_same_rows(
        stage(spark, docs, odd_corpus).select("doc_id"), docs.select("doc_id")
    )
