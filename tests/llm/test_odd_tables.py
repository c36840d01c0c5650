"""Test queries and stages on edge-case and empty tables, and operators on column name conflicts."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from shelfledger.llm import bpe, queries
from shelfledger.llm.fingerprints import fingerprint
from shelfledger.llm.line_dedup import drop_repeated_lines
from shelfledger.llm.main_text import extract_main_text, fit_feature_weights
from shelfledger.llm.mixing import mix_sources
from shelfledger.llm.near_dedup import drop_near_duplicates
from shelfledger.llm.quality import evaluate_quality
from shelfledger.llm.token_counts import count_tokens
from shelfledger.llm.toxicity import fit_toxicity, score_toxicity
from shelfledger.llm.url_filter import apply_url_rules
from shelfledger.llm.vocabulary import resolve_tokenizer_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import documents, replace_words, generate_prose

QUERIES = {
    queries.token_counts: "documents",
    queries.url_verdicts: "pages",
    queries.toxicity_scores: "documents",
    queries.source_mix: "documents",
    queries.bpe_round_trip: "documents",
    queries.quality_verdicts: "documents",
    queries.repeated_lines: "documents",
    queries.page_texts: "pages",
    queries.near_duplicates: "documents",
}

OPERATORS = {
    "count": lambda df: count_tokens(
        df, resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    ),
    "encode": lambda df: bpe.encode(
        df, resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    ),
    "quality": lambda df: evaluate_quality(
        df, resolve_tokenizer_path(queries.FERTILITY_VOCABULARY)
    ),
    "fingerprint": fingerprint,
    "urls": lambda df: apply_url_rules(
        df, df.sparkSession.sql("SELECT 'org' AS host, '/' AS path, 'block' AS verdict")
    ),
    "toxicity": lambda df: score_toxicity(df, fit_toxicity(df, df, 0.1)),
    "mix": lambda df: mix_sources(df, {"web": 1}).documents,
    "lines in place": drop_repeated_lines,
    "lines at shards": lambda df: drop_repeated_lines(df, max_broadcast_bytes=-1),
    "main text": lambda df: extract_main_text(df, fit_feature_weights(df)),
    "near duplicates": drop_near_duplicates,
}

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """n_tokens OVER_LIMIT token_ids kept reason fingerprint host path rule verdict key page
    range score terms lot size copies taken pattern block document kept_text n_lines row text_key
    line_numbers id digest node count input_0 odd.`name`""".split()


def _add_conflicting_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_one_row_per_input_row_and_handles_empty_input(
    spark, odd_corpus, empty_corpus, query
):
    input_df = spark.read.parquet(f"{odd_corpus}/{QUERIES[query]}.parquet")
    result_df = query(spark, odd_corpus)
    empty_df = query(spark, empty_corpus)
    ids = input_df.select(input_df.columns[0]).collect()
    assert Counter(row[0] for row in result_df.collect()) == Counter(
        row[0] for row in ids
    )
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through_without_affecting_results(spark, name):
    input_df = documents(
        spark, [generate_prose(60, 1)] * 3 + [generate_prose(70, 2)]
    ).selectExpr(
        "*", "doc_id AS page_id", "'http://a.org/' AS url", "'<p>' || text AS html"
    )
    baseline_df = OPERATORS[name](input_df)
    result_df = OPERATORS[name](_add_conflicting_columns(input_df))
    passthrough = {
        column: "extra"
        for column in CONFLICTING_COLUMNS
        if column.lower() not in baseline_df.columns
    }
    assert len(result_df.columns) == len(baseline_df.columns) + len(passthrough)
    expected = {row.doc_id: row.asDict() | passthrough for row in baseline_df.collect()}
    assert {row.doc_id: row.asDict() for row in result_df.collect()} == expected


def test_each_pipeline_stage_applies_its_transformation(spark):
    boilerplate = "\nA notice that stands under every article"
    original = generate_prose(300, "original")
    texts = [generate_prose(100, seed) + boilerplate for seed in range(4)]
    texts += [original, replace_words(original, 1, 1), "too short", None]
    docs = documents(spark, texts, sources=["b", "b", *"aaaaaa"])
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, _add_conflicting_columns(docs), "")
        stage_outputs[name] = sorted(result_df.collect(), key=lambda row: row.doc_id)
        assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
        docs = spark.createDataFrame(stage_outputs[name], result_df.schema)
    ids = {name: [row.doc_id for row in rows] for name, rows in stage_outputs.items()}
    assert ids["quality_rules"] == ids["line_dedup"] == [0, 1, 2, 3, 4, 5]
    assert [
        row.doc_id for row in stage_outputs["line_dedup"] if boilerplate in row.text
    ] == [3]
    assert all(row.n_chars == len(row.text) for row in stage_outputs["line_dedup"])
    assert ids["near_dedup"] == [0, 1, 2, 3, 4]
    assert sum(row.source == "b" for row in stage_outputs["source_mixing"]) == 5
    assert ids["bpe_encoding"] == ids["source_mixing"]
    assert all(
        len(row.token_ids) == 4 * row.n_tokens > 0
        for row in stage_outputs["bpe_encoding"]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, odd_corpus, name, stage):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    output_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(stage(spark, docs, odd_corpus), "doc_id")
    }
    assert {None, 20, -5} <= output_ids


def test_pipeline_runs_end_to_end_from_directory(spark, data_dir, empty_corpus):
    result_df = corpus_pipeline.run(spark, data_dir)
    empty_df = corpus_pipeline.run(spark, empty_corpus)
    assert max(Counter(collect_sorted_rows(result_df, "doc_id")).values()) in (2, 3)
    assert (empty_df.dtypes, empty_df.collect()) == (result_df.dtypes, [])
