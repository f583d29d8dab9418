"""Test corpus reports and pipeline stages on the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
)
from viewrank.llm import queries
from viewrank.llm.corpus import read_corpus_table
from viewrank.llm.plain_sql import load_plain_sql
from viewrank.sources.scratch import materialize

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("query", [queries.decontamination, queries.substring_dedup])
def test_report_matches_reference_sql(spark, tiny_dir, query):
    report_df = query(spark, tiny_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tiny_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(load_plain_sql(query))
        assert report_df.columns == expected.columns
        assert_same_rows(report_df, expected.fetchall())


def test_each_stage_filters_only_its_target_document(spark, tiny_dir):
    # Synthetic documents: one clean control, plus one targeting each filtering stage.
    def make_text(stem, count):
        words = [
            f"{stem}{letter}{vowel}" for letter in "bcdfghklmn" for vowel in "aeiou" * 4
        ]
        return " ".join(words[:count])

    benchmark_text = read_corpus_table(spark, tiny_dir, "benchmark").first().text
    clean_text = make_text("the", 200)
    synthetic_docs = {
        10_000: clean_text,
        10_001: make_text("on", 60) + " idiot stupid loser moron trash",
        10_002: clean_text.upper(),
        10_003: f"{make_text('the', 60)} {make_text('an', 120)}",
        10_004: f"{make_text('in', 120)} {benchmark_text.upper()}",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*synthetic_docs.items(), *EDGE_CASE_DOCS]
    ]
    sample_rows = read_corpus_table(spark, tiny_dir, "documents").collect()
    docs_df = make_df_with_conflicting_columns(spark, sample_rows + rows, DOCS_SCHEMA)

    retained_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_dir))
        assert docs_df.dtypes == schema
        synthetic_df = docs_df.filter(F.col("doc_id").isin(*synthetic_docs))
        retained_by_stage.append(dict(synthetic_df.select("doc_id", "text").collect()))
    assert [
        sorted(synthetic_docs.keys() - retained) for retained in retained_by_stage
    ] == [
        [10_001],
        [10_001, 10_002],
        [10_001, 10_002],
        [10_001, 10_002, 10_004],
    ]
    assert retained_by_stage[-1] == {10_000: clean_text, 10_003: make_text("an", 120)}
    assert docs_df.filter("doc_id = 10003").first().n_chars == len(make_text("an", 120))
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tiny_dir)
    assert_same_rows(
        mixed_df.select(CONFLICTING_COLUMN_NAMES).distinct(), [CONFLICTING_COLUMN_NAMES]
    )


def test_all_stages_handle_empty_input(spark, tiny_dir):
    docs_df = make_df_with_conflicting_columns(spark, [], DOCS_SCHEMA)
    assert all(
        stage(spark, docs_df, tiny_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, tiny_dir):
    mixed_df = corpus_pipeline.run(spark, tiny_dir)
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "epoch",
        "position",
    ]
    rows = mixed_df.select("text", "epoch").collect()
    assert len(set(rows)) == len(rows) > 80
    benchmark_items = read_corpus_table(spark, tiny_dir, "benchmark").collect()
    assert not any(item.text in row.text for item in benchmark_items for row in rows)
