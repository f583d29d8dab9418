"""Test rule counts against a Python reference and the likelihood-ratio filter on held-out data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    random_words,
)
from viewrank.llm.corpus import read_corpus_table
from viewrank.llm.quality import QualityModel, fit_quality_model, evaluate_quality

LABELS_SCHEMA = "doc_id long, quality int"


def _expected_quality_row(doc_id, text):
    text_bytes = (text or "").encode()
    words = text_bytes.split()
    lines = [line for line in text_bytes.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_chars, n_symbols = len(b"".join(words).decode()), sum(
        byte in b"#*$%&|<>" for byte in text_bytes
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
        not base_failed,
        0.0,
    )


@pytest.mark.parametrize("labels", [[], [(None, 1), (1, None), (2, 0), (2, 1), (3, 7)]])
def test_falls_back_to_base_rules_without_valid_labels(spark, labels):
    rng = Random(1)
    texts = ["".join(rng.choices("ab#é  \n", k=size)) for size in range(0, 900, 30)]
    repeated_words = random_words(rng, 15)
    texts += [" ".join(random_words(rng, size)) for size in (49, 50, 60_000)]
    texts += [
        " ".join(repeated_words + random_words(rng, size) + repeated_words)
        for size in (29, 30)
    ]
    texts += ["a a a", "a a a a", "x\n\n \n \nx\nx \nx\r\n", "ha " * 20_000]
    rows = [*enumerate(texts), *EDGE_CASE_DOCS]
    docs = make_df_with_conflicting_columns(spark, rows)
    scored_df = evaluate_quality(
        docs,
        fit_quality_model(
            docs, make_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA)
        ),
    )
    assert_same_rows(scored_df, [_expected_quality_row(*row) for row in rows])


def test_log_ratio_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = make_df_with_conflicting_columns(
        spark,
        [(size, " ".join(random_words(Random(size), size))) for size in (60, 600)],
    )
    for threshold, expected_kept in ((-0.5, True), (-0.49, False)):
        scored_df = evaluate_quality(docs, QualityModel([-0.5] * 8, threshold))
        assert_same_rows(
            scored_df.select("log_ratio", "kept"), [(-0.5, expected_kept)] * 2
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_df_with_conflicting_columns(spark, [])
    labels = make_df_with_conflicting_columns(spark, [(1, 1)], LABELS_SCHEMA)
    assert evaluate_quality(docs, fit_quality_model(docs, labels)).isEmpty()


def test_model_rejects_held_out_low_quality_documents_that_pass_base_rules(
    spark, small_dir
):
    docs, labels = (
        read_corpus_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, labels.filter(~is_held_out))
    )
    held_out_df = scored_df.filter(~F.col("base_failed")).join(
        labels.filter(is_held_out), "doc_id"
    )
    pass_rate_by_label = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] >= 0.97 and pass_rate_by_label[0] <= 0.15
