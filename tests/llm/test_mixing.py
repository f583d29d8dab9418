"""Test that the sampling exponent meets its targets and the schedule matches source weights."""

import math
from collections import Counter
from itertools import accumulate
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, make_df_with_conflicting_columns
from tests.sessions import as_if_large
from viewrank.llm.mixing import MixConfig, mix_documents, schedule_mix, source_weights

DOCS_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(target_entropy=0.95, max_epochs=10, budget_share=1.0)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 700 + ["middle"] * 200 + [None] * 50
    return [
        (n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def schedule(spark, rows):
    return schedule_mix(
        make_df_with_conflicting_columns(spark, rows, DOCS_SCHEMA), RECIPE
    ).collect()


def test_exponent_meets_target_entropy_subject_to_max_epochs():
    # An exponent of 0.5 turns a 1:9 size ratio into a 1:3 weight ratio.
    sizes = {100: 1, 900: 1}
    entropy = -(0.25 * math.log2(0.25) + 0.75 * math.log2(0.75))
    assert MixConfig(entropy, 10, 1).exponent(sizes) == pytest.approx(0.5)
    assert MixConfig(1, 2.5, 1).exponent(sizes) == pytest.approx(0.5)
    assert source_weights(sizes, 0.5) == pytest.approx({100: 0.25, 900: 0.75})
    assert MixConfig(0.1).exponent(sizes) == 1
    assert MixConfig().exponent({7: 3}) == MixConfig().exponent({7: 1}) == 1


def test_rejects_budget_share_above_max_epochs():
    with pytest.raises(ValueError, match="budget_share"):
        MixConfig(max_epochs=1, budget_share=2)


def test_each_source_fills_token_quota_with_reshuffled_epochs(rows, schedule):
    token_counts = Counter()
    doc_counts = Counter(source for *_, source in rows)
    for _, text, source in rows:
        token_counts[source] += len(text.split())
    weights = {row.source: row.weight for row in schedule}
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(0.95)
    for source, weight in weights.items():
        source_rows = sorted(
            (r for r in schedule if r.source == source), key=lambda r: r.token_offset
        )
        offsets = [0, *accumulate(row.n_tokens for row in source_rows)]
        assert [row.token_offset for row in source_rows] == offsets[:-1]
        assert abs(offsets[-1] - weight * token_counts.total()) <= 21
        assert [row.epoch for row in source_rows] == [
            n // doc_counts[source] for n in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    assert [row.doc_id for row in source_rows[:50]] != [
        row.doc_id for row in source_rows[50:100]
    ]


def test_token_shares_in_schedule_slice_match_source_weights(schedule):
    schedule_slice = [row for row in schedule if 0.2 <= row.position < 0.5]
    for source, weight in {(row.source, row.weight) for row in schedule}:
        source_tokens = sum(
            row.n_tokens for row in schedule_slice if row.source == source
        )
        assert source_tokens / sum(
            row.n_tokens for row in schedule_slice
        ) == pytest.approx(weight, abs=0.02)


def test_mix_matches_schedule_regardless_of_input_order_and_duplicates(
    spark, rows, schedule
):
    with as_if_large(spark):
        mixed_df = mix_documents(
            make_df_with_conflicting_columns(
                spark, rows[::-1] + rows[:99], DOCS_SCHEMA
            ),
            RECIPE,
        )
        expected = [
            (*rows[row.doc_id], row.epoch, row.position, "weight") for row in schedule
        ]
        columns = "doc_id", "text", "source", "epoch", "position", "weight"
        assert_same_rows(mixed_df.select(*columns), expected)


@pytest.mark.parametrize(
    "docs", [[], [*EDGE_CASE_DOCS, (1, "long " * 200_000)]], ids=["empty", "odd"]
)
def test_full_budget_schedules_each_non_blank_document_once(spark, docs):
    docs_df = make_df_with_conflicting_columns(
        spark, [(*row, None) for row in docs], DOCS_SCHEMA
    )
    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in set(docs)
    ]
    result_df = schedule_mix(docs_df, MixConfig(budget_share=1)).select(
        "doc_id", "n_tokens"
    )
    assert_same_rows(result_df, [row for row in token_counts if row[1]])
