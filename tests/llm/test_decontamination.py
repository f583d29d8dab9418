"""Test the prefix-filtered join against a brute-force n-gram search."""

import re
from contextlib import nullcontext
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    random_words,
    positions_to_spans,
)
from tests.sessions import as_if_large
from viewrank.llm.decontamination import find_contamination

ITEMS_SCHEMA = "item_id long, text string"


def _tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def _brute_force_contamination(docs, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = _tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in docs:
        words = _tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), positions_to_spans(matched_positions), len(
            matched_positions
        ), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_contamination_matches_brute_force_search(spark, large):
    rng = Random(1)
    questions = [
        random_words(rng, size) for size in (1, 2, 3, 9, 10, 11, 30, 30, 40, 12, 25)
    ]
    questions += [["la"] * 12, rng.choices(["yes", "no"], k=30)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(questions)]
    items += [items[6], (100, items[6][1]), (None, "no id")]
    items += [(101, None), (102, "?!"), (103, "École")]
    docs = []
    for doc_id in range(80):
        words = random_words(rng, rng.choice([0, 3, 30]))
        for question in rng.choices(questions, k=rng.randint(0, 3)):
            words += question[rng.choice([0, 0, 1]) :] + random_words(
                rng, rng.randint(0, 1)
            )
        text = rng.choice([" ", ", ", "_\n"]).join(words)
        docs.append((doc_id, text.upper() if doc_id % 3 else text))
    docs += [(80, " ".join(random_words(rng, 50_000) + questions[8]))]
    docs += [(81, "école"), docs[4], *EDGE_CASE_DOCS]
    with as_if_large(spark) if large else nullcontext():
        result_df = find_contamination(
            make_df_with_conflicting_columns(spark, docs),
            make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA),
        )
        assert_same_rows(result_df, _brute_force_contamination(docs, items))


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "a b")]), (EDGE_CASE_DOCS, [])])
def test_empty_corpus_or_benchmark_has_no_matches(spark, docs, items):
    result_df = find_contamination(
        make_df_with_conflicting_columns(spark, docs),
        make_df_with_conflicting_columns(spark, items, ITEMS_SCHEMA),
    )
    assert_same_rows(result_df, _brute_force_contamination(docs, items))
