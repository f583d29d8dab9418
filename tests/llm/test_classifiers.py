"""Test the toxicity and language classifiers on held-out documents and synthetic text."""

from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_df_with_conflicting_columns,
    random_words,
)
from viewrank.llm.boosting import CalibratedBooster, isotonic_fit
from viewrank.llm.corpus import read_corpus_table
from viewrank.llm.language import Vectors, fit_language_model, identify_languages
from viewrank.llm.queries import language_id, toxicity_scores
from viewrank.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from viewrank.llm.toxicity_features import Lexicon, extract_dense_features

LABELS_SCHEMA = "doc_id long, toxic int"
DOCS_WITH_LANG_SCHEMA = "doc_id long, text string, lang string"


def test_isotonic_regression_pools_violators_and_ties():
    knots = isotonic_fit(np.array([1, 2, 3, 4, 4, 5.0]), np.array([0, 1, 0, 0, 1, 1]))
    assert np.interp([0, 1, 2, 3, 4, 5, 9], *knots).tolist() == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        1,
        1,
    ]


def test_booster_learns_feature_interaction_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.random((8000, 3))
    probabilities = np.where((features[:, 0] > 0.3) & (features[:, 1] > 0.6), 0.8, 0.1)
    labels = (rng.random(8000) < probabilities).astype(int)
    booster = CalibratedBooster.fit(features[:6000], labels[:6000], np.arange(6000) % 3)
    assert np.abs(booster.predict(features[6000:]) - probabilities[6000:]).mean() < 0.05


def test_dense_features_detect_obfuscated_and_targeted_insults():
    texts = pa.array(["YOU are an 1d10t!", "you", "idiot", "you a b c d e f idiot"])
    features = extract_dense_features(texts, Lexicon([], []))
    (
        *_,
        insults,
        second_person,
        targeted_insults,
        uppercase_ratio,
        _,
        exclamation_ratio,
        obfuscation_ratio,
        _,
    ) = features.T.tolist()
    assert (insults, second_person, targeted_insults) == (
        [1, 0, 1, 1],
        [1, 1, 0, 1],
        [1, 0, 0, 0],
    )
    assert (uppercase_ratio[0], exclamation_ratio[0], obfuscation_ratio[0]) == (
        3 / 17,
        1 / 17,
        1 / 17,
    )


def test_detects_learned_toxic_terms_anywhere_in_document(spark):
    rng = Random(2)
    toxic_terms = ["zorkish", "zyxxy", "wuzzock"]

    def make_text(is_toxic):
        return " ".join(
            random_words(rng, rng.randint(20, 80))
            + rng.choices(toxic_terms, k=3 * is_toxic)
        )

    labels = [(n, int(n % 4 == 0)) for n in range(300)]
    train_rows = [(n, make_text(is_toxic)) for n, is_toxic in labels]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (9005, 0),
        (9005, 1),
    ]
    model = fit_toxicity_model(
        make_df_with_conflicting_columns(spark, train_rows + EDGE_CASE_DOCS),
        make_df_with_conflicting_columns(
            spark, labels + edge_case_labels, LABELS_SCHEMA
        ),
    )
    toxic_suffix_text = " ".join(random_words(rng, 50_000) + toxic_terms * 1500)
    toxic_rows = [(1, make_text(1)), (2, toxic_suffix_text)]
    clean_rows = [(3, make_text(0)), *EDGE_CASE_DOCS]
    docs = make_df_with_conflicting_columns(spark, toxic_rows + clean_rows)
    scored_rows = score_toxicity(docs, model).collect()
    assert all(0 <= row.score <= 1 for row in scored_rows) and len(scored_rows) == len(
        toxic_rows + clean_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.toxic) == [1, 2]
    assert_same_rows(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)


def test_large_lexicon_is_not_truncated_and_raises_above_limit(spark):
    # 11,000 synthetic toxic terms, each with a distinct stem.
    toxic_terms = ["".join(letters) for letters in product("bcdfghjklmn", repeat=4)][
        :11_000
    ]
    rng = Random(3)
    label_rows = [(n, int(n < 8)) for n in range(40)]
    texts = [
        rng.sample(toxic_terms, len(toxic_terms)) if is_toxic else ["fine", f"n{n}"]
        for n, is_toxic in label_rows
    ]
    docs = make_df_with_conflicting_columns(
        spark, list(enumerate(map(" ".join, texts)))
    )
    labels = make_df_with_conflicting_columns(spark, label_rows, LABELS_SCHEMA)
    lexicon = fit_toxicity_model(docs, labels).lexicon
    assert len(lexicon.terms) == 22_000
    assert lexicon.tiers_of(pa.array(toxic_terms)).all()
    assert fit_toxicity_model(docs, labels, max_lexicon_terms=22_000).lexicon == lexicon
    with pytest.raises(ValueError, match="max_lexicon_terms=21999"):
        fit_toxicity_model(docs, labels, max_lexicon_terms=21_999)


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], [(1, 1)]), (EDGE_CASE_DOCS, []), (EDGE_CASE_DOCS, [(9004, 0)])],
)
def test_scores_are_zero_without_toxic_training_examples(spark, rows, labels):
    docs = make_df_with_conflicting_columns(spark, rows)
    model = fit_toxicity_model(
        docs, make_df_with_conflicting_columns(spark, labels, LABELS_SCHEMA)
    )
    assert_same_rows(
        score_toxicity(docs, model), [(doc_id, 0.0, False) for doc_id, _ in rows]
    )


def test_toxicity_precision_and_recall_on_held_out_labels(spark, large_dir):
    labels = read_corpus_table(spark, large_dir, "labels")
    held_out_rows = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    # Label noise caps recall: about 7% of the sample's toxic labels are on non-abusive texts.
    assert true_positives / sum(row.toxic for row in held_out_rows) >= 0.9
    assert true_positives / sum(row.predicted for row in held_out_rows) >= 0.96


def test_char_ngrams_do_not_cross_word_boundaries():
    # Expected n-grams, each occurring twice: "a", "b", " a", "ab", "b ", " ab" and "ab ".
    vectors = Vectors.of_grams(pa.array(["", "AB, 12 ab", "..."]))
    assert vectors.rows.tolist() == [1] * 7 and vectors.values.tolist() == [2] * 7


def test_learns_multiple_scripts_per_language_and_rejects_unknown_languages(spark):
    rng = Random(3)
    scripts = [
        ("xx", "abcdefg"),
        ("xx", "абвгдеж"),
        ("yy", "efghijk"),
        (None, "αβγδεζη"),
    ]

    def make_text(alphabet, n_words=60):
        return " ".join(random_words(rng, n_words, alphabet))

    train_rows = [
        (n, make_text(alphabet), lang)
        for n, (lang, alphabet) in enumerate(scripts * 30)
    ]
    train_rows += [train_rows[0], (None, None, "zz"), (None, "123", "zz")]
    model = fit_language_model(
        make_df_with_conflicting_columns(spark, train_rows, DOCS_WITH_LANG_SCHEMA)
    )
    assert set(model.languages) == {"xx", "yy"}

    test_rows = [(n, make_text(alphabet)) for n, (_, alphabet) in enumerate(scripts)]
    test_rows.append((4, f"{make_text('abcdefg', 20)} {make_text('efghijk', 100_000)}"))
    predictions = identify_languages(
        make_df_with_conflicting_columns(spark, test_rows + EDGE_CASE_DOCS), model
    ).collect()
    assert len(predictions) == len(test_rows + EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert [predictions_by_id[n].language for n in range(5)] == [
        "xx",
        "xx",
        "yy",
        "und",
        "yy",
    ]
    assert predictions_by_id[3].nearest in ("xx", "yy")
    assert {predictions_by_id[n][1:3] for n in (9001, 9002, 9003, 2**63 - 1)} == {
        ("und", 0.0)
    }


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_df_with_conflicting_columns(
        spark, [(1, "same words", "yy"), (2, "same words", "xx")], DOCS_WITH_LANG_SCHEMA
    )
    predictions = identify_languages(docs, fit_language_model(docs)).select(
        "language", "score"
    )
    assert_same_rows(predictions, [("xx", 1.0)] * 2)


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_language_model(
        make_df_with_conflicting_columns(spark, [], DOCS_WITH_LANG_SCHEMA)
    )
    predictions = identify_languages(
        make_df_with_conflicting_columns(spark, EDGE_CASE_DOCS), model
    ).select("nearest", "score")
    assert_same_rows(predictions, [("und", 0.0)] * len(EDGE_CASE_DOCS))
    assert identify_languages(
        make_df_with_conflicting_columns(spark, []), model
    ).isEmpty()


def test_language_accuracy_and_rejection_rate_on_held_out_documents(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    held_out_rows = (
        language_id(spark, small_dir).filter("held_out").join(docs, "doc_id").collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in held_out_rows) / len(held_out_rows)
        >= 0.98
    )
    assert sum(row.rejected for row in held_out_rows) / len(held_out_rows) <= 0.03
