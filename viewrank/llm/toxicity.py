"""Score documents for toxicity with calibrated gradient-boosted trees over dense features.

Abusive terms vary by language and community, so the lexicon is also learned from the labels.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.llm.arrays import iter_chunk_slices, group_indices, find_run_boundaries
from viewrank.llm.boosting import CalibratedBooster
from viewrank.llm.corpus import null_to_empty, sample_labels, split_words
from viewrank.llm.toxicity_features import Lexicon, Tokens, extract_dense_features
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import materialize, release

NUM_FOLDS = 5
# Per-tier thresholds on the lower confidence bound of a term's toxic rate, as a fraction of the
# distance from the base rate to 1.
TIER_LIFTS = (0.2, 0.4, 0.65)

_CHUNK_BYTES = 2 * 2**20
_Z_SCORE = 1.96


def _sanitize_text(text_col: str) -> Column:
    return F.make_valid_utf8(null_to_empty(text_col))


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon and a boosted tree classifier over its term densities and other features."""

    lexicon: Lexicon
    booster: CalibratedBooster

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is toxic. Null texts are treated as empty."""
        lexicon, booster = self.lexicon, self.booster

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES):
                scores[chunk_slice] = booster.predict(
                    extract_dense_features(texts[chunk_slice], lexicon)
                )
            return pa.array(scores)

        return toxicity(_sanitize_text(text_col))


def _build_training_examples(
    docs: DataFrame, labels_df: DataFrame, max_labels: int
) -> DataFrame:
    """Return at most one `text` per labeled document, with its `label` and `fold`.

    Examples are deduplicated on their minimum and maximum bigram hash, which near duplicates
    usually share. Otherwise every rare word in a widely copied toxic document would be learned as
    abusive.
    """
    labeled_df = docs.select("doc_id", _sanitize_text("text").alias("text")).join(
        sample_labels(labels_df, "toxic", max_labels), "doc_id"
    )
    bigram_hashes = F.transform(
        "words", lambda word, i: F.xxhash64(word, F.get("words", i + 1))
    )
    sketched_df = (
        top_n(labeled_df, ["doc_id"], ["text"], 1)
        .withColumn("words", evaluate_once(split_words("text")))
        .withColumn("pairs", evaluate_once(bigram_hashes))
        .withColumn("sketch", F.xxhash64(F.array_min("pairs"), F.array_max("pairs")))
    )
    deduplicated_df = top_n(sketched_df, ["sketch", "label"], ["text"], 1)
    fold = F.pmod("sketch", F.lit(NUM_FOLDS)).cast("int").alias("fold")
    return deduplicated_df.select("text", "label", fold)


def _stratum_id() -> Column:
    return (2 * F.col("fold") + F.col("label")).alias("cell")


def _iter_stratum_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield size-limited chunks of texts grouped by stratum (fold and label)."""
    for batch in batches:
        for stratum, indices in group_indices(batch["cell"].to_numpy()):
            texts = batch["text"].take(indices)
            yield from (
                (stratum, texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, _CHUNK_BYTES)
            )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for stratum, texts in _iter_stratum_chunks(batches):
        tokens = Tokens(texts)
        for terms in map(pc.dictionary_encode, tokens.terms()):
            vocab_size = len(terms.dictionary)
            doc_terms = np.sort(
                tokens.owners * vocab_size + terms.indices.to_numpy()[tokens.codes]
            )
            doc_freqs = np.bincount(
                doc_terms[find_run_boundaries(doc_terms)[0]] % vocab_size,
                minlength=vocab_size,
            )
            vocabulary = terms.dictionary.cast(pa.string())
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "cell": np.full(vocab_size, stratum),
                    "docs": doc_freqs,
                }
            )


def _wilson_lower_bound(positives: Column, total: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `positives / total`."""
    margin = _Z_SCORE * F.sqrt(
        positives * (total - positives) / F.greatest(total, F.lit(1)) + _Z_SCORE**2 / 4
    )
    return (positives + _Z_SCORE**2 / 2 - margin) / (total + _Z_SCORE**2)


def _fit_out_of_fold_lexicons(
    examples_df: DataFrame, max_terms: int | None
) -> list[Lexicon]:
    """Fit one out-of-fold lexicon per fold to avoid target leakage, then one on all examples."""
    base_rate = examples_df.agg(F.avg("label")).first()[0] or 0.0
    partial_counts_df = examples_df.select("text", _stratum_id()).mapInArrow(
        _count_terms, "term string, cell long, docs long"
    )
    stratum_counts = [
        F.sum(F.col("docs") * (F.col("cell") == n).cast("int"))
        for n in range(2 * NUM_FOLDS)
    ]
    term_counts_df = partial_counts_df.groupBy("term").agg(
        F.array(*stratum_counts).alias("docs")
    )

    def score_out_of_fold(holdout_fold: int) -> Column:
        train_folds = [fold for fold in range(NUM_FOLDS) if fold != holdout_fold]
        clean_count, toxic_count = (
            sum(F.col("docs")[2 * n + label] for n in train_folds) for label in (0, 1)
        )
        return _wilson_lower_bound(toxic_count, clean_count + toxic_count)

    thresholds = [base_rate + lift * (1 - base_rate) for lift in TIER_LIFTS]
    lower_bounds = evaluate_once(
        F.array(*map(score_out_of_fold, range(NUM_FOLDS + 1)))
    ).alias("shares")
    toxic_terms_df = term_counts_df.select("term", lower_bounds).filter(
        F.array_max("shares") > thresholds[0]
    )
    rows = sorted(
        (
            toxic_terms_df if max_terms is None else toxic_terms_df.limit(max_terms + 1)
        ).collect()
    )
    if max_terms is not None and len(rows) > max_terms:
        raise ValueError(
            f"the labels yield more than max_lexicon_terms={max_terms} terms"
        )
    tiers = np.searchsorted(
        thresholds, np.reshape([row.shares for row in rows], (-1, NUM_FOLDS + 1))
    )
    terms = [row.term for row in rows]
    return [Lexicon(terms, fold_tiers.tolist()) for fold_tiers in tiers.T]


def fit_toxicity_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_labels: int = 20_000,
    max_lexicon_terms: int | None = None,
) -> ToxicityModel:
    """Train a model on at most `max_labels` documents labeled 0 or 1 in `labels_df.toxic`.

    Other label values and IDs with conflicting labels are ignored. If rows share an ID, the text
    that sorts first is used. With no toxic examples, every score is 0. The model does not depend
    on row order.

    The lexicon includes every qualifying word and stem, so its size is bounded by the vocabulary
    of the toxic examples. Raises `ValueError` if `max_lexicon_terms` is set and exceeded.
    """
    examples_df = materialize(_build_training_examples(docs, labels_df, max_labels))
    *fold_lexicons, lexicon = _fit_out_of_fold_lexicons(examples_df, max_lexicon_terms)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stratum, texts in _iter_stratum_chunks(batches):
            features = extract_dense_features(texts, fold_lexicons[stratum // 2])
            yield pa.record_batch(
                {"cell": np.full(len(texts), stratum), "values": features.tolist()}
            )

    features_df = examples_df.select("text", _stratum_id()).mapInArrow(
        featurize, "cell long, values array<double>"
    )
    rows = sorted(features_df.collect())
    release(examples_df)
    folds, labels = np.divmod(np.array([stratum for stratum, _ in rows], np.int64), 2)
    features = np.array([values for _, values in rows])
    return ToxicityModel(lexicon, CalibratedBooster.fit(features, labels, folds))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1] and `toxic` flag (`score >= threshold`).

    Only the text is scored, without truncation, and null texts are treated as empty. Every row is
    scored regardless of its ID. Other columns are ignored, and empty input produces empty output.
    """
    scored_df = docs.select("doc_id", model.score().alias("score"))
    return scored_df.withColumn("toxic", F.col("score") >= threshold)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop the rows that `score_toxicity` would flag as toxic, preserving all columns."""
    return docs.filter(model.score() < threshold)
