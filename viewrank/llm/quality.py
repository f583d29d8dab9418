"""Evaluate document quality with heuristic rules and similarity to high-quality documents.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams (Xie
et al., "Data selection for language models via importance resampling", 2023). Everything runs
in DataFrame functions, and no text is shuffled.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.llm.corpus import WORD_PATTERN, null_to_empty, sample_labels, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Smoothing pseudocount per bucket, which shrinks the log ratios of low-count buckets toward 0.
PRIOR_COUNT = 10

_REPEAT_WINDOW = 3
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Hold out one in N positive documents from the target distribution to calibrate the threshold.
_CALIBRATE_ONE_IN = 8
_LOW_32_BITS_MASK = 2**32 - 1


def _with_words(docs: DataFrame, *cols: str | Column) -> DataFrame:
    return docs.select(*cols, evaluate_once(split_words("text")).alias("words"))


def _ngram_buckets(
    word: Column, position: Column, n_buckets: int
) -> tuple[Column, Column]:
    """Return a word's unigram and bigram hash buckets. The last word pairs with end of text."""
    bigram_hash = F.hash(word, F.get("words", position + 1), F.lit(2))
    return F.hash(word).bitwiseAND(n_buckets - 1), bigram_hash.bitwiseAND(n_buckets - 1)


def _filter_adjacent_duplicates(
    sorted_col: str, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share their `key` with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(F.get(sorted_col, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == next_key) | (key(element) == prev_key)

    return F.filter(sorted_col, is_duplicate)


def _count_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add `n_repeat_words`, finding candidates with a fast hash sort and verifying their text."""

    def encode_window(word: Column, position: Column) -> Column:
        next_words = [
            F.get("words", position + offset) for offset in range(1, _REPEAT_WINDOW)
        ]
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32).bitwiseOR(
            position
        )

    def decode_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        window = F.array_join(F.slice("words", start + 1, _REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    candidates = _filter_adjacent_duplicates(
        "by_hash", lambda entry: F.shiftright(entry, 32)
    )
    starts = _filter_adjacent_duplicates("by_words", lambda entry: entry["window"])[
        "start"
    ]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return (
        tokenized.withColumn(
            "by_hash", evaluate_once(F.sort_array(F.transform("words", encode_window)))
        )
        .withColumn(
            "by_words",
            evaluate_once(F.sort_array(F.transform(candidates, decode_window))),
        )
        .withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(positions))))
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios and the minimum mean ratio required to keep a document."""

    log_ratios: list[float]
    threshold: float = 0.0

    def score(self) -> Column:
        """Return the mean log ratio of the n-grams in `words`, or 0 if there are none."""
        # Pass the lookup table as one literal, which the optimizer folds to a constant array.
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")

        def score_word(word: Column, position: Column) -> Column:
            unigram_bucket, bigram_bucket = _ngram_buckets(
                word, position, len(self.log_ratios)
            )
            return F.get(lookup, unigram_bucket) + F.get(lookup, bigram_bucket)

        total = F.aggregate(
            F.transform("words", score_word), F.lit(0.0), lambda acc, x: acc + x
        )
        return total / F.greatest(2 * F.size("words"), F.lit(1))


def _log_ratios(counts: list[tuple[int, int, int]], n_buckets: int) -> list[float]:
    raw_total, target_total = (sum(row[index] for row in counts) for index in (1, 2))
    ratios = [0.0] * n_buckets
    for bucket, raw_count, target_count in counts:
        expected = raw_count * target_total / raw_total
        ratio = (target_count + PRIOR_COUNT) / (expected + PRIOR_COUNT)
        ratios[bucket] = round(math.log(ratio), 3)
    return ratios


def _best_threshold(scored: list[tuple[float, int]]) -> float:
    """Return the lowest midpoint between adjacent scores that minimizes misclassifications."""
    scored = sorted(scored)
    gains = accumulate(1 - 2 * label for _, label in scored)
    candidates = [
        (-gain, (low + high) / 2)
        for gain, (low, _), (high, _) in zip(gains, scored, scored[1:], strict=False)
        if gain > 0 and low < high
    ]
    return min(candidates)[1] if candidates else 0.0


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, hash_bits: int = 16, max_labels: int = 50_000
) -> QualityModel:
    """Fit a model from n-gram counts in the full corpus and in the `labels.quality` positives.

    At most `max_labels` labels are used. Most positives form the target distribution; the rest are
    held out to calibrate the threshold against the negatives. The threshold is capped at 0, where
    both multinomials are equally likely. With no positives, every score is 0 and passes.
    """
    n_buckets = 2**hash_bits
    labeled = docs.select("doc_id", "text").join(
        sample_labels(labels, "quality", max_labels), "doc_id", "left"
    )
    is_holdout = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATE_ONE_IN)) == 0
    in_target = F.col("label").eqNullSafe(1) & ~is_holdout

    buckets = F.array(*_ngram_buckets(F.col("word"), F.col("position"), n_buckets))
    counts = (
        _with_words(labeled, in_target.alias("in_target"))
        .select("*", F.posexplode("words").alias("position", "word"))
        .select("in_target", F.explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*"), F.count_if("in_target"))
    )
    model = QualityModel(_log_ratios(counts.collect(), n_buckets))
    calibration_docs = _with_words(
        labeled.filter(~in_target).dropna(subset="label"), "doc_id", "label"
    )
    grouped = calibration_docs.filter(F.size("words") >= MIN_WORDS).groupBy(
        "doc_id", "label"
    )
    scored = (
        grouped.agg(F.min(model.score()).alias("score"))
        .select("score", "label")
        .collect()
    )
    return QualityModel(model.log_ratios, min(_best_threshold(scored), 0.0))


def evaluate_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id`, rule metrics, `base_failed` and `kept` flags, and `log_ratio`.

    Words are split on ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words
    covered by repeated trigrams). A text fails the base rules if it has fewer than `MIN_WORDS`
    words or more than `MAX_REPEAT_PERCENT` percent repeats. Otherwise it is kept if its score is
    at least the model's threshold.

    Null and empty texts get 0 for every metric and fail. Every input row produces a result
    regardless of its ID. Long texts are not truncated, extra columns are ignored, and empty input
    returns no rows.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = _with_words(docs, "doc_id", null_to_empty("text").alias("text"))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    scored = _count_repeat_words(tokenized.withColumn("lines", lines)).select(
        "doc_id",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
        model.score().alias("log_ratio"),
    )
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    fails_rules = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    should_keep = ~fails_rules & (F.col("log_ratio") >= model.threshold)
    flags = fails_rules.alias("base_failed"), should_keep.alias("kept")
    return scored.select("doc_id", *metrics, *flags, "log_ratio")
