"""Build a token-budgeted training schedule by temperature sampling, using DataFrame functions."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import floor_divide, evaluate_once
from viewrank.llm.corpus import row_key, split_words
from viewrank.operators.joins import join_lookup
from viewrank.sources.scratch import materialize

_BISECTION_ITERATIONS = 40


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the value nearest `target` that satisfies a monotonic predicate true at `feasible`."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_ITERATIONS):
        mid = (feasible + target) / 2
        feasible, target = (mid, target) if predicate(mid) else (feasible, mid)
    return feasible


@dataclass(frozen=True)
class MixConfig:
    """Configuration for temperature-based source mixing.

    A source's weight is its token share raised to an exponent between 0 and 1. The exponent is
    lowered until the weights reach `target_entropy`, a fraction of the uniform distribution's
    entropy, provided that no source exceeds `max_epochs` epochs. The token budget is
    `budget_share` times the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget_share: float = 0.8
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be above 0 and at most max_epochs")

    def exponent(self, sizes: Mapping[int, int]) -> float:
        """Compute the sampling exponent. `sizes` maps each token count to its number of sources."""

        def meets_entropy_target(exponent: float) -> bool:
            weights = source_weights(sizes, exponent)
            entropy = -math.fsum(
                sizes[size] * w * math.log(w) for size, w in weights.items()
            )
            return entropy >= self.target_entropy * math.log(sum(sizes.values()))

        def is_within_max_epochs(exponent: float) -> bool:
            budget = self.budget_share * sum(
                size * count for size, count in sizes.items()
            )
            min_size = min(sizes)
            return (
                source_weights(sizes, exponent)[min_size] * budget
                <= self.max_epochs * min_size
            )

        if not sizes:
            return 1.0
        return _bisect(
            is_within_max_epochs, 1.0, _bisect(meets_entropy_target, 0.0, 1.0)
        )


def _normaliser(sizes: Mapping[int, int], exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def source_weights(sizes: Mapping[int, int], exponent: float) -> dict[int, float]:
    """Return the normalized sampling weight for a single source of each size."""
    total = _normaliser(sizes, exponent)
    return {size: size**exponent / total for size in sizes}


def _document_key_columns() -> list[Column]:
    """Return `pool`, a null-safe join key for the source, and the document's `key`."""
    return [F.struct("source").alias("pool"), F.struct(*row_key()).alias("key")]


def _plan_source_quotas(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute total `tokens`, `weight`, token `quota` and number of `blocks` for each `pool`."""
    n_blocks = F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    sources = materialize(
        docs.groupBy("pool").agg(F.sum("n_tokens").alias("tokens"), n_blocks)
    )
    # Safe to collect: sources with t tokens in total have fewer than sqrt(2t) distinct sizes.
    sizes = dict(sources.groupBy("tokens").count().collect())
    exponent = config.exponent(sizes)
    budget = config.budget_share * sum(size * count for size, count in sizes.items())
    weight = F.pow("tokens", F.lit(exponent)) / _normaliser(sizes, exponent)
    quota = F.least(
        F.round(weight * budget), F.floor(F.col("tokens") * config.max_epochs)
    )
    return sources.withColumns({"weight": weight, "quota": quota.cast("long")})


def _tokens_before(
    token_col: str, partition_cols: list[str], *order_cols: Column | str
) -> Column:
    window = (
        Window.partitionBy(partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum(token_col).over(window))


def _build_schedule(docs: DataFrame, config: MixConfig) -> DataFrame:
    n_tokens = evaluate_once(F.size(split_words("text")).cast("long")).alias("n_tokens")
    token_counts = docs.select("doc_id", *_document_key_columns(), n_tokens)
    unique_docs = materialize(token_counts.filter(F.col("n_tokens") > 0).distinct())
    seed = F.lit(config.seed)
    assignments = join_lookup(
        unique_docs,
        _plan_source_quotas(unique_docs, config),
        ["pool"],
        spread_by=["key"],
    )
    assignments = assignments.withColumn(
        "block", F.pmod(F.xxhash64(seed, "key"), F.col("blocks"))
    )

    epochs = F.sequence(F.lit(0), floor_divide("quota", F.col("tokens")).cast("int"))
    block_sort_key = F.xxhash64(seed, "pool", "epoch", "block")
    offset_in_epoch = _tokens_before(
        "block_tokens", ["pool", "epoch"], block_sort_key, "block"
    )
    blocks = materialize(
        assignments.groupBy("pool", "tokens", "quota", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("block_start", F.col("epoch") * F.col("tokens") + offset_in_epoch)
        .filter(F.col("block_start") < F.col("quota"))
        .select("pool", "block", "epoch", "block_start")
    )

    doc_sort_key = F.xxhash64(seed, "epoch", "key")
    offset_in_block = _tokens_before(
        "n_tokens", ["pool", "epoch", "block"], doc_sort_key, "key"
    )
    midpoint = F.col("token_offset") + F.col("n_tokens") / 2
    return (
        join_lookup(assignments, blocks, ["pool", "block"], spread_by=["key"])
        .withColumn("token_offset", F.col("block_start") + offset_in_block)
        .filter(midpoint < F.col("quota"))
        .withColumn("position", midpoint / F.col("quota"))
    )


def schedule_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build a training schedule with one row per sampled document and epoch.

    The result has `doc_id`, `source`, `n_tokens`, the source's `weight`, `epoch`, the
    `token_offset` within the source's stream, and a `position` between 0 and 1.

    Tokens are split on ASCII whitespace. A source of n documents is hashed into about sqrt(n)
    blocks, so no task sorts an entire source. Blocks and their contents are reshuffled each epoch,
    and the stream ends at the document boundary nearest the source's quota. Ordering by `position`
    interleaves the sources so that the target weights hold throughout the schedule.

    Documents with no tokens, including null texts, are dropped. Null sources and IDs are treated as
    regular values. Rows are deduplicated by ID, source and text. Sources of equal size get equal
    weights, and the result does not depend on row order. Long texts are not truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    schedule_cols = ["n_tokens", "weight", "epoch", "token_offset", "position"]
    return _build_schedule(docs, config).select("doc_id", "pool.source", *schedule_cols)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one document row per `schedule_mix` entry, with its `epoch` and `position`.

    All other columns pass through. For duplicate documents, they come from an arbitrary row.
    """
    join_key = F.struct("pool", "key").alias("document")
    schedule = materialize(
        _build_schedule(docs, config).select(join_key, "epoch", "position")
    )
    keyed_docs = docs.drop("epoch", "position").select(
        F.struct("*").alias("row"), *_document_key_columns()
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    unique_docs = (
        keyed_docs.select("row", join_key)
        .withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
    )
    return unique_docs.join(schedule, "document").select("row.*", "epoch", "position")
