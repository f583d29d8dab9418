"""Exact nearest neighbour search over sparse vectors.

Only item pairs that share a feature (such as a device) are generated, and they are partially
aggregated before the shuffle. To limit skew, features with many items are split into blocks, and
the block pairs are distributed across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import top_n
from viewrank.sources.scratch import materialize

ITEMS_PER_BLOCK = 256


def jaccard(dot: Column, norm: Column, other_norm: Column) -> Column:
    """Compute the Jaccard similarity (intersection over union) of two binary vectors."""
    return dot / (norm + other_norm - dot)


def cosine(dot: Column, norm: Column, other_norm: Column) -> Column:
    """Compute the cosine similarity of two vectors from their dot product and squared norms."""
    return dot / F.sqrt(norm * other_norm)


def compute_cooccurrences(item_features: DataFrame) -> DataFrame:
    """Return each (`item`, `other`) pair once per shared feature, with its weights' `product`."""
    num_partitions = int(
        item_features.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_features = (
        item_features.groupBy("feature")
        .count()
        .filter(F.col("count") > ITEMS_PER_BLOCK)
    )
    num_blocks = F.coalesce(F.ceil(F.col("count") / ITEMS_PER_BLOCK), F.lit(1))
    block = F.col("block")
    low = F.col("low")
    high = F.col("high")
    entry = F.struct("item", "weight")
    block_pairs = (
        join_lookup(
            item_features,
            materialize(hot_features),
            ["feature"],
            "left",
            spread_by=["item"],
        )
        .withColumn("block", F.pmod(F.xxhash64("item"), num_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        # These small partitions expand into many pairs, so AQE must not coalesce them.
        .repartition(num_partitions, "feature", "low", "high")
        .groupBy("feature", "low", "high")
        .agg(
            F.collect_list(F.when(block == low, entry)).alias("ours"),
            F.collect_list(F.when(block == high, entry)).alias("theirs"),
        )
    )
    return (
        block_pairs.withColumn("one", F.explode("ours"))
        .withColumn("two", F.explode("theirs"))
        .filter((low < high) | (F.col("one.item") < F.col("two.item")))
        .select("one.item", "two.item", F.col("one.weight") * F.col("two.weight"))
        .toDF("item", "other", "product")
    )


def find_similar_items(
    item_features: DataFrame,
    similarity_fn: Callable[[Column, Column, Column], Column],
    limit: int,
    min_shared: int = 1,
    decimals: int | None = None,
) -> DataFrame:
    """Return each `item`'s top `limit` `other` items, with `rank`, `shared` feature count and `score`.

    `item_features` has one row per `item` and `feature`, with a `weight`. `similarity_fn` is
    `jaccard` or `cosine`. Scores equal to `decimals` places are tied, and the smaller id ranks first.
    """
    item_features = materialize(
        item_features.select("item", "feature", F.col("weight").cast("double"))
    )
    norms = materialize(
        item_features.groupBy("item")
        .agg(F.count("*").alias("size"), F.sum(F.col("weight") ** 2).alias("norm"))
        .filter(F.col("size") >= min_shared)
        .drop("size")
    )
    reversed_pair = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    low = F.least("item", "other").alias("item")
    high = F.greatest("item", "other").alias("other")
    pairs = (
        compute_cooccurrences(
            join_lookup(
                item_features, norms, ["item"], "left_semi", spread_by=["feature"]
            )
        )
        .groupBy(low, high)
        .agg(F.count("*").alias("shared"), F.sum("product").alias("dot"))
        .filter(F.col("shared") >= min_shared)
        .select(
            "shared", "dot", F.inline(F.array(F.struct("item", "other"), reversed_pair))
        )
    )
    for join_key in ("item", "other"):
        renamed_norms = norms.toDF(join_key, f"{join_key}_norm")
        pairs = join_lookup(
            pairs, renamed_norms, [join_key], spread_by=["item", "other"]
        )
    scored = pairs.withColumn(
        "score", similarity_fn(*map(F.col, ("dot", "item_norm", "other_norm")))
    )
    ranking_score = F.col("score") if decimals is None else F.round("score", decimals)
    ranked = top_n(scored, ["item"], [ranking_score.desc(), "other"], limit)
    return ranked.select("item", "rank", "other", "shared", "score")
