"""Show embeddings in which consecutively watched shows have similar vectors."""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.times import DAY
from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import with_row_number
from viewrank.operators.sequences import count_transitions
from viewrank.plans.inputs import read_views
from viewrank.plans.models.training import with_cluster
from viewrank.sources.scratch import materialize

# Preferences persist across sessions, so consecutive views may be up to a week apart.
NEIGHBOUR_GAP_SECONDS = 7 * DAY
# ALS shuffles data between every pair of blocks, so avoid tiny blocks on a large cluster.
MIN_SHOWS_PER_BLOCK = 500


def _build_cooccurrence_matrix(views: DataFrame, show_index: DataFrame) -> DataFrame:
    """Build a symmetric matrix of log-scaled transition counts between shows, with self-loops."""
    transitions = materialize(count_transitions(views, NEIGHBOUR_GAP_SECONDS))
    for join_key, index_column in (("show_id", "row"), ("next_show_id", "column")):
        lookup = show_index.toDF(join_key, index_column)
        transitions = join_lookup(
            transitions, lookup, [join_key], spread_by=["show_id", "next_show_id"]
        )
    return (
        transitions.select("row", "column", "moves")
        .union(transitions.select("column", "row", "moves"))
        .union(show_index.select("id", "id", F.lit(1)))
        .groupBy("row", "column")
        .agg(F.log1p(F.sum("moves")).alias("strength"))
    )


def learn_embeddings(
    views: DataFrame, dimensions: int = 16, seed: int = 1
) -> DataFrame:
    """Learn an L2-normalized `embedding` per viewed show, so dot products are cosine similarities.

    The co-occurrence matrix is factorized with alternating least squares, which keeps the vectors
    distributed across the cluster; Word2Vec would load all of them in every task.
    """
    distinct_shows = materialize(views.select("show_id").distinct())
    show_count = distinct_shows.count()
    if show_count == 0:
        return distinct_shows.withColumn("embedding", F.array().cast("array<double>"))
    show_index = with_row_number(distinct_shows, [], ["show_id"], "id")
    show_index = materialize(show_index.withColumn("id", F.col("id").cast("int")))
    parallelism = views.sparkSession.sparkContext.defaultParallelism
    num_blocks = min(parallelism, show_count // MIN_SHOWS_PER_BLOCK + 1)
    model = ALS(
        userCol="row",
        itemCol="column",
        ratingCol="strength",
        rank=dimensions,
        implicitPrefs=True,
        alpha=5.0,
        regParam=0.1,
        maxIter=6,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(materialize(_build_cooccurrence_matrix(views, show_index)))

    squared_norm = F.aggregate(
        "features", F.lit(0.0), lambda acc, x: acc + x.cast("double") ** 2
    )
    unit_vector = F.transform(
        "features", lambda x: F.zeroifnull(F.try_divide(x, F.col("length")))
    )
    factors = model.itemFactors.withColumn("length", F.sqrt(squared_norm)).join(
        show_index, "id"
    )
    return materialize(factors.select("show_id", unit_vector.alias("embedding")))


def find_similar_shows(
    embeddings: DataFrame, show_id: int, limit: int = 10
) -> DataFrame:
    """Return the `limit` other shows with the highest cosine similarity to `show_id`."""
    is_query = F.col("show_id") == show_id
    query_vector = embeddings.filter(is_query).select("embedding").scalar()
    products = F.zip_with("embedding", "asked", lambda a, b: a * b)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x).alias("cosine")
    similarities = (
        embeddings.filter(~is_query)
        .withColumn("asked", query_vector)
        .select("show_id", cosine)
    )
    return similarities.dropna().orderBy(F.desc("cosine"), "show_id").limit(limit)


def show_embeddings(
    spark: SparkSession, data_dir: str, dimensions: int = 16, collections: int = 12
) -> DataFrame:
    """Learn show embeddings from viewing sequences and cluster them into collections."""
    embeddings = learn_embeddings(read_views(spark, data_dir), dimensions)
    return with_cluster(embeddings, "embedding", "collection", collections)
