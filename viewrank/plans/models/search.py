"""Storage and similarity search for show embeddings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.operators.audience import count_viewers
from viewrank.operators.neighbours import find_approximate_neighbours
from viewrank.plans.inputs import read_views
from viewrank.plans.models.embeddings import learn_embeddings
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table


def vector_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table in `output_dir` that stores each show's unit vector and viewer count."""
    schema = "show_id bigint, viewers bigint, vector array<double>"
    return Table(spark, f"{output_dir}/show_vectors", schema)


def save_vectors(table: Table, views: DataFrame, dimensions: int) -> None:
    """Learn and save a vector per viewed show. Zero vectors become the first basis vector."""
    fallback_vector = F.lit([1.0] + [0.0] * (dimensions - 1))
    nonzero_vector = F.when(F.exists("embedding", lambda x: x != 0), F.col("embedding"))
    embeddings = learn_embeddings(views, dimensions).join(
        count_viewers(views, "show_id"), "show_id"
    )
    table.replace(
        embeddings.withColumn("vector", nonzero_vector.otherwise(fallback_vector))
    )


def search_similar_shows(
    spark: SparkSession,
    data_dir: str,
    show_ids: Collection[int] | None = None,
    limit: int = 10,
) -> DataFrame:
    """Find the most similar shows using the vectors that `similar_show_search` saved in `data_dir`.

    `show_ids` selects the query shows and defaults to all. IDs without a vector are omitted.
    """
    table = vector_table(spark, data_dir)
    if not table.exists():
        raise FileNotFoundError(f"no show vectors in {data_dir}")
    vectors = table.read()
    queries = (
        vectors
        if show_ids is None
        else vectors.filter(F.col("show_id").isin([*map(int, show_ids)]))
    )
    search_inputs = (df.withColumnRenamed("show_id", "id") for df in (queries, vectors))
    columns = {"similar_ids": "other_id", "cosines": "cosine"}
    neighbours = (
        find_approximate_neighbours(*search_inputs, limit)
        .groupBy(F.col("id").alias("show_id"))
        .agg(
            *[
                collect_ordered(source_column, "rank").alias(name)
                for name, source_column in columns.items()
            ]
        )
    )
    coalesced_columns = {name: F.coalesce(name, F.array()) for name in columns}
    return queries.join(neighbours, "show_id", "left").withColumns(coalesced_columns)


def similar_show_search(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Learn and save show embeddings, then find the ten most similar shows for each show."""
    output_dir = output_dir or new_scratch_path(spark, "vectors")
    save_vectors(
        vector_table(spark, output_dir), read_views(spark, data_dir), dimensions
    )
    return search_similar_shows(spark, output_dir)
