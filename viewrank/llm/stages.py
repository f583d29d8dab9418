"""Document pipeline stages, each with the signature (spark, docs, data_dir) -> documents.

Every stage preserves its input columns, regardless of name, and returns no rows for empty input.
See the underlying operator for how nulls, ties, duplicate rows and long texts are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.corpus import WORD_PATTERN, read_corpus_table
from viewrank.llm.decontamination import drop_contaminated
from viewrank.llm.mixing import MixConfig, mix_documents
from viewrank.llm.queries import train_toxicity_with_holdout
from viewrank.llm.simhash import drop_near_duplicates
from viewrank.llm.substrings import remove_repeated_windows
from viewrank.llm.toxicity import drop_toxic


def _apply_to_columns(
    docs: DataFrame, input_cols: list[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to `input_cols`, packing the rest in a struct to avoid name collisions."""
    passthrough = F.struct(
        *[f"`{name}`" for name in docs.columns if name not in input_cols], "doc_id"
    )
    result_df = transform(docs.select(*input_cols, passthrough.alias("others")))
    output_cols = [
        result_df[name] if name in input_cols else result_df["others"][name]
        for name in docs.columns
    ]
    return result_df.select(*output_cols).toDF(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on `docs` and the labels in `data_dir`, then drop toxic documents."""
    return drop_toxic(docs, train_toxicity_with_holdout(docs, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove word windows seen in earlier documents, update `n_chars` and drop emptied rows."""

    def deduplicate_passages(df: DataFrame) -> DataFrame:
        is_unchanged = F.col("n_removed") == 0
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduplicated_df = remove_repeated_windows(df).filter(
            is_unchanged | F.col("text").rlike(WORD_PATTERN)
        )
        return deduplicated_df.withColumn("n_chars", n_chars)

    return _apply_to_columns(docs, ["doc_id", "text", "n_chars"], deduplicate_passages)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a window with the benchmark in `data_dir`."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return _apply_to_columns(
        docs, ["doc_id", "text"], lambda df: drop_contaminated(df, benchmark_df)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in the training mix, with `epoch` and `position`."""
    return mix_documents(docs, MixConfig())
