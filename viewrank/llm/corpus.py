"""Corpus table access and DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column
from viewrank.sources.files import table_path
from viewrank.sources.scratch import materialize

# In Java regexes, whitespace is ASCII only: space, and tab through carriage return.
WORD_PATTERN = r"\S+"
# Ids may be null or duplicated, so results are joined to documents on the id and a row hash.
ROW_KEY = ("row_id", "row_hash")
# The prefilter bitmap has at most 2**_PREFILTER_BITS rows of 64 bits, regardless of the hash count.
_PREFILTER_BITS = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column(text), F.lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(
        column(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def split_words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into matches of `pattern`. The default splits on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def in_fold(doc_id: ColumnOrName, num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`. A null id is in no fold."""
    return (
        F.crc32(column(doc_id).cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def row_key() -> list[Column]:
    """Return a document's `ROW_KEY` columns. Rows with the same id and text share a key."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("row_id"),
        F.xxhash64("doc_id", "text").alias("row_hash"),
    ]


def prefilter_by_hash(
    df: DataFrame, lookup: DataFrame, hash_col: str, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose 64-bit `hash_col` may be in `lookup`, without shuffling `df`.

    Uses a broadcast bitmap, so false positives are possible. `left_anti` returns the complement.
    """
    word_index = F.shiftrightunsigned(hash_col, 64 - _PREFILTER_BITS)
    bit_index = F.col(hash_col).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = lookup.groupBy(word_index.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    might_contain = (bitmap["cell"] == word_index) & (
        F.getbit(bitmap["bits"], bit_index) == 1
    )
    return df.join(F.broadcast(bitmap), might_contain, how)


def attach(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join documents to materialized `results`, which must have at most one row per `ROW_KEY`.

    Result columns are null for unmatched documents and replace columns of the same name. Documents
    ruled out by the hash prefilter are not shuffled. The rest go through a join whose skewed
    partitions adaptive query execution can split.
    """
    keyed = docs.drop(*results.columns).select("*", *row_key())
    joined = prefilter_by_hash(keyed, results, "row_hash").join(
        results, list(ROW_KEY), "left"
    )
    unmatched = prefilter_by_hash(keyed, results, "row_hash", "left_anti")
    return joined.unionByName(unmatched, allowMissingColumns=True).drop(*ROW_KEY)


def sample_labels(labels: DataFrame, label_col: str, max_docs: int) -> DataFrame:
    """Sample up to `max_docs` rows of `doc_id` and `label` by hash, with a broadcast hint.

    Ignores rows with a null id or a label other than 0 or 1, and ids with conflicting labels.
    """
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(
            F.max(label_col).cast("int").alias("label"), F.min(label_col).alias("least")
        )
        .filter(F.col("label") == F.col("least"))
    )
    sampled = (
        consistent.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return F.broadcast(materialize(sampled))
