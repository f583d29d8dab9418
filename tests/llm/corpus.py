"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewrank.sources.scratch import materialize

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    block bucket copy count fingerprint folder host identity key label match n_removed n_words
    others pool rank row score shingle spans start template weight words
""".split()

# Edge-case IDs and texts: null, empty, whitespace-only, duplicate, tied, extreme and non-ASCII.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (None, None),
    (None, "no id at all"),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "with two texts"),
    (-(2**63), "ÉCOLE İstanbul STRAßE no break 😀 日本語 nul\x00byte \x1c\x85 end"),
    (2**63 - 1, "12345 !!! ... ---"),
]


def random_words(
    rng: Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate random words with a negligible chance of repeated word sequences."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(count)]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Materialize rows as a DataFrame backed by multiple files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return materialize(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).repartition(
            3
        )
    )


def make_df_with_conflicting_columns(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame (of documents by default) with all `CONFLICTING_COLUMN_NAMES` added."""
    return table(spark, rows, schema).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def positions_to_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open `(start, stop)` spans."""
    position_set = set(positions)
    starts = sorted(pos for pos in position_set if pos - 1 not in position_set)
    stops = sorted(pos + 1 for pos in position_set if pos + 1 not in position_set)
    return list(zip(starts, stops, strict=True))
