"""Builders for small test tables. Rows are tuples in column order, or dicts with nulls omitted."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewrank.sources.files import table_path
from viewrank.sources.schemas import SCHEMAS, schema_ddl

KEY_PREFIX = "recommender:popularity:curated:"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_timestamp(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, passing None through."""
    return None if text is None else datetime.fromisoformat(text)


def make_play(
    device_id: str | None, content_id: int | None, start: str | None, **overrides
) -> dict:
    """Build a playback log row for a one-minute play, with optional column overrides."""
    return {
        "device_id": device_id,
        "session_id": device_id,
        "content_id": content_id,
        "event_type_id": 1000,
        "playback_start": parse_timestamp(start),
        "playback_seconds": 60.0,
        "loaded_at": parse_timestamp(start or "2024-01-01"),
        **overrides,
    }


def make_catalog_rows(*content_ids: int) -> list[tuple]:
    """Build catalog rows that map each content ID one-to-one to a show with the same ID."""
    return [
        (content_id, content_id, f"Show {content_id}", "show")
        for content_id in content_ids
    ]


def make_job_row(
    seq: int, start: str | None, end: str | None, dma_id=None, item_count=10
) -> tuple:
    """Build a row for the ranking job queue."""
    return (
        seq,
        f"run-{seq}",
        parse_timestamp("2024-03-01"),
        start,
        end,
        dma_id,
        item_count,
    )


def make_arrow_table(table_name: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    columns = SCHEMAS[table_name]
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Build a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), schema_ddl(table_name)
    )


def write_tables(data_dir: Path | str, **tables: Iterable[tuple | Mapping]) -> str:
    """Append a Parquet file to each given table. Any other missing tables are created empty."""
    for table_name in SCHEMAS:
        path = Path(table_path(str(data_dir), table_name))
        if table_name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = make_arrow_table(table_name, tables.get(table_name, []))
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)
