"""Record a job's writes and physical plans to test properties that only matter at scale."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter


class RecordedWrite(NamedTuple):
    path: str
    plan: str
    columns: list[str]
    rows: int


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_writes() -> Iterator[list[RecordedWrite]]:
    """Yield a list that records every Parquet write made within the context."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path):
        original_write(writer, path)
        files = Path(urlparse(path).path).rglob("*.parquet")
        row_count = sum(pq.read_metadata(file).num_rows for file in files)
        writes.append(
            RecordedWrite(
                path, get_physical_plan(writer._df), writer._df.columns, row_count
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield writes


def collect_job_plans(job, *args) -> str:
    """Run a job and return the physical plans of its writes and its result."""
    with recorded_writes() as writes:
        result_df = job(*args)
    return "\n".join([*(write.plan for write in writes), get_physical_plan(result_df)])


def get_salted_join_strategies(plans: str) -> set[str]:
    """Return the strategies of joins whose keys include a salt column."""
    return set(re.findall(r"(\w+Join) \[[^\]]*salt#", plans))
