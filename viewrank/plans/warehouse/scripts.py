"""Run user-supplied SQL scripts on Spark with bound parameters."""

import json
import re
import threading
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from viewrank.functions.times import TimestampLike, to_datetime
from viewrank.plans.inputs import VIEWING_TABLES
from viewrank.sources.files import read_as_stored, read_table
from viewrank.sources.schemas import SCHEMAS
from viewrank.sources.scratch import new_scratch_path
from viewrank.sources.tables import Table

_QUOTED_PATTERN = (
    r"""[rR]'[^']*'|[rR]"[^"]*"|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
_SQL_TOKEN_PATTERN = re.compile(
    rf"--[^\n]*|/\*|{_QUOTED_PATTERN}|END\s+(?:CASE|IF|FOR|LOOP|REPEAT|WHILE)\b|[.:]?\w+|\S",
    re.DOTALL | re.IGNORECASE,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")
_NESTING_DELTAS = {"BEGIN": 1, "CASE": 1, "END": -1, "END CASE": -1}

Parameters = Mapping[str, Any] | Sequence[Any]

# Temp views are session-scoped, so run one script at a time to avoid name collisions.
_temp_view_lock = threading.Lock()


def _tokenize(script: str) -> Iterator[tuple[str, int]]:
    """Yield each uppercased token with its end offset, skipping comments."""
    position = 0
    while token := _SQL_TOKEN_PATTERN.search(script, position):
        position = token.end()
        comment_depth = int(token[0] == "/*")
        while comment_depth:
            if not (delimiter := _COMMENT_DELIMITER_PATTERN.search(script, position)):
                raise ValueError("the script ends inside a comment")
            position = delimiter.end()
            comment_depth = comment_depth + (1 if delimiter[0] == "/*" else -1)
        if not token[0].startswith(("--", "/*")):
            yield " ".join(token[0].upper().split()), position


def _iter_statements(script: str) -> Iterator[str]:
    start, depth, previous_token = 0, 0, ";"
    for token, position in _tokenize(script):
        if depth or (token == "BEGIN" and previous_token in ";:"):
            depth += _NESTING_DELTAS.get(token, 0)
        elif token == ";":
            yield script[start : position - 1]
            start = position
        previous_token = token
    yield script[start:]


def split_statements(script: str | Sequence[str]) -> list[str]:
    """Return the non-empty statements, ignoring semicolons in quotes, comments and BEGIN blocks."""
    statements = _iter_statements(script) if isinstance(script, str) else script
    return [statement.strip() for statement in statements if any(_tokenize(statement))]


def sql_query(
    spark: SparkSession, script: str | Sequence[str], parameters: Parameters = ()
) -> DataFrame:
    """Run statements in order in this session and return the result of the last one.

    `script` is a semicolon-delimited string or a list of statements. Earlier queries are fully
    evaluated, so any failure aborts the script. Parameters are bound only to the last statement's
    `:name` or `?` markers. The DataFrame is empty if there are no statements or the last one has
    no result set.
    """
    statements = split_statements(script)
    if not statements:
        return spark.range(0).drop("id")
    for statement in statements[:-1]:
        if (df := spark.sql(statement)).columns:
            renamed_df = df.toDF(*map(str, range(len(df.columns))))
            renamed_df.write.format("noop").mode("append").save()
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    return spark.sql(statements[-1], sql_args or None)


@contextmanager
def _register_temp_views(
    spark: SparkSession, data_dir: str, tables: Collection[str]
) -> Iterator[None]:
    """Register the tables as temp views. On exit, drop them and restore any shadowed views."""
    with _temp_view_lock:
        views = spark.sql("SHOW VIEWS").collect()
        temp_view_names = {row.viewName.lower() for row in views if row.isTemporary}
        shadowed_views = {
            name: spark.table(name)
            for name in tables
            if name.lower() in temp_view_names
        }
        try:
            for name in tables:
                read_fn = read_table if name in SCHEMAS else read_as_stored
                read_fn(spark, data_dir, name).createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)


def _write_result(
    spark: SparkSession,
    data_dir: str,
    script: str,
    tables: Collection[str],
    parameters: Parameters,
    output_dir: str,
) -> DataFrame:
    with _register_temp_views(spark, data_dir, tables):
        df = sql_query(spark, script, parameters)
    if not df.columns:
        return df
    result_table = Table(spark, f"{output_dir}/result", df.schema.toNullable().toDDL())
    result_table.replace(df)
    return result_table.read()


def _read_bundled_script(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.spark.sql").read_text("utf-8")


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    script_file: str,
    output_dir: str,
    tables: Collection[str] = VIEWING_TABLES,
    parameters: str = "{}",
) -> DataFrame:
    """Run a SQL file against the given tables and write the last statement's output to `result`.

    `parameters` is a JSON object or array of values.
    """
    script = Path(script_file).read_text("utf-8")
    return _write_result(
        spark, data_dir, script, tables, json.loads(parameters), output_dir
    )


def sql_script_job(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-01-15 00:00:00",
    end: TimestampLike = "2024-02-11 23:59:59",
    output_dir: str | None = None,
) -> DataFrame:
    """Write a report of each show's unwatched content in a period, using a SQL script."""
    bounds = {
        "start": to_datetime(start).isoformat(),
        "end": to_datetime(end).isoformat(),
    }
    output_dir = output_dir or new_scratch_path(spark, "script")
    script = _read_bundled_script("idle_content")
    return _write_result(spark, data_dir, script, VIEWING_TABLES, bounds, output_dir)


def sql_script_ranking(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-01-15",
    end: TimestampLike = "2024-01-28",
    dma_id: int | None = 502,
    limit: int = 20,
) -> DataFrame:
    """Compute one market's ranking with a SQL script over temp views of the input tables."""
    parameters = {
        "period_start": to_datetime(start).isoformat(),
        "period_end": to_datetime(end).isoformat(),
        "dma_id": dma_id or 0,
        "length": limit,
    }
    with _register_temp_views(spark, data_dir, VIEWING_TABLES):
        return sql_query(spark, _read_bundled_script("market_ranking"), parameters)
