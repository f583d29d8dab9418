"""Read input tables stored as NAME.parquet files or directories under a data directory.

`data_dir` may also be a comma-separated search path, in which case each table is read from the
first directory that contains it. Output tables have the same names as the inputs they replace, so
prepending one job's `output_dir` to `data_dir` makes the next job read its results.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.sources.folders import Folder
from viewrank.sources.schemas import SCHEMAS, schema_ddl
from viewrank.sources.tables import Table


def _cast_to_declared_type(
    name: str, source_type: str, declared_type: str
) -> Column | str:
    if source_type == declared_type:
        return name
    column = F.col(name)
    if source_type == "string" and declared_type == "double":
        # Map unparseable strings to NaN so they are treated as invalid rather than missing.
        column = F.when(
            column.isNotNull(),
            F.coalesce(column.try_cast(declared_type), F.lit(float("nan"))),
        )
    return column.cast(declared_type).alias(name)


def conform_to_schema(df: DataFrame, table: str, *extra_columns: str) -> DataFrame:
    """Select and cast the declared columns in schema order, followed by `extra_columns`.

    Raises ValueError if a declared column is missing.
    """
    declared_types = SCHEMAS[table]
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    missing = [name for name in declared_types if name not in source_types]
    if missing:
        raise ValueError(f"{table} lacks the columns {', '.join(missing)}")
    cast_columns = [
        _cast_to_declared_type(name, source_types[name], dtype)
        for name, dtype in declared_types.items()
    ]
    return df.select(*cast_columns, *extra_columns)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's plain Parquet files in a single data directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def resolve_table(spark: SparkSession, data_dir: str, table: str) -> Table | str:
    """Resolve a table name to another job's output `Table` or to a plain Parquet path."""
    for folder in str(data_dir).split(","):
        if output_table := Table.find(spark, f"{folder}/{table}"):
            return output_table
        if Folder(spark, table_path(folder, table)).exists():
            return table_path(folder, table)
    raise FileNotFoundError(f"no table {table} in {data_dir}")


def resolve_parquet_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Resolve a table's plain Parquet path, for incremental readers that process each file once."""
    path = resolve_table(spark, data_dir, table)
    if isinstance(path, Table):
        raise ValueError(
            f"{path.path} is a job's output, whose files may be superseded; "
            f"put the folder with {table}.parquet first"
        )
    return path


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group files by Parquet schema, reading their footers on the executors.

    Spark applies one file's schema to all files in a read and fills missing columns with nulls.
    A file whose footer Arrow cannot read is placed in its own group.
    """
    if len(files) <= 1:
        return [[file] for file in files]

    @F.arrow_udf("string")
    def read_schema_keys(urls: pa.Array) -> pa.Array:
        def read_schema_key(url: str) -> str:
            try:
                fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", url))
                return repr(list(pq.read_schema(path, filesystem=fs)))
            except (OSError, pa.ArrowException):
                return url

        return pa.array(map(read_schema_key, urls.to_pylist()), pa.string())

    files_df = spark.createDataFrame(pa.table({"file": list(files)}))
    groups = files_df.groupBy(read_schema_keys("file").alias("layout")).agg(
        F.collect_list("file")
    )
    return sorted(sorted(group) for _, group in groups.collect())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, enforcing its declared schema on every file.

    A job output partitioned by day keeps its partition column to allow partition pruning.
    """
    source = resolve_table(spark, data_dir, table)
    if isinstance(source, Table):
        return conform_to_schema(
            source.read(), table, *filter(None, [source.day_column])
        )
    df = spark.read.parquet(source)
    file_groups = group_files_by_schema(spark, df.inputFiles())
    if len(file_groups) <= 1:
        return conform_to_schema(df, table)
    dfs = [
        conform_to_schema(read_files(spark, group, basePath=source), table)
        for group in file_groups
    ]
    return reduce(DataFrame.union, dfs)


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read any table in `data_dir` using its stored schema."""
    source = resolve_table(spark, data_dir, table)
    return (
        source.read()
        if isinstance(source, Table)
        else spark.read.parquet(source, mergeSchema=True)
    )


def read_files(spark: SparkSession, files: Iterable[str], **options: str) -> DataFrame:
    """Read Parquet files that share a schema, given their URLs from `DataFrame.inputFiles`."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
    return spark.read.options(**options).parquet(*escaped_paths)


def read_output_or_input(output_table: Table, data_dir: str, table: str) -> DataFrame:
    """Read `output_table` if it exists, falling back to the input table on a job's first run."""
    return (
        output_table.read()
        if output_table.exists()
        else read_table(output_table.spark, data_dir, table)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    path = resolve_parquet_path(spark, data_dir, table)
    if spark.read.schema(schema_ddl(table)).parquet(path).inputFiles():
        # Validate existing files first: an explicit schema would fill missing columns with nulls.
        read_table(spark, data_dir, table)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob = re.sub(r"\.parquet$", "[.]parquet", path)
    reader = spark.readStream.schema(schema_ddl(table)).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(glob)
