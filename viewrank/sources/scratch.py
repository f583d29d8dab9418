"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viewrank.sources.folders import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewrank-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/viewrank/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage.

    The result survives executor loss and gives the optimizer accurate size statistics. The files
    are deleted when the enclosing `scratch_scope` exits, or otherwise when the application ends.
    They are read back using `spark`, which defaults to the session of `df`.
    """
    spark = spark or df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "step"))
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(folder.path)
    scope = _scoped_folders.get()
    if scope is None:
        folder.file_system.deleteOnExit(folder.location)
    else:
        scope.append(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Immediately delete the files backing `materialize` results, which must not be read again."""
    for df in dfs:
        folder = _materialized_folders.pop(df)
        folder.file_system.delete(folder.location, True)
        folder.file_system.cancelDeleteOnExit(folder.location)


def materialize_and_release(previous_df: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize an iteration's result, then release the previous result it was computed from."""
    materialized_df = materialize(df)
    release(previous_df)
    return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete files materialized in this scope on exit, so long-running streams do not leak them."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.file_system.delete(folder.location, True)
