"""Spark session setup for tests, with helpers to simulate cluster scale and inject failures."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from viewrank.operators import quantiles, similarity
from viewrank.session import build_session
from viewrank.sources.folders import Folder


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local Spark session that stores its files under `base_dir`."""
    java_options = (
        f"-XX:+UseParallelGC -Xms3g -Dderby.stream.error.file={base_dir / 'derby.log'}"
    )
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings, restoring the original values on exit."""
    original_settings = spark.conf.getAll
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)
            if name in original_settings:
                spark.conf.set(name, original_settings[name])


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small tables, in a time zone with daylight saving.

    Broadcast joins are disabled, keys are salted, row numbering uses range partitioning,
    and block sizes are reduced.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.windowGroupLimitThreshold": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "BAND_WIDTH", 600)
        patch.setattr(similarity, "ITEMS_PER_BLOCK", 2)
        yield


@contextmanager
def crash_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure between a table's data write and its commit, and expect the job to raise."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/commits"):
            raise OSError("made-up crash")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Folder, "create_text", fail_on_commit)
        yield


def run_concurrently(check: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Run `check` for each name and return the completed futures, keyed by name.

    Checks run in a thread pool because small jobs spend most of their time waiting.
    """
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the distinct `name` parameters of selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return list(dict.fromkeys(item.callspec.params["name"] for item in dependent_tests))
