"""Run one ranking task end to end: rank a period and market, publish it and record the run."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.keys import NAMESPACE, result_key
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT, decode_published_items
from viewrank.plans.inputs import read_plays
from viewrank.plans.publishing.jobs import build_run_summary, run_table
from viewrank.plans.publishing.store import (
    publish_results,
    ranking_store,
    read_result,
    seed_store,
)
from viewrank.plans.ranking.popularity import rank_shows
from viewrank.sources.files import read_table
from viewrank.sources.scratch import materialize, new_scratch_path, scratch_scope
from viewrank.sources.tables import Table

logger = logging.getLogger(__name__)


def run_ranking_task(
    plays: DataFrame,
    store: Table,
    runs: Table,
    start: str,
    end: str,
    dma_id: int | None = None,
    item_count: int = DEFAULT_ITEM_LIMIT,
    run_id: str | None = None,
    namespace: str = NAMESPACE,
) -> Row:
    """Publish one ranking, upsert its run summary into `runs` and return the summary row.

    An empty ranking succeeds without publishing, so any existing payload for its key is preserved.
    """
    key = result_key(F.lit(start), F.lit(end), F.lit(dma_id).cast("bigint"), namespace)
    metadata_cols = {"result_key": key, "run_id": F.lit(run_id).cast("string")}
    with scratch_scope():
        ranking = materialize(rank_shows(plays, start, end, dma_id, item_count))
        show_count = ranking.count()
        if show_count:
            publish_results(store, ranking.withColumns(metadata_cols))
    job = plays.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("bigint").alias("job_seq"),
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        F.lit(dma_id).cast("bigint").alias("dma_id"),
        F.lit(item_count).alias("item_count"),
        F.lit(True).alias("valid"),
        F.lit(show_count).alias("shows"),
    )
    summary = build_run_summary(job.withColumns(metadata_cols))
    runs.upsert(summary)
    summary_row = summary.first()
    logger.info("ranking run: %s", summary_row.asDict(recursive=True))
    return summary_row


def refresh_ranking(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-08 00:00:00",
    end: str = "2024-01-14 23:59:59",
    dma_id: int | None = 501,
    item_count: int = DEFAULT_ITEM_LIMIT,
    run_id: str | None = None,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank one period and market, publish the ranking under its key and return it as stored."""
    output_dir = output_dir or new_scratch_path(spark, "refresh")
    store = ranking_store(spark, output_dir)
    runs = run_table(spark, output_dir)
    seed_store(store, read_table(spark, data_dir, "stored_payloads"))
    summary_row = run_ranking_task(
        read_plays(spark, data_dir),
        store,
        runs,
        start,
        end,
        dma_id,
        item_count,
        run_id,
        namespace,
    )
    published = read_result(
        store, [summary_row.result_key] if summary_row.rows_count else []
    )
    exploded_items = F.posexplode(decode_published_items("payload")).alias("at", "item")
    return published.select("result_key", exploded_items).select(
        "result_key",
        (F.col("at") + 1).alias("rank"),
        "item.*",
        F.lit(summary_row.rows_count).cast("bigint").alias("rows_count"),
    )
