"""Write a stream to output tables with exactly-once semantics.

Spark replays an interrupted batch from its checkpoint with the same batch ID and rows. Each table
commits the batch ID together with the data, so a replay skips tables that already committed it.
"""

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from viewrank.sources.folders import Folder
from viewrank.sources.scratch import materialize, scratch_scope
from viewrank.sources.tables import Table

# Session config for the trigger interval, e.g. "60 minutes". When set, streams run until stopped.
INTERVAL_SETTING = "spark.viewrank.stream.interval"


@dataclass(frozen=True)
class Feed:
    """A stream plus transformation `steps` applied to each micro-batch as a static DataFrame.

    Running in batch mode lets joins read current lookup data and lets adaptive query execution
    handle skewed keys.
    """

    stream: DataFrame
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def spark(self) -> SparkSession:
        """The stream's Spark session."""
        return self.stream.sparkSession

    def then(self, step: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Return a new feed with `step` appended."""
        return Feed(self.stream, (*self.steps, step))

    def narrow(self, step: Callable[[DataFrame], DataFrame]) -> "Feed":
        """Add a filter or projection, pushing it down to the stream if it is the first step."""
        return self.then(step) if self.steps else Feed(step(self.stream))

    def union(self, other: "Feed") -> "Feed":
        """Union two feeds by name, applying each feed's own steps. Missing columns are null."""
        left_stream = self.stream.selectExpr("struct(*) AS ours")
        right_stream = other.stream.selectExpr("struct(*) AS theirs")

        def apply_steps_per_feed(batch_df: DataFrame) -> DataFrame:
            left_df = self._through_steps(
                batch_df.filter("ours IS NOT NULL").select("ours.*")
            )
            right_df = other._through_steps(
                batch_df.filter("theirs IS NOT NULL").select("theirs.*")
            )
            return left_df.unionByName(right_df, allowMissingColumns=True)

        return Feed(
            left_stream.unionByName(right_stream, allowMissingColumns=True)
        ).then(apply_steps_per_feed)

    def store(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a micro-batch, apply any steps, and return the materialized result."""
        df = materialize(batch_df, self.spark)
        return materialize(self._through_steps(df)) if self.steps else df

    def _through_steps(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step(df)
        return df


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a named `stream`; `number` is its batch ID within the `checkpoint`."""

    rows: DataFrame
    stream: str
    checkpoint: str
    number: int

    @property
    def progress(self) -> dict[str, tuple[str, int]]:
        """The progress metadata that a table commits together with this batch's rows."""
        return {self.stream: (self.checkpoint, self.number)}

    def is_due(self, table: Table) -> bool:
        """Return True if the table has not yet committed this batch."""
        checkpoint_id, last_batch_id = table.progress(
            self.stream, (self.checkpoint, -1)
        )
        if checkpoint_id != self.checkpoint:
            raise RuntimeError(
                f"{table.path} was filled under another checkpoint, so rows would be lost or "
                "doubled; restore that checkpoint or start in a new output folder"
            )
        return last_batch_id < self.number


def _get_checkpoint_id(checkpoint_dir: Folder) -> str:
    if not checkpoint_dir.holds("identity"):
        checkpoint_dir.create_text("identity", uuid.uuid4().hex)
    return checkpoint_dir.read_text("identity")


def run_stream(
    source: Feed | DataFrame,
    name: str,
    output_dir: str,
    apply_batch: Callable[[MicroBatch], None],
    reads_once: bool = False,
) -> None:
    """Run `apply_batch` on all available input, or continuously if `INTERVAL_SETTING` is set.

    Each batch is materialized first so that `apply_batch` can read it repeatedly, unless
    `reads_once` is set and the feed has no steps. The checkpoint is kept in `output_dir` alongside
    the tables because their committed batch IDs are only valid for that checkpoint.
    """
    feed = source if isinstance(source, Feed) else Feed(source)
    spark = feed.spark
    checkpoint_dir = Folder(spark, f"{output_dir}/checkpoints/{name}")
    checkpoint_id = _get_checkpoint_id(checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_df = (
                batch_df if reads_once and not feed.steps else feed.store(batch_df)
            )
            apply_batch(MicroBatch(batch_df, name, checkpoint_id, batch_id))

    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = feed.stream.writeStream.option("checkpointLocation", checkpoint_dir.path)
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream_chain(spark: SparkSession, *streams: Callable[[], None]) -> None:
    """Run dependent streams sequentially, or concurrently if `INTERVAL_SETTING` is set.

    In concurrent mode, once any stream terminates, all queries started in the session since this
    call began are stopped.
    """
    if not spark.conf.get(INTERVAL_SETTING, None):
        for stream in streams:
            stream()
        return
    existing_query_ids = {query.id for query in spark.streams.active}
    with ThreadPoolExecutor(len(streams)) as pool:
        futures = [pool.submit(stream) for stream in streams]
        wait(futures, return_when=FIRST_COMPLETED)
        while wait(futures, timeout=1).not_done:
            for query in spark.streams.active:
                if query.id not in existing_query_ids:
                    query.stop()
    for future in futures:
        future.result()


def collect_distinct_days(df: DataFrame, day: Column) -> list[date | None]:
    """Collect a batch's distinct days for partition pruning. The date range bounds the result."""
    return [row[0] for row in df.select(day).distinct().collect()]
