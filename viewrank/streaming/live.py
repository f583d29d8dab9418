"""End-to-end service as three chained streams: ingestion, hourly ranking and request serving.

All times come from the data, not the wall clock. A play counts from the first hour boundary at or
after its `loaded_at`, and a request is served the ranking as of the latest hour boundary.
Out-of-order input updates the affected rankings and then their responses, so the result is
independent of how the input is batched.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import nulls_last_key
from viewrank.functions.keys import NAMESPACE, parse_key
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT, ITEM_FIELDS, slice_items
from viewrank.functions.times import (
    HOUR,
    time_bucket,
    time_bucket_start,
    microseconds,
    week_of,
)
from viewrank.operators.documents import decode_payloads
from viewrank.operators.joins import join_lookup, join_point_in_time
from viewrank.operators.plays import (
    SHOW_COLUMNS,
    explode_markets,
    with_week_start,
    to_plays,
)
from viewrank.operators.ranks import ranking_order, top_n
from viewrank.operators.tasks import repartition_by_size
from viewrank.plans.inputs import read_tables
from viewrank.plans.publishing.store import with_week_key
from viewrank.plans.ranking.weekly import CHART_KEYS
from viewrank.plans.serving.requests import filter_accepted_requests
from viewrank.sources.files import stream_table
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table
from viewrank.streaming.runner import (
    MicroBatch,
    collect_distinct_days,
    run_stream_chain,
    run_stream,
)

_VIEWER_KEY = (*CHART_KEYS, *SHOW_COLUMNS, "device_id")
_REQUEST_COLUMNS = (
    "request_id",
    "week_start",
    "result_key",
    "refreshed_at",
    "item_limit",
)
_HISTORY_TYPE = (
    "array<struct<hour:bigint,entries:array<struct<minus_viewers:bigint,show:struct<"
    "no_show_id:boolean,show_id:bigint,no_show_title:boolean,show_title:string>>>>>"
)


def _append_hourly_ranking(history: Column, change: Column) -> Column:
    """Merge one hour's updated counts into the latest ranking and append the top N to `history`."""
    previous_entries = F.coalesce(
        F.try_element_at(history, F.lit(-1))["entries"], F.array()
    )
    changed = change["entries"]
    unchanged = F.filter(
        previous_entries,
        lambda entry: ~F.array_contains(changed["show"], entry["show"]),
    )
    entries = F.slice(F.sort_array(F.concat(changed, unchanged)), 1, DEFAULT_ITEM_LIMIT)
    return F.concat(history, F.array(change.withField("entries", entries)))


def _to_item_struct(entry: Column) -> Column:
    return F.struct(
        entry["show"]["show_id"].cast("string").alias("id"),
        entry["show"]["show_title"].alias("title"),
        F.lit("show").alias("type"),
    )


def build_chart_versions(viewer_deltas: DataFrame, namespace: str) -> DataFrame:
    """Build each chart's version history from the viewers its shows `gained` in each `hour`.

    Viewer counts never decrease, so a count outside the top N of its hour's updates can never
    enter the chart. This bounds each chart to N entries per hour, regardless of how many shows and
    viewers it has.
    """
    cumulative_window = Window.partitionBy(*CHART_KEYS, *SHOW_COLUMNS).orderBy("hour")
    viewer_counts = (
        repartition_by_size(viewer_deltas, *CHART_KEYS, *SHOW_COLUMNS, growth=16)
        .groupBy(*CHART_KEYS, *SHOW_COLUMNS, "hour")
        .agg(F.sum("gained").alias("gained"))
        .withColumn("viewers", F.sum("gained").over(cumulative_window))
    )
    entry = F.struct(
        (-F.col("viewers")).alias("minus_viewers"),
        nulls_last_key(*SHOW_COLUMNS).alias("show"),
    )
    changes = F.sort_array(F.collect_list(F.struct("hour", "entries"))).cast(
        _HISTORY_TYPE
    )
    history = F.aggregate(
        "changes", F.array().cast(_HISTORY_TYPE), _append_hourly_ranking
    )
    payload = F.to_json(
        F.transform("entries", _to_item_struct), {"ignoreNullFields": "false"}
    )
    chart_window = Window.partitionBy(*CHART_KEYS).orderBy("hour")
    versions = (
        top_n(viewer_counts, [*CHART_KEYS, "hour"], ranking_order(), DEFAULT_ITEM_LIMIT)
        .groupBy(*CHART_KEYS, "hour")
        .agg(F.collect_list(entry).alias("entries"))
        .groupBy(*CHART_KEYS)
        .agg(changes.alias("changes"))
        .select(*CHART_KEYS, F.inline(history))
        .withColumn("payload", payload)
        .withColumn("previous", F.lag("payload").over(chart_window))
        .filter(~F.col("payload").eqNullSafe(F.col("previous")))
        .withColumn("valid_from", time_bucket_start("hour", HOUR))
        .withColumn("valid_to", F.lead("valid_from").over(chart_window))
    )
    keyed_versions = with_week_key(versions, namespace)
    return keyed_versions.select(
        "week_start", "result_key", "valid_from", "valid_to", "payload"
    )


class LiveService:
    """The service's output tables and the micro-batch handler for each stream.

    All tables except the raw `log` are partitioned by week, and each batch reads only the
    partitions it affects.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, namespace: str
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = output_dir
        self.namespace = namespace

        def make_weekly_table(
            name: str, schema: str, *key: str, rebalance: bool = True
        ) -> Table:
            path = f"{output_dir}/live_{name}"
            full_schema = f"week_start date, {schema}"
            return Table(
                spark, path, full_schema, key, "week_start", rebalance=rebalance
            )

        show_ddl = "market string, show_id bigint, show_title string"
        item_ddl = ",".join(f"{name}:string" for name in ITEM_FIELDS)
        validity_ddl = "valid_from timestamp_ntz, valid_to timestamp_ntz"
        request_ddl = "request_id bigint, result_key string, refreshed_at timestamp_ntz, item_limit int"
        self.log = Table(spark, f"{output_dir}/live_log", schema_ddl("playback_log"))
        self.viewers = make_weekly_table(
            "viewers",
            f"{show_ddl}, device_id string, hour bigint",
            *_VIEWER_KEY,
            rebalance=False,
        )
        self.gains = make_weekly_table(
            "gains", f"{show_ddl}, hour bigint, gained bigint", rebalance=False
        )
        self.lists = make_weekly_table(
            "lists",
            f"result_key string, {validity_ddl}, payload string",
            "result_key",
            "valid_from",
        )
        self.responses = make_weekly_table(
            "responses",
            f"{request_ddl}, items array<struct<{item_ddl}>>",
            "result_key",
            "request_id",
        )

    def run(self) -> None:
        """Run the three streams on all available input, or continuously with a trigger interval."""
        for upstream_table in (self.log, self.lists):
            if not upstream_table.exists():
                upstream_table.replace(upstream_table.read())
        log = stream_table(self.spark, self.data_dir, "playback_log")
        requests = stream_table(self.spark, self.data_dir, "curated_requests")
        serving_events = requests.unionByName(
            self.lists.stream_commits(), allowMissingColumns=True
        )
        log_commits = self.log.stream_commits()
        run_stream_chain(
            self.spark,
            lambda: run_stream(
                log, "live_log", self.output_dir, self._land, reads_once=True
            ),
            lambda: run_stream(log_commits, "live_lists", self.output_dir, self._rank),
            lambda: run_stream(
                serving_events, "live_responses", self.output_dir, self._answer
            ),
        )

    def _land(self, batch: MicroBatch) -> None:
        if batch.is_due(self.log):
            self.log.append(batch.rows, **batch.progress)

    def _rank(self, batch: MicroBatch) -> None:
        # The viewers table is committed last, so a replay detects the same viewer updates.
        if not batch.is_due(self.viewers):
            return
        lookups = read_tables(self.spark, self.data_dir, "show_catalog", "excluded_ips")
        plays = explode_markets(
            with_week_start(to_plays(self.log.added_by(batch.rows), *lookups))
        )
        first_hour = time_bucket(F.min("loaded_at") - microseconds(1), HOUR) + 1
        batch_viewers = materialize(
            plays.groupBy(*_VIEWER_KEY).agg(first_hour.alias("hour"))
        )
        weeks = collect_distinct_days(batch_viewers, F.col("week_start"))
        stored_viewers = self.viewers.read(
            weeks, among=batch_viewers.select(*_VIEWER_KEY)
        )
        viewer_key = F.struct(*_VIEWER_KEY).alias("viewer")
        viewer_updates = materialize(
            batch_viewers.select("*", viewer_key)
            .join(
                stored_viewers.select(viewer_key, F.col("hour").alias("was")),
                "viewer",
                "left",
            )
            .filter(F.col("was").isNull() | (F.col("hour") < F.col("was")))
            .drop("viewer")
        )
        if batch.is_due(self.gains):
            self.gains.append(_compute_viewer_deltas(viewer_updates), **batch.progress)
        if batch.is_due(self.lists):
            viewer_deltas = self.gains.read(
                weeks, among=viewer_updates.select(*CHART_KEYS)
            )
            versions = materialize(build_chart_versions(viewer_deltas, self.namespace))
            stored_versions = self.lists.read(
                weeks, among=versions.select("result_key")
            )
            key_columns = ["week_start", *self.lists.key]
            obsolete_keys = stored_versions.select(key_columns).subtract(
                versions.select(key_columns)
            )
            self.lists.upsert(
                versions.subtract(stored_versions), obsolete_keys, **batch.progress
            )
        self.viewers.upsert(viewer_updates, **batch.progress)

    def _answer(self, batch: MicroBatch) -> None:
        if not batch.is_due(self.responses):
            return
        requests = materialize(
            self._new_requests(batch.rows).union(self._outdated(batch.rows))
        )
        lookup_keys = requests.select("result_key", "refreshed_at").distinct()
        weeks = collect_distinct_days(requests, F.col("week_start"))
        versions = materialize(
            self.lists.read(weeks, among=requests.select("result_key"))
        )
        effective_versions = materialize(
            _match_requests_to_versions(lookup_keys, versions).join(
                versions, list(self.lists.key)
            )
        )
        (payload_bytes,) = effective_versions.agg(
            F.zeroifnull(F.sum(F.octet_length("payload")))
        ).first()
        rankings = decode_payloads(effective_versions).select(
            *lookup_keys.columns, "elements", "first_bad"
        )
        joined = join_lookup(
            requests,
            rankings,
            lookup_keys.columns,
            "left",
            spread_by=["request_id"],
            lookup_bytes=payload_bytes,
        )
        items = slice_items(F.col("elements.item"), "first_bad", "item_limit")
        self.responses.upsert(joined.withColumn("items", items), **batch.progress)

    def _new_requests(self, events: DataFrame) -> DataFrame:
        accepted = filter_accepted_requests(events, self.namespace)
        return (
            accepted.select("*", parse_key("result_key", self.namespace))
            .withColumn("week_start", week_of("period_start"))
            .withColumn(
                "refreshed_at",
                time_bucket_start(time_bucket("requested_at", HOUR), HOUR),
            )
            .select(*_REQUEST_COLUMNS)
        )

    def _outdated(self, events: DataFrame) -> DataFrame:
        """Return requests that were served before the ranking for their hour was last published."""
        published = self.lists.added_by(events.select("value").dropna())
        weeks = collect_distinct_days(published, F.col("week_start"))
        responses = self.responses.read(weeks, among=published.select("result_key"))
        return (
            _match_requests_to_versions(responses.select(*_REQUEST_COLUMNS), published)
            .select(*_REQUEST_COLUMNS)
            .distinct()
        )


def _compute_viewer_deltas(viewer_updates: DataFrame) -> DataFrame:
    """Sum viewer deltas: +1 in the new first-seen `hour` and -1 in the previous one (`was`)."""
    stacked_deltas = F.stack(F.lit(2), "hour", F.lit(1), "was", F.lit(-1)).alias(
        "hour", "step"
    )
    # A play with a null device ID adds no viewer, but still puts its show on the chart.
    net_delta = F.sum(
        F.when(F.col("device_id").isNotNull(), F.col("step")).otherwise(0)
    )
    deltas = viewer_updates.select(*_VIEWER_KEY, stacked_deltas).filter(
        F.col("hour").isNotNull()
    )
    return deltas.groupBy(*CHART_KEYS, *SHOW_COLUMNS, "hour").agg(
        net_delta.alias("gained")
    )


def _match_requests_to_versions(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Return requests with a version valid at `refreshed_at`, plus that version's `valid_from`."""
    intervals = versions.select("result_key", "valid_from", "valid_to")
    spread_by = requests.columns
    matched = join_point_in_time(
        requests, intervals, "refreshed_at", "result_key", spread_by=spread_by
    )
    return matched.drop("valid_to")


def stream_live_service(
    spark: SparkSession,
    data_dir: str,
    namespace: str = NAMESPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest plays, republish weekly rankings hourly, and serve each request as of its hour."""
    service = LiveService(
        spark, data_dir, output_dir or new_scratch_path(spark, "live"), namespace
    )
    service.run()
    show_ids = F.col("items.id").cast("array<bigint>").alias("show_ids")
    return service.responses.read().select("request_id", "refreshed_at", show_ids)
