"""Exact distinct counts, updated incrementally per micro-batch with no cutoff for late data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewrank.operators.audience import IdColumns, id_count_aggregates, stack_ids
from viewrank.operators.tasks import estimate_partition_count
from viewrank.sources.scratch import materialize
from viewrank.sources.tables import Days, Table
from viewrank.streaming.runner import MicroBatch, collect_distinct_days


class RunningCounts:
    """Running per-group distinct counts of the `ids` columns and totals of the `sums` columns.

    State is kept in two tables: the ids counted so far and the totals. `group_schema` is the DDL of
    the grouping columns. The first is a date that partitions both tables, so a batch reads only the
    affected days or weeks, and executors hold no state between batches.

    A row can belong to several groups, so its second grouping column is an array of distinct
    values. Each id is shuffled and stored once with that array, which is exploded only for counting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_schema: str,
        ids: IdColumns,
        sums: Sequence[str] = (),
    ):
        fields = StructType.fromDDL(group_schema)
        self.group = fields.names
        self.ids = ids
        self.sums = sums
        day_column, self.folded, *other_columns = self.group
        self.sighting = [day_column, *other_columns, "kind", "id"]
        types = {field.name: field.dataType.simpleString() for field in fields}
        types |= {
            self.folded: f"array<{types[self.folded]}>",
            "kind": "int",
            "id": "string",
        }
        seen_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in types.items()
        )
        metric_fields = [f"{name} bigint" for name in ids] + [
            f"{name} decimal(38,6)" for name in sums
        ]
        totals_schema = ", ".join([group_schema, *metric_fields])
        self.seen = Table(
            spark, f"{path}_seen", seen_schema, (), day_column, rebalance=False
        )
        self.totals = Table(
            spark, f"{path}_totals", totals_schema, self.group, day_column
        )

    def advance(
        self, batch: MicroBatch, rows: DataFrame, publish: Callable[[DataFrame], None]
    ) -> None:
        """Aggregate a batch's `rows`, pass the updated totals to `publish`, then commit the state.

        Each table is committed after everything derived from it, so replaying a batch is idempotent.
        """
        if not batch.is_due(self.seen):
            return
        batch_ids = materialize(self._sightings(rows))
        days = collect_distinct_days(batch_ids, F.col(self.seen.day_column))
        new_ids = self._not_counted(batch_ids, days)
        if batch.is_due(self.totals):
            increments = new_ids
            if self.sums:
                partial_sums = batch_ids.filter("kind = 0").select(
                    *self.sighting, F.inline("parts")
                )
                increments = increments.unionByName(
                    partial_sums.drop("kind", "id"), allowMissingColumns=True
                )
            increments = increments.withColumn(self.folded, F.explode(self.folded))
            deltas = materialize(
                increments.groupBy(self.group).agg(
                    *id_count_aggregates(self.ids, self.sums)
                )
            )
            combined = deltas.unionByName(
                self.totals.read(days, among=deltas.select(self.group))
            )
            aggregates = [F.sum(name).alias(name) for name in (*self.ids, *self.sums)]
            updated_totals = materialize(combined.groupBy(self.group).agg(*aggregates))
            publish(updated_totals)
            self.totals.upsert(updated_totals, **batch.progress)
        self.seen.append(new_ids, **batch.progress)

    def _sightings(self, rows: DataFrame) -> DataFrame:
        """Collect each id's distinct group arrays into `parts`, with sums for the first id kind.

        Range partitioning colocates the ids of a day or small group, and splits large groups by id.
        """
        is_first_kind = F.col("kind") == 0
        partitioned = (
            stack_ids(rows, [*self.group, *self.sums], self.ids)
            .filter(is_first_kind | F.col("id").isNotNull())
            .select(
                *self.sighting,
                self.folded,
                *[F.when(is_first_kind, F.col(name)) for name in self.sums],
            )
            .toDF(*self.sighting, self.folded, *self.sums)
            .repartitionByRange(
                estimate_partition_count(rows, growth=8), *self.sighting
            )
        )
        sums = [F.sum(name).alias(name) for name in self.sums]
        partials = (
            partitioned.groupBy(*self.group, "kind", "id").agg(*sums)
            if sums
            else partitioned.distinct()
        )
        partial_struct = F.struct(self.folded, *self.sums)
        return partials.groupBy(self.sighting).agg(
            F.collect_list(partial_struct).alias("parts")
        )

    def _not_counted(self, batch_ids: DataFrame, days: Days) -> DataFrame:
        """Return the ids not yet counted in some group, each with an array of those groups."""
        ids = batch_ids.filter(F.col("id").isNotNull())
        join_key = F.struct(*self.sighting).alias("key")
        stored = self.seen.read(days, among=ids.select(self.sighting))
        seen_groups = stored.groupBy(join_key).agg(
            F.flatten(F.collect_list(self.folded)).alias("known")
        )
        batch_groups = F.flatten(F.col("parts")[self.folded])
        new_groups = F.array_except(batch_groups, F.coalesce("known", F.array())).alias(
            self.folded
        )
        joined = ids.select("*", join_key).join(materialize(seen_groups), "key", "left")
        return joined.select(*self.sighting, new_groups).filter(F.size(self.folded) > 0)
