"""Catalog quality checks. Rankings use the catalog as is, so its issues affect their metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators.joins import join_lookup
from viewrank.operators.plays import SHOW_COLUMNS
from viewrank.operators.ranks import with_row_number, top_n
from viewrank.plans.inputs import read_tables
from viewrank.plans.warehouse.edits import edit_catalog
from viewrank.sources.files import read_table
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table


def _null_unless_above(value: Column, threshold: int) -> Column:
    return F.when(value > threshold, value)


def _aggregate_issues(
    entries: DataFrame, key_col: str, **issue_exprs: Column
) -> DataFrame:
    return (
        entries.groupBy(F.col(key_col).alias("subject_id"))
        .agg(*[expr.alias(issue) for issue, expr in issue_exprs.items()])
        .unpivot("subject_id", list(issue_exprs), "problem", "amount")
        .dropna()
    )


def find_conflicts(catalog: DataFrame) -> DataFrame:
    """Return one row per issue type and affected content or show id.

    'repeated_row' inflates a content item's minutes, 'several_shows' attributes its plays to
    multiple shows, 'several_titles' splits a show across ranking rows, and 'unservable' (a null
    show id or title) causes an empty response for any ranking that includes it.
    """
    entries = catalog.groupBy("content_id", *SHOW_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    is_incomplete = F.col("show_id").isNull() | F.col("show_title").isNull()
    content_issues = _aggregate_issues(
        entries,
        "content_id",
        repeated_row=_null_unless_above(F.sum(F.col("copies") - 1), 0),
        several_shows=_null_unless_above(F.count_distinct("show_id"), 1),
        unservable=F.sum(F.when(is_incomplete, F.col("copies"))),
    )
    show_issues = _aggregate_issues(
        entries.select(*SHOW_COLUMNS).distinct(),
        "show_id",
        several_titles=_null_unless_above(F.count("*"), 1),
    )
    return content_issues.unionByName(show_issues).select(
        "problem", "subject_id", "amount"
    )


def build_title_updates(catalog: DataFrame) -> DataFrame:
    """Build updates that standardize content on its show's most frequent non-empty title.

    An update overwrites every row for a content id, so content mapped to multiple shows or item
    types is left for manual review.
    """
    title_counts = (
        catalog.filter(F.col("show_title") != "").groupBy(*SHOW_COLUMNS).count()
    )
    canonical_titles = top_n(
        title_counts, ["show_id"], [F.desc("count"), "show_title"], 1
    ).select(*SHOW_COLUMNS)
    mapping = F.struct("show_id", "item_type")
    title = F.struct("show_title")
    content_items = (
        catalog.filter(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            F.when(F.min(mapping) == F.max(mapping), F.min(mapping)).alias("filing"),
            F.when(F.min(title) == F.max(title), F.min("show_title")).alias(
                "only_title"
            ),
        )
        .select("content_id", "filing.*", "only_title")
    )
    joined = join_lookup(
        content_items, canonical_titles, ["show_id"], spread_by=["content_id"]
    )
    return joined.filter(~F.col("only_title").eqNullSafe(F.col("show_title"))).drop(
        "only_title"
    )


def command_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of catalog commands under `output_dir`."""
    return Table(
        spark, f"{output_dir}/catalog_commands", schema_ddl("catalog_commands")
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog issues that inflate minutes or split one show across multiple ranking rows."""
    return find_conflicts(read_table(spark, data_dir, "show_catalog"))


def propose_title_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Queue updates that fix inconsistent show titles, sequenced after the pending commands."""
    catalog, pending = read_tables(spark, data_dir, "show_catalog", "catalog_commands")
    updates = materialize(
        build_title_updates(materialize(edit_catalog(catalog, pending)))
    )
    max_pending_seq = pending.agg(F.zeroifnull(F.max("command_seq"))).scalar()
    proposed = with_row_number(updates, [], ["content_id"], "place").select(
        (max_pending_seq + F.col("place")).alias("command_seq"), *catalog.columns
    )
    commands = proposed.withColumns(
        {"issued_at": F.localtimestamp(), "verb": F.lit("update")}
    )
    table = command_table(spark, output_dir or new_scratch_path(spark, "titles"))
    table.replace(pending.unionByName(commands))
    return proposed
