"""Read and delete keys in bulk. Keys are matched exactly, never as patterns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.operators.joins import join_lookup
from viewrank.operators.ranks import with_row_number, top_n
from viewrank.plans.publishing.store import ranking_store
from viewrank.plans.store.keyspace import join_keys, read_store, merge_store_rows
from viewrank.sources.files import read_output_or_input, read_table
from viewrank.sources.schemas import schema_ddl
from viewrank.sources.scratch import materialize, new_scratch_path
from viewrank.sources.tables import Table

COLLECTION_KINDS = ("hash", "list", "set", "zset")


def _if_kind(value: Column, *kinds: str) -> Column:
    return F.when(F.col("kind").isin(*kinds), value)


def _sortable_element() -> Column:
    """Pack a collection element into a struct that sorts in the read order for its `kind`."""
    return F.struct(
        _if_kind(F.col("field_name"), "hash").alias("field_name"),
        _if_kind(F.col("list_index"), "list").alias("list_index"),
        _if_kind(F.col("score"), "zset").alias("score"),
        "entry_value",
    )


def _collection_columns(elements: Column) -> list[Column]:
    """Map sorted elements to `hash_fields`, `members` or `scored_members`, depending on `kind`."""
    values = elements["entry_value"]
    hash_fields = F.transform(
        elements, lambda element: element.dropFields("list_index", "score")
    )
    scored_members = F.zip_with(
        values,
        elements["score"],
        lambda value, score: F.struct(value.alias("member"), score.alias("score")),
    )
    members = F.coalesce(
        _if_kind(values, "list"), _if_kind(F.array_distinct(values), "set")
    )
    return [
        _if_kind(hash_fields, "hash").alias("hash_fields"),
        members.alias("members"),
        _if_kind(scored_members, "zset").alias("scored_members"),
    ]


def _get_command_keys(commands: DataFrame, verb: str) -> DataFrame:
    """Return each `store_key` targeted by a `verb` command, with its lowest `command_id`."""
    matching_commands = commands.filter(
        (F.col("verb") == verb) & F.col("key_text").isNotNull()
    )
    first_command_id = F.min("command_id").alias("command_id")
    return matching_commands.groupBy(F.col("key_text").alias("store_key")).agg(
        first_command_id
    )


def read_values(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full value of each distinct `store_key` in the column for its `kind`.

    Missing keys have kind 'none', and unknown kinds have no value. If a key has multiple kinds,
    the first in sort order is used. Each value is collected into one row, so it must fit in a
    single task; `read_elements` has no such limit.
    """
    elements = F.sort_array(
        F.collect_list(_if_kind(_sortable_element(), *COLLECTION_KINDS))
    )
    text = F.max(_if_kind(F.col("entry_value"), "string"))
    values = (
        join_keys(store, keys, "left_semi")
        .groupBy("store_key", "kind")
        .agg(text.alias("text_value"), elements.alias("elements"))
    )
    joined = keys.join(top_n(values, ["store_key"], ["kind"], 1), "store_key", "left")
    kind = F.coalesce("kind", F.lit("none")).alias("kind")
    return joined.select(
        "store_key", kind, "text_value", *_collection_columns(F.col("elements"))
    )


def read_elements(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row per collection element, with its `position`, for each distinct `store_key`."""
    collections = join_keys(
        store.filter(F.col("kind").isin(*COLLECTION_KINDS)), keys, "left_semi"
    )
    # Deduplicate set members; other kinds keep their duplicates.
    copy_count = F.when(F.col("kind") == "set", 1).otherwise(F.count("*"))
    elements = (
        collections.groupBy("store_key", "kind", _sortable_element().alias("element"))
        .agg(copy_count.alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    order_by = ["element", "copy"]
    numbered = with_row_number(
        materialize(elements), ["store_key", "kind"], order_by, "position"
    )
    element_fields = [
        f"element.{name}" for name in ("field_name", "entry_value", "score")
    ]
    return numbered.select("store_key", "kind", "position", *element_fields)


def delete_keys(
    df: DataFrame, commands: DataFrame, key_column: str = "store_key"
) -> DataFrame:
    """Filter out rows whose `key_column` is targeted by a 'delete' command."""
    keys_to_delete = _get_command_keys(commands, "delete").select(
        F.col("store_key").alias(key_column)
    )
    return join_lookup(
        df, keys_to_delete, [key_column], "left_anti", spread_by=df.columns
    )


def compute_deletion_outcomes(store: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the outcome of each 'delete' command. Repeat deletes of a key report 'not_found'."""
    matched_entries = join_keys(store, _get_command_keys(commands, "delete"), "inner")
    deleted_counts = matched_entries.groupBy("command_id").agg(
        F.count("*").alias("rows")
    )
    deletes = commands.filter(F.col("verb") == "delete")
    return deletes.join(deleted_counts, "command_id", "left").select(
        "command_id",
        "key_text",
        F.when(F.col("rows").isNull(), "not_found")
        .otherwise("deleted")
        .alias("status"),
        F.zeroifnull("rows").alias("entries_removed"),
    )


def entry_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table of non-ranking store entries in `output_dir`."""
    return Table(spark, f"{output_dir}/store_entries", schema_ddl("store_entries"))


def read_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full value of each requested key: a string, hash, list, set or sorted set."""
    keys = _get_command_keys(read_table(spark, data_dir, "key_commands"), "get").select(
        "store_key"
    )
    return read_values(read_store(spark, data_dir), keys)


def read_store_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested collections as one row per element, supporting collections of any size."""
    keys = _get_command_keys(read_table(spark, data_dir, "key_commands"), "get").select(
        "store_key"
    )
    return read_elements(read_store(spark, data_dir), keys)


def delete_store_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the store without the deleted keys and report each command as deleted or not found."""
    output_dir = output_dir or new_scratch_path(spark, "keyspace")
    entries_table = entry_table(spark, output_dir)
    rankings_table = ranking_store(spark, output_dir)
    entries = read_output_or_input(entries_table, data_dir, "store_entries")
    payloads = read_output_or_input(rankings_table, data_dir, "stored_payloads")
    commands = read_table(spark, data_dir, "key_commands")
    # Delete entries first: one shadowed by a payload must not reappear if the job fails in between.
    entries_table.replace(delete_keys(entries, commands))
    rankings_table.replace(delete_keys(payloads, commands, "result_key"))
    return compute_deletion_outcomes(merge_store_rows(entries, payloads), commands)
