"""Decode, validate and repair stored ranking payloads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.functions.columns import collect_ordered
from viewrank.functions.json_values import (
    as_array,
    as_integer,
    as_number,
    as_string,
    member,
)
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.documents import decode_payloads, with_parsed_json
from viewrank.plans.publishing.store import ranking_store
from viewrank.sources.files import read_output_or_input, read_table
from viewrank.sources.scratch import materialize, new_scratch_path

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Tokenizes valid JSON into braces, brackets, commas and the text between. Strings are never split.
_JSON_TOKEN_PATTERN = r"(?s)[{}\[\],]|(?:" + _JSON_STRING_PATTERN + r'|[^"{}\[\],]++)++'


def explode_payload_items(payloads: DataFrame) -> DataFrame:
    """Explode JSON array payloads into one row per element, flagging valid items in `is_item`."""
    elements = F.posexplode("elements").alias("at", "element")
    exploded = decode_payloads(payloads).select("result_key", elements)
    position = (F.col("at") + 1).alias("position")
    return exploded.select("result_key", position, "element.is_item", "element.item.*")


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return a validation `verdict` for each key's payload.

    'bad_tail' only affects requests for more than the default number of items.
    """
    length = F.array_size("elements")
    verdict = (
        F.when(F.col("document").isNull(), "malformed")
        .when(length.isNull(), "not_array")
        .when(length == 0, "empty")
        .when(F.col("first_bad") <= DEFAULT_ITEM_LIMIT, "bad_item")
        .when(F.col("first_bad").isNotNull(), "bad_tail")
        .otherwise("ok")
    )
    return decode_payloads(payloads).select(
        "result_key", verdict.alias("verdict"), length.alias("elements"), "first_bad"
    )


def _is_ranking_row(element: Column) -> Column:
    return (
        as_integer(member(element, "show_id")).isNotNull()
        & as_string(member(element, "show_title")).isNotNull()
        & member(element, "id").isNull()
    )


def _item_json_prefix(element: Column) -> Column:
    """Build the JSON prefix '{"id":...,"title":...,"type":"show"' for a ranking row."""
    item = F.struct(
        as_integer(member(element, "show_id")).cast("string").alias("id"),
        as_string(member(element, "show_title")).alias("title"),
        F.lit("show").alias("type"),
    )
    return F.regexp_replace(F.to_json(item), r"\}\z", "")


def _split_json_fragments(payloads: DataFrame) -> DataFrame:
    """Split JSON arrays of objects before each object's braces and the commas between its fields.

    Returns one row per fragment (`piece`), with its `text` and zero-based `element` index.
    """
    token, depth = F.col("token"), F.col("depth")
    running_window = Window.partitionBy("result_key").orderBy("at")
    depth_delta = token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
    is_boundary = (token.isin("{", ",") & (depth == 2)) | (
        (token == "}") & (depth == 1)
    )
    tokens = F.posexplode(
        F.regexp_extract_all("payload", F.lit(_JSON_TOKEN_PATTERN), 0)
    ).alias("at", "token")
    return (
        payloads.select("result_key", tokens)
        .withColumn("depth", F.sum(depth_delta).over(running_window))
        .withColumn("piece", F.count_if(is_boundary).over(running_window))
        .withColumn(
            "element", F.count_if(is_boundary & (token == "{")).over(running_window) - 1
        )
        .groupBy("result_key", "element", "piece")
        .agg(F.array_join(collect_ordered("token", "at"), "").alias("text"))
    )


def repair_payloads(payloads: DataFrame) -> DataFrame:
    """Return payloads containing only raw ranking rows, with `id`, `title` and `type` set per row.

    The new fields are spliced into the JSON text, replacing any existing ones, so all other fields
    are preserved verbatim.
    """
    elements, text = F.col("elements"), F.col("text")
    is_raw = (F.array_size(elements) > 0) & F.forall(elements, _is_ranking_row)
    prefixes_if_raw = F.when(is_raw, F.array(F.transform(elements, _item_json_prefix)))
    raw_payloads = materialize(
        with_parsed_json(payloads, "payload")
        .withColumn("elements", as_array(F.col("document")))
        .select(*payloads.columns, F.explode(prefixes_if_raw).alias("openings"))
    )
    item_prefixes = raw_payloads.select(
        "result_key", F.posexplode("openings").alias("element", "opening")
    )

    field_name = as_string(
        F.try_parse_json(
            F.regexp_extract(text, rf"(?s)\A[{{,]\s*({_JSON_STRING_PATTERN})", 1)
        )
    )
    prefix = F.when(text.startswith("{"), F.col("opening")).otherwise("")
    retained_text = (
        F.when(field_name.isNull(), text)
        .when(field_name.isin("title", "type"), "")
        .otherwise(F.overlay(text, F.lit(","), 1))
    )
    rewritten = (
        _split_json_fragments(raw_payloads)
        .join(item_prefixes, ["result_key", "element"], "left")
        .groupBy("result_key")
        .agg(
            F.array_join(
                collect_ordered(F.concat(prefix, retained_text), "piece"), ""
            ).alias("payload")
        )
    )
    return (
        raw_payloads.drop("payload")
        .join(rewritten, "result_key")
        .select(payloads.columns)
    )


def export_stored_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all stored payloads into typed rows, flagging invalid elements."""
    return explode_payload_items(read_table(spark, data_dir, "stored_payloads"))


def audit_stored_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored payload can be served and, if not, why."""
    return validate_payloads(read_table(spark, data_dir, "stored_payloads"))


def repair_raw_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair payloads of raw ranking rows, write the store and return the repaired elements."""
    store = ranking_store(spark, output_dir or new_scratch_path(spark, "repair"))
    payloads = read_output_or_input(store, data_dir, "stored_payloads")
    repaired = materialize(repair_payloads(payloads))
    store.replace(
        payloads.join(repaired, "result_key", "left_anti").unionByName(repaired)
    )

    written = with_parsed_json(
        store.read().join(repaired, "result_key", "left_semi"), "payload"
    )
    elements = F.posexplode(as_array(F.col("document"))).alias("at", "element")
    field_parsers = {
        "id": as_string,
        "title": as_string,
        "type": as_string,
        "viewers": as_integer,
        "sessions": as_integer,
        "duration_minutes": as_number,
    }
    return written.select("result_key", elements).select(
        "result_key",
        (F.col("at") + 1).alias("position"),
        *[
            parse(member(F.col("element"), name)).alias(name)
            for name, parse in field_parsers.items()
        ],
    )
