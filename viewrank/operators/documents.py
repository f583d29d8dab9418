"""Strict parsing of untrusted JSON input."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import evaluate_once
from viewrank.functions.payloads import decode_items, first_invalid_position


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` into a `document` variant, or null unless it is a single valid JSON value.

    JSON allows duplicate keys, in which case the last value is used. Spark only supports this
    through a session config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores trailing content after a complete value. To detect it, wrap the text in an array
    # with a random sentinel, which is the second element only if the text is exactly one value.
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{sentinel}"]')))
    is_single_value = F.try_variant_get("sealed", "$[1]", "string") == sentinel
    document = F.when(is_single_value, F.try_variant_get("sealed", "$[0]", "variant"))
    parsed = df.withColumn("sealed", evaluate_once(wrapped)).withColumn(
        "document", evaluate_once(document)
    )
    return parsed.drop("sealed")


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed `document`, validated `elements` and first invalid position (`first_bad`)."""
    elements = evaluate_once(decode_items(F.col("document")))
    decoded = with_parsed_json(payloads, "payload").withColumn("elements", elements)
    return decoded.withColumn("first_bad", first_invalid_position("elements"))
