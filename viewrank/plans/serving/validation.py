"""Validate raw recommendation API calls against their request schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.json_values import (
    as_loose_boolean,
    as_loose_integer,
    as_loose_number,
    as_string,
)
from viewrank.functions.payloads import DEFAULT_ITEM_LIMIT
from viewrank.operators.calls import (
    RequestField,
    filter_calls_by_path_prefix,
    validate_requests,
)
from viewrank.plans.serving.requests import content_type_status
from viewrank.sources.files import read_table

# The recommendation endpoint and the fields of its two request types.
RECOMMEND_PATH = "/api/v1/recommend"
CURATED_FIELDS = (
    RequestField("start_date", "start_date", as_string),
    RequestField("end_date", "end_date", as_string),
    RequestField("dma_id", "dma_id", as_loose_integer),
    RequestField("items", "item_limit", as_loose_integer, if_absent=DEFAULT_ITEM_LIMIT),
)
CONTEXT_FIELDS = (
    RequestField("deviceidentifier", "device_id", as_string, required=True),
    RequestField("islocalized", "is_localized", as_loose_boolean, required=True),
    RequestField("latitude", "latitude", as_loose_number),
    RequestField("longitude", "longitude", as_loose_number),
    RequestField("dmaid", "dma_id", as_loose_integer),
    RequestField("clientplatformid", "platform_id", as_loose_integer),
)


def _null_fields_unless_status(
    status: str, validated: DataFrame, fields: Sequence[RequestField]
) -> DataFrame:
    status_matches = F.col("status") == status
    return validated.withColumns(
        {f.column: F.when(status_matches, F.col(f.column)) for f in fields}
    )


def parse_curated_calls(calls: DataFrame) -> DataFrame:
    """Parse calls that specify a content type. Field values are null unless the status is 'ok'."""
    curated_calls = filter_calls_by_path_prefix(
        calls, f"{RECOMMEND_PATH}/", "content_type"
    )
    validated = validate_requests(
        curated_calls, CURATED_FIELDS, content_type_status("content_type")
    )
    return _null_fields_unless_status("ok", validated, CURATED_FIELDS)


def parse_context_calls(calls: DataFrame) -> DataFrame:
    """Parse device-context calls. Even valid calls are rejected, with status 'missing_type'."""
    context_calls = calls.filter(F.col("url_path") == RECOMMEND_PATH)
    validated = validate_requests(context_calls, CONTEXT_FIELDS, F.lit("missing_type"))
    return _null_fields_unless_status("missing_type", validated, CONTEXT_FIELDS)


def validate_curated_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw recommendation calls against the request schema and route them by type."""
    parsed = parse_curated_calls(read_table(spark, data_dir, "api_calls"))
    field_columns = [field.column for field in CURATED_FIELDS]
    return parsed.select(
        "call_id", "content_type", "status", "bad_fields", *field_columns
    )


def validate_context_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw device-context calls against their schema and report each rejection reason."""
    parsed = parse_context_calls(read_table(spark, data_dir, "api_calls"))
    field_columns = [field.column for field in CONTEXT_FIELDS]
    return parsed.select("call_id", "status", "bad_fields", *field_columns)
