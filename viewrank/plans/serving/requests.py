"""Content-type routing and result key resolution for recommendation requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column
from viewrank.functions.keys import (
    NAMESPACE,
    default_week_end,
    default_week_start,
    result_key,
)

# The only supported content type.
CURATED = "curated"


def content_type_status(content_type: ColumnOrName) -> Column:
    """Map a content type to a request status: 'ok', 'missing_type' or 'unsupported_type'."""
    content_type = column(content_type)
    return (
        F.when(content_type == CURATED, "ok")
        .when(content_type.isNull() | (content_type == ""), "missing_type")
        .otherwise("unsupported_type")
    )


def _requested_key(namespace: str) -> Column:
    start = default_week_start("start_date", "requested_at")
    end = default_week_end("end_date", "requested_at")
    return result_key(start, end, "dma_id", namespace)


def resolve_requests(requests: DataFrame, namespace: str = NAMESPACE) -> DataFrame:
    """Add `status` and `result_key` columns; the key is null for rejected requests.

    Missing start and end dates default independently to the bounds of the `requested_at` week.
    """
    requests_with_status = requests.withColumn(
        "status", content_type_status("content_type")
    )
    key = F.when(F.col("content_type") == CURATED, _requested_key(namespace))
    return requests_with_status.withColumn("result_key", key)


def filter_accepted_requests(
    requests: DataFrame, namespace: str = NAMESPACE
) -> DataFrame:
    """Keep requests with the supported content type and add their `result_key`."""
    accepted = requests.filter(F.col("content_type") == CURATED)
    return accepted.withColumn("result_key", _requested_key(namespace))
