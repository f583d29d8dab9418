"""Filter raw API calls by URL path and validate their JSON request bodies."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.functions.json_values import as_object, is_absent_or_null
from viewrank.operators.documents import with_parsed_json


@dataclass(frozen=True)
class RequestField:
    """Maps a JSON body field to an output column. `read` parses it, returning null if invalid."""

    member: str
    column: str
    read: Callable[[Column], Column]
    required: bool = False
    if_absent: int | None = None


def filter_calls_by_path_prefix(
    calls: DataFrame, prefix: str, output_col: str
) -> DataFrame:
    """Keep calls to `prefix` plus one non-empty path segment, which is added as `output_col`."""
    matched = calls.filter(F.col("url_path").startswith(prefix))
    with_suffix = matched.withColumn(
        output_col, F.substr("url_path", F.lit(len(prefix) + 1))
    )
    return with_suffix.filter(
        (F.col(output_col) != "") & ~F.col(output_col).contains("/")
    )


def with_parsed_body(calls: DataFrame) -> DataFrame:
    """Parse `body` into a `members` map, or null unless it is exactly one valid JSON object."""
    parsed = with_parsed_json(calls, "body")
    return parsed.withColumn("members", as_object(F.col("document"))).drop("document")


def validate_requests(
    calls: DataFrame, fields: Sequence[RequestField], valid_status: Column
) -> DataFrame:
    """Add a typed column per field, the sorted invalid field names (`bad_fields`) and a `status`.

    The status is 'invalid_body', 'invalid_fields' or `valid_status`, in that order of precedence.
    JSON keys not listed in `fields` are ignored.
    """
    members = F.col("members")

    def parse_field(field: RequestField) -> Column:
        is_present = F.map_contains_key(members, field.member)
        return F.when(is_present, field.read(members[field.member])).otherwise(
            F.lit(field.if_absent)
        )

    def get_name_if_invalid(field: RequestField) -> Column:
        should_validate = F.lit(field.required) | ~is_absent_or_null(
            members[field.member]
        )
        return F.when(
            members.isNotNull() & should_validate & F.col(field.column).isNull(),
            field.member,
        )

    status = (
        F.when(members.isNull(), "invalid_body")
        .when(F.size("bad_fields") > 0, "invalid_fields")
        .otherwise(valid_status)
    )
    return (
        with_parsed_body(calls)
        .withColumns({field.column: parse_field(field) for field in fields})
        .withColumn(
            "bad_fields",
            F.sort_array(F.array_compact(F.array(*map(get_name_if_invalid, fields)))),
        )
        .withColumn("status", status)
        .drop("members")
    )
