"""Encode and decode ranking payloads, each stored as a JSON array of items in rank order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrank.functions.columns import ColumnOrName, column, collect_ordered
from viewrank.functions.json_values import as_string, is_absent_or_null

# Allowed content types for an item.
ITEM_TYPES = ("channel", "show", "vod", "clip", "live_event")
# Fields of a served item. The last two may be null or missing.
ITEM_FIELDS = ("id", "title", "type", "description", "image_url")
# Number of items returned when no limit is specified.
DEFAULT_ITEM_LIMIT = 10

_PUBLISHED_SCHEMA = (
    "array<struct<id:string,title:string,type:string,"
    "viewers:bigint,sessions:bigint,duration_minutes:double>>"
)


def ranking_to_item() -> Column:
    """Convert a ranking row to a content item in the reader's format, including its metrics."""
    return F.struct(
        F.col("show_id").cast("string").alias("id"),
        F.col("show_title").alias("title"),
        F.lit("show").alias("type"),
        "viewers",
        "sessions",
        "duration_minutes",
    )


def encode_payload() -> Column:
    """Aggregate a ranking's rows into a JSON array in rank order, keeping null fields."""
    return F.to_json(
        collect_ordered(ranking_to_item(), "rank"), {"ignoreNullFields": "false"}
    )


def decode_published_items(payload: ColumnOrName) -> Column:
    """Parse a payload written by `encode_payload`. Use `decode_items` for untrusted payloads."""
    return F.from_json(payload, _PUBLISHED_SCHEMA)


def published_show_ids(payload: ColumnOrName) -> Column:
    """Extract show IDs, in rank order, from a payload written by `encode_payload`."""
    return decode_published_items(payload)["id"].cast("array<bigint>")


def _extract_string_fields(element: Column) -> Column:
    string_fields = [as_string(element[name]).alias(name) for name in ITEM_FIELDS]
    return F.struct(
        F.struct(*string_fields).alias("item"),
        is_absent_or_null(element["description"]).alias("no_description"),
        is_absent_or_null(element["image_url"]).alias("no_image"),
    )


def _validate_item(element: Column) -> Column:
    item = element["item"]
    is_valid = (
        item["id"].isNotNull()
        & item["title"].isNotNull()
        & item["type"].isNotNull()
        & item["type"].isin(*ITEM_TYPES)
        & (element["no_description"] | item["description"].isNotNull())
        & (element["no_image"] | item["image_url"].isNotNull())
    )
    return F.struct(is_valid.alias("is_item"), item.alias("item"))


def decode_items(parsed_payload: Column) -> Column:
    """Decode a parsed payload into (is_item, item) structs, or return null if it is not an array.

    `item` holds whichever `ITEM_FIELDS` are JSON strings, even if the element fails validation.
    """
    fields_ddl = ",".join(f"{name}:variant" for name in ITEM_FIELDS)
    elements = parsed_payload.try_cast(f"array<struct<{fields_ddl}>>")
    return F.transform(F.transform(elements, _extract_string_fields), _validate_item)


def first_invalid_position(elements: ColumnOrName) -> Column:
    """Return the 1-based position of the first invalid decoded element, or null if none."""
    return F.nullifzero(F.array_position(column(elements)["is_item"], False)).cast(
        "int"
    )


def resolve_item_limit(item_limit: ColumnOrName) -> Column:
    """Return a request's effective item limit: the default if null or 0, and 0 if negative."""
    limit = F.greatest(
        F.coalesce(F.nullifzero(item_limit), F.lit(DEFAULT_ITEM_LIMIT)), F.lit(0)
    )
    return F.least(limit, F.lit(2**31 - 1)).cast("int")


def slice_items(
    items: ColumnOrName, first_invalid: ColumnOrName, item_limit: ColumnOrName
) -> Column:
    """Return items up to the request's limit, or an empty array if any of those is invalid."""
    limit = resolve_item_limit(item_limit)
    has_invalid_item = F.coalesce(column(first_invalid) <= limit, F.lit(False))
    return F.coalesce(F.when(~has_invalid_item, F.slice(items, 1, limit)), F.array())
