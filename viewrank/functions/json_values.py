"""Typed accessors for parsed JSON values (variants).

Every `as_*` function returns null on a type mismatch. A missing field is SQL null; use
`is_absent_or_null` to distinguish it from a field that has a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings accepted as booleans in requests (case-insensitive).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map from field name to variant."""
    return value.try_cast("map<string,variant>")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def member(value: Column, path: str) -> Column:
    """Extract the value at a dot-separated field path."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_absent_or_null(value: Column) -> Column:
    """Return true for a missing field or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_string(value: Column) -> Column:
    """Return the unescaped value of a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer, written without a fraction or exponent, to bigint."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast any JSON number to double."""
    base_type = F.substring_index(F.schema_of_variant(value), "(", 1)
    return F.when(
        base_type.isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_loose_integer(value: Column) -> Column:
    """Coerce an integral number, such as 503.0, or an integer string to bigint."""
    variant_type = F.schema_of_variant(value)
    text = value.cast("string")
    is_integral = (
        (variant_type == "BIGINT")
        | variant_type.like("DECIMAL(%,0)")
        | ((variant_type == "DOUBLE") & (value.try_cast("double") % 1 == 0))
        | ((variant_type == "STRING") & text.rlike(r"\A[+-]?[0-9]+\z"))
    )
    return F.when(is_integral, text.try_cast("decimal(38,0)").try_cast("bigint"))


def as_loose_number(value: Column) -> Column:
    """Coerce a number, or a decimal string without an exponent, to double."""
    text = as_string(value)
    is_decimal_string = text.rlike(r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z")
    return F.coalesce(
        as_number(value), F.when(is_decimal_string, text.try_cast("double"))
    )


def as_loose_boolean(value: Column) -> Column:
    """Coerce a JSON boolean, the number 1 or 0, or an accepted string to boolean."""
    text = F.lower(as_string(value))
    number = as_number(value)
    return (
        F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))
        .when(text.isin(*TRUE_STRINGS) | (number == 1), True)
        .when(text.isin(*FALSE_STRINGS) | (number == 0), False)
    )
