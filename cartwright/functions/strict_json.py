"""Strict JSON parsing.

``from_json`` ignores trailing text after the first value, continues past some errors, and coerces
any value to a string if the schema asks for one. This module requires a document to be exactly one
object, and accepts a field only if it has the expected type.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_extract,
    schema_of_variant,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_damaged",
}
_UTC_TIMESTAMP_PATTERN = r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z"


def with_json_object(
    df: DataFrame, json_col: str, output_col: str, *fields: str
) -> DataFrame:
    """Add a struct of ``fields`` as variants; null unless ``json_col`` is exactly one JSON object.

    Dotted paths such as ``method.type`` select nested fields. Parsing is wrapped in a single-row
    generator, because Spark would otherwise repeat it in every filter on a field.
    """
    objects, is_closed, corrupt_record = (
        col(output_col)[key] for key in ("_objects", "_closed", "_damaged")
    )
    # Values a variant cannot represent, such as objects with duplicate keys, also mark the record
    # as corrupt. Only corrupt records are re-parsed without their fields; such values stay null.
    is_valid = (
        corrupt_record.isNull() | _parse_in_envelope(json_col)["_damaged"].isNull()
    )
    single_object = when(is_closed & (size(objects) == 1) & is_valid, get(objects, 0))
    # Reject input that closes the envelope's array itself: it is not valid as an object's value.
    is_embeddable = json_object_keys(
        concat(lit('{"_":'), json_col, lit("}"))
    ).isNotNull()
    parsed = explode(array(when(is_embeddable, _parse_in_envelope(json_col, *fields))))
    return df.withColumn(output_col, parsed).withColumn(output_col, single_object)


def json_string(value: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a variant to long if it is an integer literal within 64 bits; otherwise return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number in any notation; otherwise return null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def json_utc_time(value: Column) -> Column:
    """Parse a variant as a timestamp formatted like ``2024-03-01T09:30:00Z``; null if invalid."""
    return regexp_extract(json_string(value), _UTC_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )


def _build_struct_ddl(fields: Iterable[str]) -> str:
    subfields: dict[str, list[str]] = {}
    for field in fields:
        name, *nested = field.split(".", 1)
        subfields.setdefault(name, []).extend(nested)
    types = {
        name: _build_struct_ddl(nested) if nested else "VARIANT"
        for name, nested in subfields.items()
    }
    return f"STRUCT<{', '.join(f'`{name}`: {data_type}' for name, data_type in types.items())}>"


def _parse_in_envelope(json_col: str, *fields: str) -> Column:
    """Parse JSON in an envelope whose ``_closed`` field is set only if no trailing text remains."""
    return from_json(
        concat(lit('{"_objects":['), json_col, lit('],"_closed":true}')),
        f"_objects ARRAY<{_build_struct_ddl(fields)}>, _closed BOOLEAN, _damaged STRING",
        _STRICT_JSON_OPTIONS,
    )
