"""Strict parsing, canonical serialization and schema validation for the JSON in a tool call."""

import json
import math
from collections.abc import Iterator, Mapping

# Maps each JSON Schema type to the Python types that `parse_strict_json` returns for it.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_CHECKED_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength"),
    *("items", "properties", "required", "additionalProperties"),
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples"}


def parse_strict_json(text: str):
    """Parse JSON, reading whole numbers as integers. Reject duplicate keys and non-finite numbers."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        if not math.isfinite(value):
            raise ValueError(f"{literal} is not a finite number")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def build_object(pairs: list[tuple]) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("an object repeats a key")
        return dict(pairs)

    return json.loads(
        text,
        parse_float=parse_number,
        parse_constant=parse_number,
        object_pairs_hook=build_object,
    )


def to_canonical_json(value) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and no unnecessary escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported_schema(schema: Mapping | bool) -> None:
    """Reject a schema that uses a keyword ``iter_schema_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _CHECKED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        require_supported_schema(subschema)


def iter_schema_violations(
    value, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield a message with the path of each schema violation. ``...`` marks a value not yet known."""
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or value is ...:
        return
    types = schema.get("type", list(_TYPES))
    types = [types] if isinstance(types, str) else types
    if not any(type(value) in _TYPES[name] for name in types):
        yield f"{path} is not of type {' or '.join(types)}"
    elif (type(value), value) not in (
        (type(option), option) for option in schema.get("enum", [value])
    ):
        yield f"{path} is none of the listed values"
    elif type(value) in _TYPES["number"]:
        if (
            not schema.get("minimum", -math.inf)
            <= value
            <= schema.get("maximum", math.inf)
        ):
            yield f"{path} is out of range"
    elif isinstance(value, str):
        if (
            not schema.get("minLength", 0)
            <= len(value)
            <= schema.get("maxLength", math.inf)
        ):
            yield f"{path} has a wrong length"
    elif isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_schema_violations(
                element, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted({*value, *schema.get("required", [])}):
            if name in value:
                yield from iter_schema_violations(
                    value[name],
                    properties.get(name, additional_schema),
                    f"{path}.{name}",
                )
            else:
                yield f"{path}.{name} is missing"
