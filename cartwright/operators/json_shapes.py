"""Infer field paths and types from raw JSON, at any nesting depth.

Spark's built-in functions cannot recurse to an unknown depth, so this runs in Python. It uses
closures so that the executors do not need this package installed.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartwright.sources.scratch import materialize

Shape = frozenset[tuple[bytes, str]]

_ADDED_SCHEMA = "shape BINARY, field_path STRING, json_type STRING"
_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_BRACKET_OR_STRING = re.compile(r'(?s)([\[{])|([\]}])|"(?:[^"\\]++|\\.)*+"?')
_FIELDS_PER_BATCH = 1000


def infer_json_shapes(
    records: DataFrame, json_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return the records with ``json_column`` replaced by a ``shape``, and each shape's fields.

    Both read from one materialized table. A shape is a 128-bit digest of the set of ``field_path``
    and ``json_type`` pairs found by ``make_shape_parser``. JSON strings must not be null. Each
    distinct string is parsed once per batch, and none is shuffled.
    """
    passthrough_schema = records.drop(json_column).schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(_ADDED_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    parse_shape = make_shape_parser()

    def infer_batch_shapes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, shape_to_index = batch[json_column].dictionary_encode(), {}
            shapes = map(parse_shape, texts.dictionary.to_pylist())
            shape_indices = pa.array(
                [
                    shape_to_index.setdefault(shape, len(shape_to_index))
                    for shape in shapes
                ]
            )
            digests = [
                blake2b(b"%a" % sorted(shape), digest_size=16).digest()
                for shape in shape_to_index
            ]
            row_digests = pa.array(digests).take(shape_indices).take(texts.indices)
            nulls = pa.nulls(len(batch), pa.string())
            columns = [
                *batch.drop_columns(json_column).columns,
                row_digests,
                nulls,
                nulls,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

            fields = [
                {"shape": digest, "field_path": path, "json_type": json_type}
                for shape, digest in zip(shape_to_index, digests)
                for path, json_type in shape
            ]
            yield from pa.Table.from_pylist(fields, arrow_schema).to_batches(
                _FIELDS_PER_BATCH
            )

    inferred = materialize(records.mapInArrow(infer_batch_shapes, schema))
    fields = (
        inferred.where("json_type IS NOT NULL")
        .drop(*passthrough_schema.names)
        .distinct()
    )
    return inferred.where("json_type IS NULL").drop("field_path", "json_type"), fields


def make_shape_parser() -> Callable[[str], Shape]:
    """Return a function that extracts the path and type of each value in a JSON string.

    The path ``$`` is the root, whose type is ``malformed`` unless the string is a single valid JSON
    object. For duplicate keys, the last value is used.
    """
    decoder_cache = []

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def decode(text: str):
        # A decoder cannot be pickled, so it is created lazily on the executor.
        if not decoder_cache:
            decoder_cache.append(
                json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
            )
        return decoder_cache[0].decode(text)

    def decode_iteratively(text: str):
        """Decode containers innermost first, replacing the n-th with the placeholder ``[n]``."""
        decoded, stack, position = [], [[]], 0

        def resolve_placeholder(value):
            return decoded[int(value[0])] if isinstance(value, list) else value

        for token in _BRACKET_OR_STRING.finditer(text):
            if token[1]:
                stack[-1].append(text[position : token.start()])
                stack.append([])
                position = token.start()
            elif token[2] and len(stack) > 1:
                container = decode(
                    "".join([*stack.pop(), text[position : token.end()]])
                )
                stack[-1].append(f"[{len(decoded)}]")
                position = token.end()
                for key in (
                    container if isinstance(container, dict) else range(len(container))
                ):
                    container[key] = resolve_placeholder(container[key])
                decoded.append(container)
        if len(stack) > 1:
            raise ValueError("a bracket is not closed")
        return resolve_placeholder(decode("".join([*stack[0], text[position:]])))

    def parse(text: str):
        try:
            return decode(text)
        except RecursionError:
            return decode_iteratively(text)

    def parse_shape(text: str) -> Shape:
        try:
            root = parse(text)
        except ValueError:
            root = None
        if not isinstance(root, dict):
            return frozenset([(b"$", "malformed")])
        fields, stack = set(), [(b"$", root)]
        while stack:
            path, value = stack.pop()
            fields.add((path, _TYPE_NAMES.get(type(value), "null")))
            if isinstance(value, dict):
                keys = (key.encode(errors="replace") for key in value)
                stack += zip((path + b"." + key for key in keys), value.values())
            elif isinstance(value, list):
                element_path = path + b"[]"
                stack += [(element_path, element) for element in value]
        return frozenset(fields)

    return parse_shape
