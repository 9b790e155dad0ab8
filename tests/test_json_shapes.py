"""Tests for field discovery in JSON that is nested too deeply for a recursive parser."""

import json
import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from cartwright.operators.json_shapes import make_shape_parser
from cartwright.plans.quality.json_fields import discover_json_fields
from tests.comparing import rows_of
from tests.tables import message


def test_iterative_fallback_infers_same_shapes_as_recursive_decoder(monkeypatch):
    rng = random.Random(1)
    valid_json = (
        '{"a": [1, [], {"b\\"]": "{", "c": [0]}], "d": {"e": null, "e": [true]}} '
    )

    def corrupt_json() -> str:
        """Return the document, deliberately corrupted at a random position."""
        offset = rng.randrange(len(valid_json))
        return (
            valid_json[:offset]
            + rng.choice(["", *'[]{}",:\\1 '])
            + valid_json[offset + rng.randrange(3) :]
        )

    texts = [valid_json, "", "[0]", "{}{}", *(corrupt_json() for _ in range(3000))]
    expected = list(map(make_shape_parser(), texts))

    class TooDeep(str):
        """Marker string type that makes the patched decoder raise RecursionError."""

    def patched_decode(decoder, text, decode=json.JSONDecoder.decode):
        if isinstance(text, TooDeep):
            raise RecursionError
        return decode(decoder, text)

    monkeypatch.setattr(json.JSONDecoder, "decode", patched_decode)
    assert list(map(make_shape_parser(), map(TooDeep, texts))) == expected
    assert len(set(expected)) > 20


def test_discover_json_fields_lists_every_level_of_deeply_nested_record(spark, shop):
    nested_json = '{"":' * 12_000 + "1" + "}" * 12_000
    data_dir = shop(
        payment_inbox=[message(1, nested_json), message(2, nested_json[:-1])]
    )
    fields_by_type = discover_json_fields(spark, data_dir).groupBy("json_type")
    assert rows_of(fields_by_type.agg(count("*"), F.max(length("field_path")))) == [
        ("malformed", 1, 1),
        ("number", 1, 12_001),
        ("object", 12_000, 12_000),
    ]
