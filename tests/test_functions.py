import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col, isnotnull, lit, struct, to_date, when

from cartwright.functions.distributions import chi_square_tail, normal_two_sided_p_value
from cartwright.functions.money import to_cents
from cartwright.functions.strict_json import json_integer, json_string, with_json_object
from cartwright.functions.text import (
    extract_csv_field,
    is_csv_record,
    normalize_text,
    extract_url_parameter,
    tokenize_words,
)
from cartwright.functions.times import seconds_between, time_bucket, week_start
from tests.comparing import rows_of


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression over column ``x``, preserving input order."""

    def run(expression, inputs, data_type="STRING"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [value for (value,) in df.select(expression).collect()]

    return run


def test_to_cents_rounds_half_away_from_zero(evaluate):
    cases = {
        0.125: 13,
        -0.125: -13,
        19.99: 1999,
        0.004: 0,
        9e13: 9 * 10**15,
        None: None,
    }
    cases |= dict.fromkeys([math.nan, math.inf, -math.inf])
    assert evaluate(to_cents("x"), cases, "DOUBLE") == list(cases.values())


def test_normalize_text_preserves_accents_and_tabs(evaluate):
    cases = {"  São   PAULO ": "são paulo", "A\tB": "a\tb", "   ": None, None: None}
    assert evaluate(normalize_text("x"), cases) == list(cases.values())


def test_tokenize_words_supports_unicode(evaluate):
    assert evaluate(tokenize_words("x"), ["Größe,ПЛЕД👍 2x", None]) == [
        ["größe", "плед", "👍", "2x"],
        [],
    ]


def test_extract_url_parameter_returns_first_exact_match_in_query_string(evaluate):
    cases = {
        "/a b?x=1&src=A%20b#src=c": "A%20b",
        "/?src=&src=second": "",
        "/?src&src=second": "",
        "/?old_src=1&srcs=2&src=a=b?c": "a=b?c",
        "/#top?src=fragment": "",
        "/?" + "x=1&" * 50_000 + "src=far": "far",
    }
    assert evaluate(extract_url_parameter("x", "src"), cases) == list(cases.values())


def test_csv_fields_match_stdlib(evaluate):
    records = [
        'a,"b,c","""d""",',
        ',"",,"two\nlines"',
        'a,b,c,"' + 'x""' * 50_000 + '"',
    ]
    fields = array(*(extract_csv_field("x", position) for position in range(4)))
    assert all(evaluate(is_csv_record("x", 4), records))
    assert evaluate(fields, records) == [
        next(csv.reader([record])) for record in records
    ]


def test_csv_round_trips_from_stdlib_writer(evaluate):
    rng = random.Random(4)
    texts = ["".join(rng.choices('a ,"\n\\é', k=n % 5)) for n in range(999)]
    rows = [rng.sample(texts, 4) for _ in texts]
    records = []
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    fields = when(
        is_csv_record("x", 4), array(*(extract_csv_field("x", n) for n in range(4)))
    )
    assert evaluate(fields, records) == [
        [field.strip(" ") for field in row] for row in rows
    ]


def test_is_csv_record_rejects_stray_and_unclosed_quotes(evaluate):
    assert not any(evaluate(is_csv_record("x"), ['a,"b', 'a,"b"c', 'a,b"c', '"a""']))


def test_strict_json_requires_single_object_and_matching_field_types(spark):
    # Synthetic, deliberately malformed JSON.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ['[{"a": 1}]', "null", "7", "", None]
    expected = dict.fromkeys(invalid, (False, None, None)) | {
        '\n{"z": [{"a": 5}], "a": -7} ': (True, -7, None),
        '{"a": "7"}': (True, None, "7"),
        '{"a": 7.0}': (True, None, None),
        '{"a": 9223372036854775807}': (True, 2**63 - 1, None),
        '{"a": 9223372036854775808}': (True, None, None),
        '{"A": 7}': (True, None, None),
    }
    input_df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    parsed_df = with_json_object(input_df, "text", "body", "a").select(
        "text",
        isnotnull("body"),
        json_integer(col("body.a")),
        json_string(col("body.a")),
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_json_validation_matches_stdlib_on_corrupted_input(spark):
    # Fuzz a synthetic document by truncating it or corrupting a few random characters.
    valid_json = r'{"a": -12, "b": {"c": [1.5e3, true, {}], "d": "x\n"}, "z": [null, "y"], "s": "t"}'
    rng = random.Random(2)
    texts = {valid_json[:end] for end in range(len(valid_json) + 1)}
    while len(texts) < 30_000:
        characters = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            characters[rng.randrange(len(valid_json))] = rng.choice(
                [*'{}[]",:\\ \t0e.', "", ""]
            )
        texts.add("".join(characters))

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    valid_df = with_json_object(df, "text", "body", "a", "b", "s").filter(
        "body IS NOT NULL"
    )
    assert {text for (text,) in rows_of(valid_df, "text")} == set(
        filter(is_json_object, texts)
    )


def test_time_arithmetic_ignores_daylight_saving_time(evaluate):
    timestamps = [datetime(2024, 3, 10, hour, 30, 0, 1) for hour in (1, 2, 3)]
    midnight = to_date("x").cast("timestamp_ntz")
    hour_bucket = time_bucket("x", timedelta(hours=1), origin=datetime(2024, 3, 10))
    time_fields = struct(hour_bucket, seconds_between(midnight, "x"), week_start("x"))
    assert evaluate(time_fields, timestamps, "TIMESTAMP_NTZ") == [
        (n, n * 3600 + Decimal("1800.000001"), date(2024, 3, 4)) for n in (1, 2, 3)
    ]


def test_normal_two_sided_p_value_matches_erfc(evaluate):
    z_scores = [step / 8 for step in range(-80, 81)] + [2.999999, 30.0, 1e6]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(normal_two_sided_p_value("x"), z_scores, "DOUBLE") == pytest.approx(
        expected, 1e-12, 0
    )


@pytest.mark.parametrize("degrees", [1, 2, 3, 4, 7, 30, 2001])
def test_chi_square_tail_matches_gamma_series(evaluate, degrees):
    def reference_tail(statistic):
        half = statistic / 2
        shapes = (degrees / 2 + k for k in range(5_000))
        return 1 - sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    statistics = [0.1, degrees * 0.95, degrees * 1.05, degrees + 20.0]
    p_values = evaluate(
        chi_square_tail("x", lit(degrees)), [0.0, None, *statistics], "DOUBLE"
    )
    assert p_values[:2] == [1.0, None]
    assert p_values[2:] == pytest.approx(
        [reference_tail(statistic) for statistic in statistics], rel=1e-8
    )
