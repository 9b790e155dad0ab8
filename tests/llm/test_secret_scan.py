"""Test secret scanning and redaction. All credentials in this file are fake."""

import base64
import random
import re
import string
import time
from hashlib import sha256

import pytest

from cartwright.llm.queries import secret_scan
from cartwright.llm.secret_scan import (
    MIN_NOVELTY,
    NoveltyScorer,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.comparing import rows_of
from tests.llm.corpora import collect_by_id, make_documents, prose, read_texts

KEY = "Zq7Xw2Rk9Tb4Vn8Lp3Hd6Jf1Gs5Mc0Ya"
HEX = "9f1c04e7b2a85d36c0fe71ab"
CODE = "def open_session(request_handler):\n    handler = request_handler.current_session_manager\n"


def find_secret_strings(text: str, *kinds: str) -> list[str]:
    spans = find_secrets(text, NoveltyScorer())
    return [text[start:end] for kind, start, end in spans if kind in kinds]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("x \"API_Key\" : 'abc.12' y", ["API_Key\" : 'abc.12"]),
        ("password=short", []),
        ("token=token=", ["token=token="]),
        ("token:token:abcdef", []),
        ("ſecret=abcdef token\t=abcdef", []),
        (f"AKIA{'Q' * 15} AKIA{'Q' * 16}q", [f"AKIA{'Q' * 16}"]),
        (f"{HEX[1:]} x{HEX}A", [HEX]),
    ],
)
def test_fixed_patterns_handle_boundary_cases(text, expected):
    assert find_secret_strings(text, "assign", "access", "hex") == expected


@pytest.mark.parametrize(
    "template",
    [
        "Authorization: Bearer {}",
        "signing key:\n    {}",
        "https://deploy:{}@git.example/x",
        "-----BEGIN EC PRIVATE KEY-----\nabc\nabc\n{}\n-----END EC PRIVATE KEY-----",
    ],
)
def test_detects_random_string_only_in_sensitive_context(template):
    assert find_secret_strings(CODE + template.format(KEY), "novel") == [KEY]
    assert find_secret_strings(f"{CODE}build id {KEY}", "novel") == []


def random_keys(count: int, length: int) -> list[str]:
    alphabet = string.ascii_letters + string.digits
    return ["".join(random.Random(n).choices(alphabet, k=length)) for n in range(count)]


def test_detects_jwt_as_single_span():
    # Fake JWT with a random signature.
    parts = [
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"48151623","name":"Example","iat":17040672}',
    ]
    encoded = [base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts]
    token = ".".join([*encoded, *random_keys(1, 43)])
    assert find_secret_strings(f"Authorization: Bearer {token}.", "novel") == [token]


@pytest.mark.parametrize(
    "template",
    [
        'API_KEYS = ["{}", "{}", "{}"]',
        'API_KEYS=["{}","{}","{}"]',
        'API_KEYS = [\n    "{}",\n    "{}",\n\n    "{}",\n]',
        "tokens:\n- {}\n- {}\n- {}",
        "  secret: |\r\n    {}\r\n    {}\r\n    {}",
        'SECRET = """\n{}\n{}\n{}\n"""',
        "connect({}, {}, {})  # the signing keys",
    ],
)
def test_detects_all_keys_in_sensitive_line_or_value_and_none_outside(template):
    keys = random_keys(3, 32)
    assert (
        find_secret_strings(f"{template.format(*keys)}\nbuild id {KEY}", "novel")
        == keys
    )


# Fake passwords.
@pytest.mark.parametrize(
    ("template", "password"),
    [
        ("postgres://app:{}@db/shop", "x7Kq2ZpV9mWb"),
        ("postgres://app:{}@db/shop", "x7K@2Z!V9m%4"),
        ('password = "{}"', "r$8Vq!2Zk#7Wx4$Jm9!T"),
        ('password = "{}"', "r$8V q!2Z k#7W x4$J"),
        ("authenticate('app', '{}')", "r$8Vq!2Zk#7Wx4$Jm9!T"),
        ("DB_PASS={}", "r$8Vq!2Zk#7Wx4$Jm9!T"),
    ],
)
def test_scores_short_and_special_character_passwords_as_single_span(
    template, password
):
    assert find_secret_strings(CODE + template.format(password), "novel") == [password]
    for placeholder in ("your_password", "settings.database.password"):
        assert find_secret_strings(CODE + template.format(placeholder), "novel") == []


def test_detects_key_inside_compressible_value():
    assert find_secret_strings(f'auth = "{"example." * 20}{KEY}"', "novel") == [KEY]


def test_detects_both_occurrences_of_repeated_key():
    assert find_secret_strings(f"bearer {KEY} and again bearer {KEY}", "novel") == [
        KEY,
        KEY,
    ]


@pytest.mark.parametrize(
    "value",
    [
        "YOUR_API_KEY_GOES_HERE",
        "getAuthenticationProviderName",
        "current_session_manager",
        "x" * 32,
    ],
)
def test_ignores_compressible_identifiers_and_placeholders(value):
    assert find_secret_strings(f"{CODE}auth({value})", "novel") == []


def test_context_and_dictionary_each_lower_identifier_novelty():
    text = "auth(quixoticZebraWombatFjord)"
    span = (5, len(text) - 1)
    with_context = f"{text} quixoticZebra ZebraWombatFjord;"
    dictionary = ["quixoticZebra", "WombatFjord"]
    assert NoveltyScorer().novelty(text, *span).share > MIN_NOVELTY
    assert NoveltyScorer().novelty(with_context, *span).share < MIN_NOVELTY
    assert NoveltyScorer(dictionary).novelty(text, *span).share < MIN_NOVELTY


@pytest.mark.parametrize(
    "text",
    [
        "Author: Wojciechowski",
        'The passenger flew to "Reykjavik" by "Lufthansa".',
        "The monkey lives at https://en.wikipedia.org/wiki/Kyrgyzstan today",
        'The key to "Reykjavik" is at https://en.wikipedia.org/wiki/Kyrgyzstan#History_1991',
        'A secret flight of the "B747-400" over the pass: Zugspitze',
        'key: "Достопримечательность"',
        f"The secretary's keyboard has the serial number {KEY}",
    ],
)
def test_prose_has_no_findings(text):
    assert find_secrets(text, NoveltyScorer()) == []


@pytest.mark.parametrize(
    "name",
    [
        "apikey",
        "X-Api-Key",
        "sshKeyData",
        "APIKey",
        "PGPASSWORD",
        "OAuth2",
        "DB_PASS_1",
    ],
)
def test_matches_sensitive_keyword_inside_identifier(name):
    assert find_secret_strings(f"{name} {KEY}", "novel") == [KEY]


@pytest.mark.parametrize(
    "unit", ['\\"a\\":1,', "\\'", '"', "key=", "token={", "a.", "://a:", " "]
)
def test_scans_megabyte_line_within_time_limit(unit):
    start_time = time.process_time()
    find_secrets("token = {" + unit * (10**6 // len(unit)), NoveltyScorer())
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize(
    "alphabet", [string.ascii_letters + string.digits, "0123456789ABCDEF"]
)
def test_detects_random_keys_in_prose_with_high_recall(alphabet):
    keys = [
        "".join(random.Random(n).choices(alphabet, k=20 + n % 30)) for n in range(100)
    ]
    texts = [f"{prose(n, 80)} key {key} {prose(-n, 80)}" for n, key in enumerate(keys)]
    assert (
        sum(
            find_secret_strings(text, "novel") == [key]
            for text, key in zip(texts, keys)
        )
        >= 97
    )


def test_scan_and_redaction_handle_long_text_and_edge_cases(spark):
    long_prefix = "😀" * 300_000
    secret_row = (1, f"{long_prefix} token={HEX}!")
    docs = make_documents(
        spark, [secret_row, secret_row, (2, None), (3, ""), (4, "fine"), (None, HEX)]
    )

    spans = [
        ("assign", 300_001, 300_031),
        ("hex", 300_007, 300_031),
        ("novel", 300_007, 300_031),
    ]
    assert rows_of(scan_secrets(docs)) == [
        (1, spans),
        (1, spans),
        (2, []),
        (3, []),
        (4, []),
    ]
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert rows_of(redacted, "doc_id", "text") == [
        (None, "[REDACTED]"),
        *[(1, f"{long_prefix} [REDACTED]!")] * 2,
        *[(2, None), (3, ""), (4, "fine")],
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_report_matches_reference_patterns_on_sample_corpus(spark, small_shop):
    value_pattern = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (
            "assign",
            rf"(?ai)(password|passwd|secret|token|api_?key){value_pattern}",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    report = collect_by_id(secret_scan(spark, small_shop))
    for doc_id, text in read_texts(small_shop).items():
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        row = report[doc_id]
        base_spans = [span for *_, span in matches]
        assert list(row[1:4]) == [
            sum(kind == n for _, kind, _ in matches) for n in range(3)
        ]
        assert row.base_sha256 == sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(row.spans.split(","))
        assert ("novel" in row.spans) == ("token" in text.lower())
