"""Test idempotency, recovery and validation of the journal, order documents and masked release."""

import hmac
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, struct

from cartwright.operators.apportion import apportion
from cartwright.operators.checks import DataQualityError
from cartwright.operators.membership import split_by_bloom_filter, without_ids
from cartwright.plans.loads import journal, masked_release, order_documents
from cartwright.plans.loads.journal import post_revenue_journal
from cartwright.plans.loads.masked_release import (
    MASKED_REGISTER_SQL,
    RELEASE_COLUMNS,
    release_masked_accounts,
)
from cartwright.plans.loads.order_documents import build_order_documents
from cartwright.sources.scratch import materialize
from cartwright.sources.versioned import read_versioned
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of, sql_rows
from tests.failures import stopped_before_publishing
from tests.tables import (
    ts_at,
    make_order_line,
    message,
    make_product,
    revision,
    make_shopper,
)

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))

# Dummy secret used only in tests.
SECRET = "an example secret"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 1) AS id", "id AS word", "id AS bits"
    )
    ids = materialize(spark.range(0, 20_000, 10).selectExpr("int(id) AS id"))
    candidates, _ = split_by_bloom_filter(df, ids, "id")
    assert 2_000 <= candidates.count() < 2_400
    assert rows_of(without_ids(df, ids, "id"), "word") == [
        (n,) for n in range(20_000) if n % 10
    ]


def test_apportion_uses_largest_remainder_method_on_skewed_groups(spark):
    rng, rows, expected = random.Random(1), [], []
    for group, (amount, n_parts) in enumerate(
        [(10**12 - 1, 6000), (-1001, 7), (2, 5), (0, 1)]
    ):
        weights = rng.choices([1, 3, 10**18, 9 * 10**18], k=n_parts)
        total = sum(weights)
        floors, remainders = zip(
            *(divmod(amount * weight, total) for weight in weights)
        )
        rounded_up = set(
            sorted(range(n_parts), key=lambda n: -remainders[n])[: amount - sum(floors)]
        )
        rows += [
            dict(group=group, n=n, amount=amount, weight=w)
            for n, w in enumerate(weights)
        ]
        expected += [
            (group, n, floor + (n in rounded_up)) for n, floor in enumerate(floors)
        ]
    parts = materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))
    assert rows_of(apportion(parts, ["group"], "n"), "group", "n", "share") == expected


def test_restart_keeps_closed_months_and_posts_late_data_as_corrections(
    spark, shop, output_dir
):
    lines = [
        make_order_line(1, 1, None),
        make_order_line(2, 1, 7),
        make_order_line(3, 1, 7),
        make_order_line(4, 1, 7, quantity=0),
    ]
    feed = [
        revision(1, total=1),
        revision(2, 2),
        revision(2, 1, total=99, ts=ts_at(days=30)),
    ]
    feed += [
        revision(1, 2, total=1.01, ts=ts_at(days=30)),
        revision(2, 3, "returned", ts=ts_at(days=60)),
    ]
    data_dir = shop(order_feed=feed, order_lines=lines)
    march_journal = post_revenue_journal(spark, data_dir, output_dir, last_month=MARCH)
    march_entries = [
        (MARCH, 1, n, cents, cents) for n, cents in ((1, 34), (2, 33), (3, 33))
    ]
    march_entries.append((MARCH, 2, None, 1000, 1000))
    assert rows_of(march_journal) == march_entries

    updated_data_dir = shop(
        order_feed=[*feed, *feed, revision(3, total=-5)], order_lines=lines
    )
    with stopped_before_publishing("0000000002.json"):
        post_revenue_journal(spark, updated_data_dir, output_dir)
    later_entries = [
        (APRIL, 1, 2, 1, 34),
        (APRIL, 3, None, -500, -500),
        (MAY, 2, None, -1000, 0),
    ]
    for _ in range(2):
        full_journal = post_revenue_journal(spark, updated_data_dir, output_dir)
        assert rows_of(full_journal) == march_entries + later_entries
        assert set(march_journal.inputFiles()) < set(full_journal.inputFiles())


def test_month_failing_reconciliation_is_not_published(
    spark, shop, output_dir, monkeypatch
):
    monkeypatch.setattr(
        journal, "apportion", lambda df, *_: df.selectExpr("*", "1L AS share")
    )
    data_dir = shop(order_feed=[revision(1)], order_lines=[make_order_line(1, 1, 1)])
    with pytest.raises(DataQualityError, match="order 1 is 999 cents off"):
        post_revenue_journal(spark, data_dir, output_dir)
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, f"{output_dir}/journal")


def test_order_documents_preserve_values_and_reruns_are_idempotent(
    spark, shop, output_dir
):
    # Edge cases for string serialization.
    texts = [None, "", "null", ' "a"\\\r\n\t\0 😀', "x" * 100_000]
    data_dir = shop(
        order_feed=[
            revision(1, ts=ts_at(microseconds=1)),
            revision(1, 2, "", None),
            revision(2),
        ]
        * 2,
        products=[
            make_product(1, title="", tags=[*texts, None]),
            make_product(2, tags=[]),
            make_product(3),
        ],
        order_lines=[
            *(make_order_line(-n, 1, n or None, None, 0.1) for n in range(5)),
            make_order_line(9, 9, 1),
        ],
        payment_inbox=[
            *map(message, range(5), texts),
            message(8, "", None),
            message(9, "", 9),
        ],
    )
    for _ in range(2):
        documents = build_order_documents(spark, data_dir, output_dir)
    assert_matches_sql(documents, "build_order_documents", data_dir)
    assert spark.read.text(f"{output_dir}/documents").count() == 2
    assert rows_of(spark.read.parquet(f"{output_dir}/unclaimed_lines"), "line_id") == [
        (9,)
    ]
    unmatched_messages = spark.read.parquet(f"{output_dir}/unclaimed_messages")
    assert rows_of(unmatched_messages, "message_id") == [(8,), (9,)]


def test_dropped_message_raises_data_quality_error(spark, shop, monkeypatch):
    monkeypatch.setattr(order_documents, "without_ids", lambda df, *_: df.limit(0))
    with pytest.raises(DataQualityError, match="message 5 was written 0 times"):
        build_order_documents(
            spark, shop(order_feed=[revision(1)], payment_inbox=[message(5)])
        )


def test_masked_register_matches_reference_sql(spark, large_shop):
    register = release_masked_accounts(spark, large_shop, secret=SECRET)
    expected = sql_rows(MASKED_REGISTER_SQL, large_shop)
    assert_same_rows(register.drop("pseudonym").collect(), expected)


def test_releases_each_generalization_level_without_leaking_secret(
    spark, shop, output_dir, capsys
):
    accounts = [make_shopper(n, city=[None, " "][n % 2]) for n in range(10)]
    accounts += [
        make_shopper(10 + n, city=" NEW  Łódź", birth_year=-1 - n) for n in range(10)
    ]
    accounts += [
        make_shopper(20 + n, city="a", signed_up_ts=ts_at(days=20 * n))
        for n in range(10)
    ]
    accounts += [
        make_shopper(30 + n, city=f"c{n}", birth_year=1990 + n) for n in range(11)
    ]
    data_dir = shop(
        shoppers=accounts, order_feed=[revision(1), *[revision(1, 2, user_id=10)] * 2]
    )
    for _ in range(2):
        register = release_masked_accounts(spark, data_dir, output_dir, SECRET)

    year_start = date(2024, 1, 1)
    assert rows_of(register.drop("pseudonym"))[::10] == [
        (0, 0, None, None, MARCH, 10, 0),
        (10, 1, "new łódź", -10, MARCH, 10, 1),
        (20, 2, "a", None, year_start, 10, 0),
        (30, 3, None, 1990, year_start, 10, 0),
        (40, *[None] * 6),
    ]
    pseudonyms = [
        hmac.digest(SECRET.encode(), b"%d" % n, "sha256").hex() for n in range(40)
    ]
    assert rows_of(register, "user_id", "pseudonym") == list(
        enumerate([*pseudonyms, None])
    )
    release = read_versioned(spark, f"{output_dir}/release")
    assert release.columns == RELEASE_COLUMNS
    assert rows_of(release) == rows_of(
        register.filter("user_id < 40"), *RELEASE_COLUMNS
    )

    register.select(masked_release._pseudonym(spark, SECRET)).explain(extended=True)
    inner_key = bytes(byte ^ 0x36 for byte in SECRET.encode())
    assert inner_key.hex() not in capsys.readouterr().out.lower()
    file_contents = (
        path.read_bytes() for path in Path(output_dir).rglob("*") if path.is_file()
    )
    assert not any(SECRET.encode() in content for content in file_contents)


def test_release_violating_k_anonymity_is_not_published(
    spark, shop, output_dir, monkeypatch
):
    def release_all(accounts):
        group = struct(lit(0).alias("release_level"), "traits.*")
        return accounts.select("traits", group.alias("released"))

    monkeypatch.setattr(masked_release, "_released_groups", release_all)
    with pytest.raises(DataQualityError, match="fewer than 10"):
        release_masked_accounts(
            spark, shop(shoppers=[make_shopper(1)]), output_dir, SECRET
        )
    with pytest.raises(FileNotFoundError):
        read_versioned(spark, f"{output_dir}/release")
