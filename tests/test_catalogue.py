"""Test search and title matching against brute-force results, on synthetic titles and queries."""

import json
import random
import string
from itertools import combinations, permutations
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from cartwright.operators import edit_join
from cartwright.operators.edit_join import candidate_pairs, find_similar_pairs
from cartwright.plans.catalogue.duplicates import match_product_titles
from cartwright.plans.catalogue.search import search_catalogue
from cartwright.sources.scratch import materialize
from tests.comparing import assert_matches_sql, rows_of
from tests.tables import event, make_product


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_score_pruning_preserves_top_matches(spark, shop, output_dir):
    rng = random.Random(2)
    vocabulary = ["mug", "red", "Été", "2l", *(f"w{n}" for n in range(40))]

    def make_phrase(max_words: int) -> str:
        weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
        return ", ".join(rng.choices(vocabulary, weights, k=rng.randint(0, max_words)))

    searches = [json.dumps({"q": make_phrase(5).upper()}) for _ in range(300)]
    data_dir = shop(
        products=[
            make_product(product_id, title=make_phrase(7)) for product_id in range(600)
        ],
        app_log=[event(n, "search", props=props) for n, props in enumerate(searches)],
    )
    assert_matches_sql(
        search_catalogue(spark, data_dir, output_dir), "search_catalogue", data_dir
    )
    assert (
        not spark.read.parquet(f"{output_dir}/title_index")
        .filter("word = 'été'")
        .isEmpty()
    )


def test_titles_match_with_typos_at_any_position(spark, shop):
    rng = random.Random(3)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    bases = [
        "mug",
        "plate",
        "teapots",
        "saucepans",
        "tablecloth",
        "folding-steel-bottle-750",
    ]
    names = [name for base in bases * 30 if (name := add_typos(base))]
    matches = {}
    for (id_a, a), (id_b, b) in permutations(enumerate(names), 2):
        if abs(len(a) - len(b)) <= 2 and edit_distance(a, b) <= min(
            2, max(len(a), len(b)) // 5
        ):
            matches.setdefault(id_a, []).append((edit_distance(a, b), id_b))

    titles = [
        *(rng.choice([name, f" {name.upper()}"]) for name in names),
        None,
        "",
        " ",
    ]
    data_dir = shop(
        products=[make_product(n, title=title) for n, title in enumerate(titles)]
    )
    expected = [
        (id_a, len(hits), *reversed(min(hits))) for id_a, hits in matches.items()
    ]
    assert rows_of(match_product_titles(spark, data_dir)) == expected


def make_texts_df(spark, texts: list[str]):
    return spark.createDataFrame(pa.table({"id": range(len(texts)), "text": texts}))


def test_splitting_hot_keys_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "MAX_TEXTS_PER_KEY", 2)
    rng = random.Random(4)
    codes = ("".join(rng.choices("abé", k=rng.randint(2, 7))) for _ in range(150))
    templates = ["{}", "{} steel bottle", "folding {} travel bottle"]
    texts = sorted({rng.choice(templates).format(code) for code in codes})
    assert rows_of(
        find_similar_pairs(make_texts_df(spark, texts), chars_per_edit=5)
    ) == [
        (id_a, id_b, distance)
        for (id_a, a), (id_b, b) in combinations(enumerate(texts), 2)
        if (distance := edit_distance(a, b)) <= min(2, max(len(a), len(b)) // 5)
    ]


def test_shared_prefixes_and_short_titles_do_not_inflate_candidate_pairs(spark):
    rng = random.Random(5)
    alphabet = string.ascii_lowercase + string.digits
    codes = ("".join(rng.choices(alphabet, k=10)) for _ in range(1500))
    texts = [f"stainless steel folding travel bottle, model {code}" for code in codes]
    texts += ["".join(pair) for pair in combinations(alphabet, 2)]
    texts.append(f"{texts[0][:-1]}!")
    candidates = rows_of(candidate_pairs(make_texts_df(spark, texts), 5))
    assert (0, len(texts) - 1) in candidates and len(candidates) < len(texts)


@pytest.mark.parametrize("n_texts", [5, 40], ids=["sparse", "crowded"])
def test_join_keys_of_small_materialized_table_are_not_broadcast(
    spark, capsys, n_texts
):
    texts = [f"folding steel bottle {n:02}" for n in range(n_texts)]
    candidates = candidate_pairs(materialize(make_texts_df(spark, texts)), 5)
    assert set(candidates.collect()) == set(combinations(range(n_texts), 2))
    candidates.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if ", Inner" in line]
    assert joins and not any("Broadcast" in join for join in joins)


def test_keys_unique_to_one_title_are_filtered_before_join(spark, monkeypatch):
    monkeypatch.setattr(
        edit_join, "_meetings", join_spy := Mock(wraps=edit_join._meetings)
    )
    rng = random.Random(6)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=30)) for _ in range(1000)]
    texts.append(f"{texts[0]}s")
    assert rows_of(find_similar_pairs(make_texts_df(spark, texts), 5)) == [(0, 1000, 1)]
    assert sum(side.count() for side in join_spy.call_args.args) < len(texts)


@pytest.mark.parametrize(
    "hot", ["false", "route % 2 = 0", "true"], ids=["none", "half", "all"]
)
def test_finds_all_pairs_within_two_edits_regardless_of_hot_keys(
    spark, monkeypatch, hot
):
    def generate_edits(text: str) -> set[str]:
        splits = [
            (text[:i], text[i + skip :])
            for i in range(len(text) + 1)
            for skip in (0, 1)
        ]
        return {
            prefix + char + suffix for prefix, suffix in splits for char in ("", "é")
        }

    monkeypatch.setattr(edit_join, "hot_keys", lambda *_: expr(hot))
    texts, expected = [], set()
    for base in ("ab", "cdefg", "hijklmnop", string.ascii_uppercase[:19]):
        variants = sorted(
            {e2 for e1 in generate_edits(base) for e2 in generate_edits(e1)} - {base}
        )
        expected |= {(len(texts), len(texts) + n) for n in range(1, len(variants) + 1)}
        texts += [base, *variants]
    assert expected <= set(
        rows_of(find_similar_pairs(make_texts_df(spark, texts)), "a", "b")
    )


def test_short_titles_are_paired_only_with_longer_titles(spark):
    texts = ["mugas", *(f"mug{letter}" for letter in string.ascii_lowercase)]
    assert {
        id_a for id_a, _ in candidate_pairs(make_texts_df(spark, texts), 5).collect()
    } == {0}


def test_handles_missing_and_duplicate_ids_and_titles(spark, shop):
    titles = [
        *[(1, "steel bottle")] * 2,
        (2, "steel bottles"),
        (2, "linen towel"),
        (3, "linen towels"),
        (None, "linen towel"),
        (4, None),
        (5, " "),
    ]
    data_dir = shop(
        products=[make_product(product_id, title=title) for product_id, title in titles]
    )
    assert rows_of(match_product_titles(spark, data_dir)) == [
        *[(1, 3, 1, 0)] * 2,
        *[(2, 3, 1, 1)] * 2,
        (3, 2, 2, 1),
    ]
    assert match_product_titles(spark, shop()).isEmpty()
