"""Tests for fuzzy name matching and golden records. All names and contacts are synthetic."""

import random

import pytest

from starloom.identity.golden import ACCOUNT_CROSSWALK, customer_golden_records
from starloom.operators import similarity
from starloom.operators.similarity import candidate_pairs, edit_distance_join
from tests.awkward_extracts import table
from tests.support import collect_sorted_rows, write_extracts


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 2)):
        position = rng.choice([0, len(text), rng.randint(0, len(text))])
        text = (
            text[:position]
            + rng.choice(["", "a", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("max_edits", "crowded_block", "common"),
    [(2, 1000, 16), (2, 10, 16), (2, 10, 3), (1, 10, 3)],
)
def test_edit_distance_join_finds_every_pair(
    spark, monkeypatch, max_edits, crowded_block, common
):
    monkeypatch.setattr("starloom.operators.similarity.COMMON_GRAM", common)
    rng = random.Random(7)
    lengths = [1, 2, 3, 9, 9, *range(10, 15), *range(62, 68), 100]
    base_names = ["".join(rng.choices("abé😀 ", k=length)) for length in lengths]

    def make_input_rows():
        rows = [("busy", add_typos(rng, name)) for name in base_names for _ in range(5)]
        rows += [("quiet", add_typos(rng, base_names[3])) for _ in range(4)]
        return [
            (row_id, *row)
            for row_id, row in enumerate([*rows, (None, "a"), ("busy", None)])
        ]

    left_rows = make_input_rows()
    right_rows = make_input_rows()
    expected = [
        (left_id, right_id, distance)
        for left_id, left_block, left_text in left_rows[:-2]
        for right_id, right_block, right_text in right_rows[:-2]
        if left_block == right_block
        and abs(len(left_text) - len(right_text)) <= max_edits
        if (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    input_dfs = (
        spark.createDataFrame(rows, "id long, block string, text string")
        for rows in (left_rows, right_rows)
    )
    assert (
        collect_sorted_rows(edit_distance_join(*input_dfs, max_edits, crowded_block))
        == expected
    )


@pytest.mark.parametrize(("count", "ending"), [(1000, 20), (200, 5)])
def test_long_names_with_common_prefix_produce_few_candidates(spark, count, ending):
    prefix = (
        "international consolidated holdings and general trading company of the north "
    )
    rng = random.Random(8)
    alphabet = "bdfgjkpqvwxz0123456789"
    names = [prefix + "".join(rng.choices(alphabet, k=ending)) for _ in range(count)]
    rows = [("busy", name, name_id, True) for name_id, name in enumerate(names)]
    rows += [
        ("busy", name.replace("north", "nort"), name_id, False)
        for _, name, name_id, _ in rows
    ]
    texts_df = spark.createDataFrame(
        rows, "block string, text string, hash long, is_left boolean"
    )
    pairs = set(collect_sorted_rows(candidate_pairs(texts_df, 2)))
    assert (
        pairs >= {(name_id, name_id) for name_id in range(count)}
        and len(pairs) <= 3 * count
    )


def test_large_postal_code_block_prunes_candidates_without_signatures(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_verify = similarity._verified
    candidate_counts = []
    base_names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(300)
    ]
    names = [f"{name} depot" for name in base_names] + [
        f"{add_typos(rng, name)} depot" for name in base_names
    ]
    rows = [
        (row_id, "busy", name) for row_id, name in enumerate([*names, "", "a", "ab"])
    ]
    companies_df = spark.createDataFrame(rows, "id long, block string, text string")

    def verify_spy(candidates_df, max_edits):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, max_edits)

    monkeypatch.setattr(similarity, "_verified", verify_spy)
    monkeypatch.setattr(
        similarity, "candidate_pairs", lambda *_: pytest.fail("signatures made")
    )
    all_pairs_df = companies_df.join(
        companies_df.toDF("other_id", "block", "other"), "block"
    )
    distances_df = all_pairs_df.selectExpr(
        "id", "other_id", "levenshtein(text, other) AS distance"
    )
    assert collect_sorted_rows(
        edit_distance_join(companies_df, companies_df, 2)
    ) == collect_sorted_rows(distances_df.filter("distance <= 2"))
    assert sum(candidate_counts) < len(rows) ** 2 / 20


def test_equal_company_names_merge_in_any_shop_and_fuzzy_matches_require_min_length(
    spark, warehouse, tmp_path
):
    accounts = (1, "Acme AG", "7"), (2, "AB", "7"), (3, "AB", "8")
    music_customers = table("customerid company postalcode", *accounts)
    names = {
        "A": "ACME AG ",
        "B": "ab",
        "C": "XY",
        "D": "AC",
        "E": "Nordkorn",
        "F": "Nordkorn",
    }
    companies = [
        (customer_id, name, "7")
        for customer_id, name in (names | {"G": "Nortkorn"}).items()
    ]
    goods_customers = table("customerid companyname postalcode", *companies)
    input_dir = write_extracts(
        tmp_path / "in",
        {"music_customer": music_customers, "goods_customers": goods_customers},
    )
    golden_df = customer_golden_records(spark, input_dir, str(warehouse.root))
    account_counts = dict(
        collect_sorted_rows(golden_df.select("golden_id", "accounts"))
    )
    assert account_counts == {
        "CHN_1": 2,
        "CHN_2": 2,
        "CHN_3": 1,
        "NWD_C": 1,
        "NWD_D": 1,
        "NWD_E": 3,
    }


def test_golden_records_merge_by_contact_and_company_and_apply_survivorship_rules(
    spark, warehouse, tmp_path
):
    music_customers = table(
        "customerid firstname lastname company address city postalcode phone email",
        (1, None, "Roe", None, "1 Way", None, None, "555-0100-1", "old@x.example"),
        (
            2,
            "Ida",
            "Roe",
            "Acme Foods",
            "2 Way",
            "Tor",
            "007",
            "(555) 01001",
            "New@x.example",
        ),
        (3, "IDA", "roe ", " ", None, "Ys", None, "n/a", "new@x.example"),
        (4, "Al", "Poe", "AB", None, None, "007", "000-000-0000", ""),
    )
    goods_customers = table(
        "customerid companyname contactname postalcode phone",
        ("A", "Acme Fodos", "Fay Lin", "007", "555-0199-9"),
        ("B", "XY", None, "007", "000-000-0000"),
    )
    input_dir = write_extracts(
        tmp_path / "in",
        {"music_customer": music_customers, "goods_customers": goods_customers},
    )
    records = customer_golden_records(spark, input_dir, str(warehouse.root)).collect()
    records_by_id = {row.golden_id: row.asDict() for row in records}

    assert set(records_by_id) == {"CHN_1", "CHN_4", "NWD_B"}
    assert records_by_id["CHN_4"]["phone"] is None
    assert records_by_id["CHN_1"] == {
        "golden_id": "CHN_1",
        "accounts": 4,
        "music_accounts": 3,
        "goods_accounts": 1,
        "contact_name": "Ida Roe",
        "company": "Acme Foods",
        "phone": "555-0100-1",
        "email": "New@x.example",
        "fax": None,
        "address": "2 Way",
        "city": "Tor",
        "state": None,
        "postalcode": "007",
        "country": None,
    }
    crosswalk = dict(
        collect_sorted_rows(
            warehouse.read(ACCOUNT_CROSSWALK).select("customer_id", "golden_id")
        )
    )
    assert len(crosswalk) == 6 and crosswalk["NWD_A"] == crosswalk["CHN_3"] == "CHN_1"
