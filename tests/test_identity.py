"""Identity resolution tests. All names, addresses and phone numbers are synthetic."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations, pairwise
from string import ascii_lowercase, ascii_uppercase

import pytest

from martforge.identity import matching, queries
from martforge.sources.readers import read_source
from martforge.sources.tables import Table
from tests.brute_force import edit_distance
from tests.support import to_multiset, customer, read_records, write_tables


def test_shared_contact_links_ten_customers_but_not_eleven(spark, tmp_path):
    at_limit = [customer(n, email=" Family@shop.example\n") for n in range(10)] * 2
    over_limit = [customer(n, phone="000-000-0000") for n in range(100, 111)]
    linked_by_phone = [customer(9, phone="(555) 0100"), customer(50, phone="555.0100")]
    data_dir = write_tables(
        tmp_path, src_customers=at_limit + over_limit + linked_by_phone
    )
    assert to_multiset(
        queries.customer_identity_groups(spark, data_dir)
    ) == to_multiset(
        [*((n, 0, 11) for n in [*range(10), 50]), *((n, n, 1) for n in range(100, 111))]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_similar_customers_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    by_zip, expected = defaultdict(set), {}
    for row in read_records(data_dir, "src_customers"):
        name = (row["customer_name"] or "").strip(" ").translate(lowercase_map)
        if row["zip_code"] and len(name) >= 5:
            by_zip[row["zip_code"]].add((row["customer_id"], name))
    for customers in by_zip.values():
        for (left_id, left_name), (right_id, right_name) in combinations(
            sorted(customers), 2
        ):
            if (
                left_id != right_id
                and (distance := edit_distance(left_name, right_name)) <= 2
            ):
                expected[left_id, right_id] = min(
                    distance, expected.get((left_id, right_id), 2)
                )
    result_df = queries.similar_customers(spark, data_dir)
    assert expected and to_multiset(result_df) == to_multiset(
        (*pair, edits) for pair, edits in expected.items()
    )


def make_signups(num_people: int) -> list[dict]:
    """Generate one record per person n (ID 10n), plus a near-duplicate (ID 10n + 1) for every fifth."""
    rng = random.Random(11)

    def random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=6))

    def random_contact() -> dict:
        return {
            "email": rng.choice(
                [f"{random_word()}@shop.example"] * 8 + ["unknown@shop.example", None]
            ),
            "phone": rng.choice(
                [f"{rng.randrange(10**9):09}"] * 8 + ["000000000", None]
            ),
        }

    first_names = [random_word() for _ in range(25)]
    last_names = [random_word() for _ in range(40)]
    records = []
    for person in range(num_people):
        name = f"{rng.choice(first_names)} {rng.choice(last_names)}"
        street = f"{rng.randrange(200)} {random_word()} Row"
        address = {"address": street, "zip_code": str(rng.randrange(150))}
        original = customer(
            10 * person, customer_name=name, **address, **random_contact()
        )
        records.append(original)
        if person % 5 == 0:
            changed_fields = rng.sample(
                [*random_contact().items(), ("address", f"1 {random_word()} Yard")], k=1
            )
            overrides = {
                "customer_name": name[1:].upper(),
                "updated_at": datetime(2024, 6, 1),
            }
            records.append(
                {
                    **original,
                    **overrides,
                    **dict(changed_fields),
                    "customer_id": 10 * person + 1,
                }
            )
    return records


def test_match_model_merges_duplicates_with_high_precision_and_recall(
    spark, tmp_path, location
):
    records = make_signups(1000)
    data_dir = write_tables(tmp_path, src_customers=records)
    merged_df = queries.customer_match_model(spark, data_dir, location)
    person_ids = dict(Table(spark, f"{location}/customer_persons").read().collect())
    predicted = {
        (customer_id, person_id)
        for customer_id, person_id in person_ids.items()
        if customer_id != person_id
    }
    expected = {
        (customer_id, customer_id - 1) for customer_id in person_ids if customer_id % 10
    }
    assert len(predicted & expected) >= 0.97 * max(len(expected), len(predicted))

    by_person = {row.person_id: row for row in merged_df.collect()}
    assert sum(row.merged_ids for row in by_person.values()) == len(records)
    assert all(
        by_person[person_id].customer_name.isupper()
        for _, person_id in predicted & expected
    )
    assert "unknown@shop.example" not in {row.email for row in by_person.values()}


def test_match_model_matches_on_older_record_versions(spark, tmp_path, location):
    contact = {
        "address": "9 Quay Row",
        "zip_code": "7",
        "phone": "5550100",
        "email": "q@shop.example",
    }
    records = [
        *make_signups(200),
        customer(9001, customer_name="Ulla Quist", **contact),
        customer(
            9001,
            customer_name="Moved",
            address="1 Lane",
            updated_at=datetime(2024, 9, 1),
        ),
        customer(9002, customer_name="Ulla Quist", **contact),
    ]
    data_dir = write_tables(tmp_path, src_customers=records)
    merged_df = queries.customer_match_model(spark, data_dir, location)
    assert to_multiset(
        merged_df.filter("person_id > 9000"), "person_id", "merged_ids"
    ) == to_multiset([(9001, 2)])


def test_candidate_pairs_are_independent_of_sorted_run_size(
    spark, tmp_path, settings, monkeypatch
):
    shared_fields = {"customer_name": "Ulla Quist", "zip_code": "7"}
    emails = [
        None,
        *(f"p{n:02}@{host}.example" for n in range(60) for host in ("home", "work")),
    ]
    ids = random.Random(5).sample(range(len(emails)), len(emails))
    rows = [customer(n, email=email, **shared_fields) for n, email in zip(ids, emails)]
    data_dir = write_tables(tmp_path, src_customers=rows)
    records_df = matching.prepare_match_records(
        read_source(spark, data_dir, "src_customers")
    )
    expected = {
        *(tuple(sorted(pair)) for pair in pairwise(ids)),
        *((0, n) for n in ids if n),
    }

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for run_size in (len(rows), 10):
        monkeypatch.setattr(matching, "_RECORDS_PER_SORTED_RUN", run_size)
        pairs = matching._generate_candidate_pairs(records_df).collect()
        assert {(src.customer_id, dst.customer_id) for src, dst in pairs} == expected
