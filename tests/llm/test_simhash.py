import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martforge.llm import queries
from martforge.llm.bit_slices import find_close_pairs, find_component_roots
from martforge.llm.simhash import SimHash
from martforge.session import create_literal_df
from tests.llm.corpus import (
    document,
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, read_records


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def label_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_components(values, radius: int = 3) -> dict:
    edges = (
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    )
    return label_components(values, edges)


def reference_groups(records) -> list[tuple]:
    fingerprints = [
        (record["doc_id"], reference_fingerprint(record["text"])) for record in records
    ]
    roots = reference_components({value for _, value in fingerprints})
    ids = {
        root: [n for n, v in fingerprints if roots[v] == root and n is not None]
        for root in roots
    }
    return [
        (n, f"{value:016x}", min(ids[roots[value]], default=None))
        for n, value in fingerprints
    ]


def make_clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate a few dense clusters and chains of fingerprints, mixed with random ones."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 10))]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        values.append(rng.choice(values[: rng.choice([3, count])]) ^ flip_mask)
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_slices_match_brute_force_hamming_search_per_bucket(radius, monkeypatch):
    monkeypatch.setattr("martforge.llm.bit_slices._BLOCKS_AT_ONCE", 100)
    values = make_clustered_fingerprints(400, radius)
    bucket_sizes = [1, 63, 64, 1, 200, 71]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = [
        pair
        for batch in find_close_pairs(values, bucket_ends, radius)
        for pair in zip(*batch)
    ]
    pairs = ((i, j) for i in range(400) for j in range(i + 1, bucket_ends[i]))
    expected = [
        (i, j) for i, j in pairs if int(values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected
    roots = dict(enumerate(find_component_roots(values, bucket_ends, radius)))
    assert roots == label_components(range(400), expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    values = make_clustered_fingerprints(1200, 1).view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in set(values)], "fingerprint long"
    )
    edges_df = SimHash(bucket_size=48).links(fingerprints_df)
    assert "NestedLoop" not in get_physical_plan(edges_df)
    assert label_components(values, edges_df.collect()) == reference_components(values)


def test_job_matches_all_pairs_comparison(spark, small_dir):
    expected = reference_groups(read_records(small_dir, "documents"))
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        expected
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark, unshared):
    near_duplicates = [
        document(100 + n, f"{prose('near', 200)} {n % 30}") for n in range(60)
    ]
    records = [*make_edge_case_documents(), *near_duplicates]
    docs = with_conflicting_columns(documents(spark, records))
    expected = reference_groups(records)
    assert len({row[1] for row in expected if row[2] == 100}) > 1
    assert to_multiset(SimHash().groups(docs)) == to_multiset(expected)

    deduped_df = SimHash().keep_one_per_group(docs)
    assert deduped_df.columns == docs.columns and to_multiset(
        deduped_df
    ) <= to_multiset(docs)
    roots = reference_components({int(value, 16) for _, value, _ in expected})
    representatives = {
        roots[int(value, 16)]: (min_id,) for _, value, min_id in expected
    }
    assert to_multiset(deduped_df, "doc_id") == to_multiset(representatives.values())
