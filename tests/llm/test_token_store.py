from collections import Counter
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pytest

from martforge.errors import ConfigurationError
from martforge.llm import queries
from martforge.llm.perfect_hash import compute_buckets, find_pilots, compute_slots
from martforge.llm.settings import load_store_vocabulary
from martforge.llm.token_store import TokenStore
from martforge.session import create_literal_df
from tests.llm.corpus import (
    checksum,
    document,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_records


@pytest.mark.parametrize("size", [1, 2, 3, 7, 64, 50_000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(2**64, size=(size, 2), dtype=np.uint64)
    pilots = find_pilots(keys)
    assert sorted(
        compute_slots(keys, pilots[compute_buckets(keys, size)], size)
    ) == list(range(size))
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.vstack([keys, keys[:1]]))


def test_shard_files_contain_only_token_ids_in_document_order(
    spark, small_dir, location
):
    records = sorted(
        read_records(small_dir, "documents"), key=lambda record: record["doc_id"]
    )
    encoded = reference_token_ids(
        "byte_bpe_50k.json", [record["text"] for record in records], 0
    )
    starts = accumulate(map(len, encoded), initial=0)
    assert to_multiset(
        queries.stored_tokens(spark, small_dir, location)
    ) == to_multiset(
        (record["doc_id"], start, len(ids), checksum(ids))
        for record, start, ids in zip(records, starts, encoded)
    )
    raw = b"".join(path.read_bytes() for path in sorted(Path(location).glob("*/*.ids")))
    assert np.frombuffer(raw, "<u2").tolist() == list(chain(*encoded))


def test_all_edge_case_rows_are_retrievable_by_key(spark, unshared, tmp_path):
    records = [
        *make_edge_case_documents(),
        *(document(4, f"copy {n % 70}") for n in range(90)),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    location = f"{tmp_path}/a 100% store"
    TokenStore.write(docs, load_store_vocabulary(spark), location, keys_per_part=3)
    store = TokenStore.open(location)
    assert len(store.shards) > 3
    # The store must ignore orphaned files from failed task attempts.
    Path(location, store.load, "00000000-lost.ids").write_bytes(b"made up")

    encoded = reference_token_ids(
        "byte_bpe_50k.json", [record["text"] for record in records], 0
    )
    fetched = store.fetch(store.keys(spark)).orderBy("start").collect()
    actual = [(row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in fetched]
    assert Counter(actual) == Counter(
        (r["doc_id"], tuple(ids)) for r, ids in zip(records, encoded)
    )
    assert [
        (row.doc_id, tuple(store.get(row.doc_id, row.copy))) for row in fetched
    ] == actual
    assert [row.start for row in fetched] == [
        0,
        *accumulate(row.n_tokens for row in fetched[:-1]),
    ]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0, row.copy) for row in fetched]
    assert sort_keys == sorted(set(sort_keys))

    assert [store.get(doc_id) for doc_id in range(20, 200)] == [None] * 180
    lookup_df = create_literal_df(
        spark, [(n,) for n in (3, 3, 10, *range(20, 200))], "doc_id long"
    )
    assert to_multiset(store.fetch(lookup_df), "doc_id") == to_multiset(
        [(3,), (3,), (10,)]
    )
    with pytest.raises(ConfigurationError, match="already"):
        TokenStore.write(docs, load_store_vocabulary(spark), location)


def test_duplicate_rows_are_distributed_across_shards(spark, unshared, location):
    docs = spark.range(400, numPartitions=8).selectExpr(
        "7L AS doc_id", "'the same' AS text"
    )
    store = TokenStore.write(docs, load_store_vocabulary(spark), location)
    assert len(store.shards) > 3
    fetched = store.fetch(store.keys(spark))
    assert to_multiset(fetched, "copy", "start") == to_multiset(
        (n, 3 * n) for n in range(400)
    )
