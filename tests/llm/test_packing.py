from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from martforge.llm import queries
from martforge.llm.bin_slack import find_best_packing, plan_windows
from martforge.llm.packing import assemble_sequences, pack_documents
from martforge.llm.settings import load_packing_vocabulary
from martforge.sources.scratch import materialize
from tests.llm.corpus import (
    checksum,
    document,
    documents,
    make_edge_case_documents,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import read_records

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 4), min_size=1, max_size=5
)


def sum_contiguous_spans(spans) -> int:
    starts, lengths = zip(*sorted(spans))
    assert [0, *accumulate(lengths)][:-1] == list(starts)
    return sum(lengths)


def sequence_lengths(pieces) -> list[int]:
    spans = defaultdict(list)
    for piece in pieces:
        spans[piece.sequence_id].append((piece.offset, piece.length))
    return [
        sum_contiguous_spans(spans[sequence_id]) for sequence_id in range(len(spans))
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS)
def test_packing_is_optimal_among_candidates_with_the_longest_piece(counts):
    multiplicities = product(*(range(count + 1) for count in counts.values()))
    candidates = (dict(zip(counts, uses)) for uses in multiplicities)
    totals = [
        sum(Counter(candidate).elements())
        for candidate in candidates
        if candidate[max(counts)]
    ]
    packing = find_best_packing(counts, 40)
    assert packing <= Counter(counts)
    assert sum(packing.elements()) == max(total for total in totals if total <= 40)


@settings(deadline=None, database=None, derandomize=True)
@given(HISTOGRAMS, st.integers(1, 9), st.integers(0, 40))
def test_plan_assigns_every_token_exactly_once(counts, factor, max_slack):
    counts = {length: count * factor for length, count in counts.items()}
    pieces = defaultdict(list)
    windows = defaultdict(list)
    for slot in plan_windows(counts, 40, max_slack):
        for use_index, piece_index in enumerate(range(slot.first, slot.end), slot.turn):
            pieces[slot.origin, piece_index].append((slot.skip, slot.length))
            offset = slot.offset + use_index % slot.uses * slot.length
            windows[slot.sequence + use_index // slot.uses].append(
                (offset, slot.length)
            )
    expected = {
        (length, index): length for length in counts for index in range(counts[length])
    }
    assert {
        piece: sum_contiguous_spans(spans) for piece, spans in pieces.items()
    } == expected
    *full_lengths, last_length = (
        sum_contiguous_spans(windows[index]) for index in range(len(windows))
    )
    assert (
        all(40 - max_slack <= length <= 40 for length in full_lengths)
        and last_length <= 40
    )


def test_plan_stays_small_for_billions_of_pieces():
    counts = {length: 10**9 // (length + 50) for length in range(1, 2049)} | {
        1100: 10**10
    }
    assert len(plan_windows(counts, 2048, 16)) < 30_000


def test_job_packs_every_token_with_bounded_padding(spark, small_dir):
    records = read_records(small_dir, "documents")
    encoded = reference_token_ids(
        "word_bpe_49k.json", [record["text"] for record in records], 1
    )
    ids_by_doc = {record["doc_id"]: ids for record, ids in zip(records, encoded)}
    pieces = queries.packed_pieces(spark, small_dir).collect()
    spans = defaultdict(list)
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        spans[piece.doc_id].append((piece.start, piece.length))
    assert all(
        sum_contiguous_spans(spans[doc_id]) == len(ids)
        for doc_id, ids in ids_by_doc.items()
    )
    assert all(2032 <= length <= 2048 for length in sequence_lengths(pieces)[:-1])


def test_edge_cases_and_skewed_lengths_round_trip_through_sequences(spark, unshared):
    records = [
        *make_edge_case_documents(),
        *(document(100 + n, "the " * 69) for n in range(300)),
    ]
    vocabulary = load_packing_vocabulary(spark)
    packed_df = materialize(
        pack_documents(
            with_conflicting_columns(documents(spark, records)), vocabulary, 128, 2
        )
    )
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, vocabulary, 128).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, vocabulary.dtype) for row in sequences
    }
    actual = Counter(
        (
            piece.doc_id,
            piece.start + n,
            ids_by_sequence[piece.sequence_id][piece.offset + n],
        )
        for piece in pieces
        for n in range(piece.length)
    )
    encoded = reference_token_ids(
        "word_bpe_49k.json", [record["text"] for record in records], 1
    )
    assert actual == Counter(
        (record["doc_id"], *pair)
        for record, ids in zip(records, encoded)
        for pair in enumerate(ids)
    )
    assert all(126 <= length <= 128 for length in sequence_lengths(pieces)[:-1])


def test_sequence_is_padded_unless_its_length_is_a_power_of_two(spark):
    vocabulary = load_packing_vocabulary(spark)
    for text, expected in {"the the the": (8, 0), "the the": (32, 13)}.items():
        pieces = pack_documents(documents(spark, [document(1, text)]), vocabulary, 16)
        [sequence] = assemble_sequences(pieces, vocabulary, 16).collect()
        assert (len(sequence.ids), sequence.padding) == expected
