"""Word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000), pooled per document.

Each term has a fixed, sparse, random index vector. Its context vector is the sum of its neighbours'
index vectors across the corpus. Each word maps to two terms: its spelling, hashed into a fixed
number of buckets, and its word shape, such as "uppercase with symbols". The shape gives
out-of-vocabulary words a meaningful vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.llm.tasks import Blocks, TextBlock, map_blocks, mix64

_INDEX_SIGNS = (1, -1, 1, -1)
_WORDS_PER_SUM = 1 << 15

# A shape is a bitmask: one bit per byte class in the word, plus one if it repeats the previous word.
_BYTE_CLASSES = (
    ascii_lowercase.encode(),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,:;'\"()-",
    b"!?",
    bytes(range(0x80, 0x100)),
)
_SYMBOL, _REPEAT, _SHAPES = 64, 128, 256


@dataclass(frozen=True)
class WordVectors:
    """A broadcast embedding table with one vector per word shape and per spelling hash bucket."""

    table: Broadcast

    @classmethod
    def learn(
        cls, docs: DataFrame, num_buckets: int = 1 << 15, num_dims: int = 64
    ) -> "WordVectors":
        """Learn a fixed-size embedding table from adjacent-word co-occurrences in all texts."""
        index = _compute_index_positions(_SHAPES + num_buckets, num_dims)
        names = [f"d{dim}" for dim in range(num_dims)]
        schema = ", ".join(f"{name} long" for name in ["term", *names])
        partial_sums = map_blocks(
            docs, col("text"), [], partial(_sum_context_vectors, index, names), schema
        )
        term_ids, *sums = partial_sums.groupBy("term").sum(*names).toArrow().columns

        context_vectors, index_vectors = np.zeros((2, len(index), num_dims))
        context_vectors[term_ids.to_numpy()] = np.column_stack(
            [column.to_numpy() for column in sums]
        )
        np.add.at(index_vectors, (np.arange(len(index))[:, None], index), _INDEX_SIGNS)
        table = (
            _normalize_vectors(context_vectors) + _normalize_vectors(index_vectors)
        ).astype(np.float32)
        return cls(docs.sparkSession.sparkContext.broadcast(table))

    def pool(self, texts: TextBlock) -> np.ndarray:
        """Return each text's mean spelling vector and mean shape vector, followed by their norms.

        A large norm means that a few terms dominate the text. A text with no words yields zeros.
        """
        table = self.table.value
        spelling_ids, shape_ids, offsets = _extract_terms(texts, len(table))
        sums = np.zeros((len(texts), 2, table.shape[1]))
        for text_sums, (start, end) in zip(sums, pairwise(offsets)):
            for chunk_start in range(start, end, _WORDS_PER_SUM):
                text_sums[0] += table[
                    spelling_ids[chunk_start:end][:_WORDS_PER_SUM]
                ].sum(axis=0)
            text_sums[1] = (
                np.bincount(shape_ids[start:end], minlength=_SHAPES) @ table[:_SHAPES]
            )
        means = sums / np.maximum(np.diff(offsets), 1)[:, None, None]
        return np.hstack([means[:, 0], means[:, 1], np.linalg.norm(means, axis=2)])


def _compute_index_positions(num_terms: int, num_dims: int) -> np.ndarray:
    """Return the positions of the ``_INDEX_SIGNS`` values in each term's sparse index vector."""
    hashes = mix64(np.arange(1, num_terms * num_dims + 1, dtype=np.uint64)).reshape(
        num_terms, num_dims
    )
    return hashes.argsort(axis=1)[:, : len(_INDEX_SIGNS)].astype(np.int16)


def _sum_context_vectors(
    index: np.ndarray, names: list[str], blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(index), len(names)), np.int64)
    for _, texts in blocks:
        spelling_ids, shape_ids, offsets = _extract_terms(texts, len(index))
        right_indices = np.delete(np.arange(offsets[-1] + 1), offsets)
        for term_ids in (spelling_ids, shape_ids):
            left = term_ids[right_indices - 1]
            right = term_ids[right_indices]
            for positions, sign in zip(index.T, _INDEX_SIGNS):
                np.add.at(sums.ravel(), left * len(names) + positions[right], sign)
                np.add.at(sums.ravel(), right * len(names) + positions[left], sign)
    nonzero_terms = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_terms, *sums[nonzero_terms].T], names=["term", *names]
    )


def _extract_terms(
    texts: TextBlock, num_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's spelling id and shape id, and each text's offset into those arrays."""
    byte_classes = _BYTE_CLASS_TABLE[texts.data]
    in_word = byte_classes > 0
    prev_bytes = np.insert(np.where(in_word, texts.data, 0x20), 0, 0x20)
    prev_bytes[texts.offsets] = 0x20
    word_starts = np.flatnonzero(in_word & (prev_bytes[:-1] == 0x20))
    offsets = np.searchsorted(word_starts, texts.offsets)
    byte_pairs = prev_bytes[:-1].astype(np.uint16) << 8 | texts.data
    hashes = np.add.reduceat(
        _BYTE_PAIR_HASHES[byte_pairs] * in_word, word_starts, dtype=np.uint32
    )
    is_repeat = np.zeros(len(word_starts) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[offsets] = False
    shape_ids = (
        np.bitwise_or.reduceat(byte_classes, word_starts) + _REPEAT * is_repeat[:-1]
    )
    return _SHAPES + hashes.astype(np.int64) % (num_terms - _SHAPES), shape_ids, offsets


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _build_byte_class_table() -> np.ndarray:
    byte_classes = np.full(256, _SYMBOL, np.uint8)
    for bit, members in enumerate(_BYTE_CLASSES):
        byte_classes[list(members)] = 1 << bit
    byte_classes[list(whitespace.encode())] = 0
    return byte_classes


_BYTE_CLASS_TABLE = _build_byte_class_table()
_BYTE_PAIR_HASHES = mix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64)).astype(
    np.uint32
)
