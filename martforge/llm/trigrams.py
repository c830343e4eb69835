"""Score texts for language identification using byte trigram likelihoods."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martforge.errors import ConfigurationError
from martforge.llm.corpus import or_empty
from martforge.llm.tasks import Blocks, TextBlock, map_blocks

MAX_LANGUAGES = 256
_NUM_BUCKETS = 1 << 16
# Smoothing weight: the fraction of any text assumed to be names, quotations and noise.
_NOISE = 0.1
# Each letter appears in three trigrams and would otherwise be counted three times.
_OVERLAP = 3
# Lowercase ASCII letters, treat other ASCII bytes as word separators, and keep non-ASCII bytes.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte >= 0x80 else byte | 0x20 if chr(byte).isalpha() else 0
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed trigrams: one row per language, then one for unknown languages."""

    languages: tuple[str, ...]
    table: Broadcast

    @classmethod
    def learn(cls, docs: DataFrame) -> "TrigramModel":
        """Fit the model on trigram counts from texts whose ``lang`` is neither null nor empty.

        Each language uses 256 kB. Raises ``ConfigurationError`` above ``MAX_LANGUAGES`` labels.
        """
        labelled_docs = docs.select(or_empty("lang").alias("lang"), "text").filter(
            "lang != ''"
        )
        label_rows = labelled_docs.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(label_rows) > MAX_LANGUAGES:
            raise ConfigurationError(
                f"there are more than {MAX_LANGUAGES} language labels"
            )
        languages = tuple(sorted(row.lang for row in label_rows))
        count_fn = partial(_count_trigrams, languages)
        partial_counts = map_blocks(
            labelled_docs, col("text"), ["lang"], count_fn, "cell long, count long"
        )
        flat_indices, totals = (
            partial_counts.groupBy("cell").sum("count").toArrow().columns
        )

        counts = np.zeros((len(languages) + 1, _NUM_BUCKETS))
        counts.ravel()[flat_indices.to_numpy()], counts[-1] = totals.to_numpy(), 1
        probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probs = np.log((1 - _NOISE) * probs + _NOISE / _NUM_BUCKETS).astype(
            np.float32
        )
        return cls(languages, docs.sparkSession.sparkContext.broadcast(log_probs))

    def log_likelihoods(self, texts: TextBlock) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per row of ``table``.

        Texts without letters score zero in every column.
        """
        buckets, offsets = _hash_trigrams(texts)
        nonempty = np.flatnonzero(np.diff(offsets))
        scores = np.zeros((len(texts), len(self.table.value)))
        for column, log_probs in zip(scores.T, self.table.value):
            column[nonempty] = np.add.reduceat(
                log_probs.take(buckets), offsets[nonempty], dtype=float
            )
        return scores / _OVERLAP


def _count_trigrams(
    languages: tuple[str, ...], blocks: Blocks
) -> Iterator[pa.RecordBatch]:
    language_offsets = {
        language: i * _NUM_BUCKETS for i, language in enumerate(languages)
    }
    counts = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
    for batch, texts in blocks:
        buckets, offsets = _hash_trigrams(texts)
        base_indices = [
            language_offsets[language] for language in batch["lang"].to_pylist()
        ]
        np.add.at(counts, np.repeat(base_indices, np.diff(offsets)) + buckets, 1)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "count": counts[nonzero_indices]})


def _hash_trigrams(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and per-text offsets."""
    normalized = np.insert(_CASE_FOLD_TABLE.take(texts.data), texts.offsets, 0).astype(
        np.uint32
    )
    letter_indices = np.flatnonzero(normalized[1:-1] > 0)
    trigrams = (normalized[:-2] << 16 | normalized[1:-1] << 8 | normalized[2:]).take(
        letter_indices
    )
    offsets = np.searchsorted(
        letter_indices, texts.offsets + np.arange(len(texts.offsets))
    )
    return (trigrams * 0x9E3779B1 >> 16).astype(np.intp), offsets
