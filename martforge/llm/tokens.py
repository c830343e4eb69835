"""Encode whole documents into token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. When the tokenizer is guaranteed not to cross word boundaries,
each worker encodes a word once and caches its token ids. The result is identical to encoding each
text in a single call.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martforge.errors import ConfigurationError
from martforge.llm.tasks import TextBlock, to_binary_array, lengths_to_offsets, ranges

ENCODING_BLOCK_BYTES = 4 << 20
REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 2_000
_WORDS_PER_GATHER = 50_000

# Tokenizer steps where no token spans a word boundary or depends on text beyond it.
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Steps that also split at every word boundary.
_WORD_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError("name the folder of tokenizers, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int
    dtype: np.dtype
    by_words: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Load a tokenizer from a file on the driver. Token ids use uint16 if they all fit."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        by_words = _preserves_word_boundaries(json.loads(definition))
        return cls(
            spark.sparkContext.broadcast(definition.encode()), end_id, dtype, by_words
        )

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets.

        No other special tokens are added, and no truncation or padding is applied.
        """
        ids, offsets = _get_encoder(
            self.definition.value, self.dtype, self.by_words
        ).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingWordEncoder:
    """A tokenizer with a bounded cache of token ids per word."""

    def __init__(self, definition: bytes, dtype: np.dtype, by_words: bool):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = by_words
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._by_words:
            is_boundary[1:-1] = _find_word_boundaries(texts.data)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(texts.data, boundaries).dictionary_encode()
        cache_indices = self._look_up(words.dictionary)
        word_indices = words.indices.to_numpy()
        # Release the memory from Arrow's freed hash tables, which NumPy cannot otherwise reuse.
        pa.default_memory_pool().release_unused()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[word_indices]
        offsets = lengths_to_offsets(lengths)
        ids = np.empty(offsets[-1], self._ids.dtype)
        for batch_start in range(0, len(word_indices), _WORDS_PER_GATHER):
            batch = slice(batch_start, batch_start + _WORDS_PER_GATHER)
            token_indices = ranges(starts[word_indices[batch]], lengths[batch])
            ids[offsets[batch_start] :][: len(token_indices)] = self._ids[token_indices]
        self._forget_latest()
        return ids, offsets[np.searchsorted(boundaries, texts.offsets)]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_chunks, lengths = [self._ids], []
        for batch_start in range(0, len(new_words), _WORDS_PER_CALL):
            batch = new_words.slice(batch_start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            strings = [word.decode(errors="replace") for word in batch]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            id_chunks.append(
                np.fromiter(chain.from_iterable(batch_ids), self._ids.dtype)
            )
            lengths += map(len, batch_ids)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate(
            [self._offsets[:-1], len(self._ids) + lengths_to_offsets(lengths)]
        )
        self._ids = np.concatenate(id_chunks)
        return cache_indices

    def _forget_latest(self) -> None:
        """Evict the newest words until the cache fits, since frequent words tend to appear early."""
        while (
            len(self._words) > REMEMBERED_WORDS
            or self._words.nbytes > 32 * REMEMBERED_WORDS
        ):
            self._words = self._words[: len(self._words) * 3 // 4]
        self._offsets = self._offsets[: len(self._words) + 1]
        self._ids = self._ids[: self._offsets[-1]]


@lru_cache(maxsize=1)
def _get_encoder(
    definition: bytes, dtype: np.dtype, by_words: bool
) -> _CachingWordEncoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _CachingWordEncoder(definition, dtype, by_words)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions between bytes that are guaranteed word boundaries.

    A boundary occurs before whitespace that follows a visible one- or two-byte character, and
    before a period or comma that follows an ASCII letter.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_space = (next_byte == 0x20) | (next_byte == 0x0A)
    is_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    return is_visible & is_space | is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )


def _preserves_word_boundaries(settings: dict) -> bool:
    def get_steps(stage: str, steps_key: str) -> list[dict]:
        return (
            settings[stage].get(steps_key, [settings[stage]])
            if settings.get(stage)
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    other_steps = get_steps("normalizer", "normalizers") + pre_tokenizers[1:]
    added_tokens = settings.get("added_tokens", [])
    return (
        any(matches_any(step, _WORD_SPLITTING_STEPS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _WORD_LOCAL_STEPS) for step in other_steps)
        and not settings["model"].get("dropout")
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    )
