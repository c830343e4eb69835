import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martforge.llm import tokens
from martforge.llm.tasks import TextBlock
from tests.llm.corpus import prose

FRAGMENTS = [
    *"aZsé.,'1 \n\t\r\x1c\x85\xa0\u0301\u2003Σİ×😀漢",
    " ",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(EDGE_CASE_TEXT | st.text(), max_size=6)


@cache
def both_encoders(name: str, prefix_space: bool = False):
    definition = json.loads(Path(tokens.resolve_tokenizer_path(name)).read_text())
    if prefix_space:
        definition["pre_tokenizer"]["add_prefix_space"] = True
    serialized = json.dumps(definition).encode()
    encode_per_word = tokens._preserves_word_boundaries(definition)
    assert encode_per_word != prefix_space
    return tokens._CachingWordEncoder(
        serialized, np.dtype("<u2"), encode_per_word
    ), Tokenizer.from_buffer(serialized)


def assert_same_ids(encoder, tokenizer, texts) -> None:
    ids, offsets = encoder.encode(TextBlock.of(pa.array(texts, pa.string())))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert_same_ids(*both_encoders(name), texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    assert_same_ids(
        *both_encoders("byte_bpe_50k.json", prefix_space=True), ["one.\ntwo, three"]
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    encoder, tokenizer = both_encoders("word_bpe_49k.json")
    for seed in range(5):
        assert_same_ids(encoder, tokenizer, [prose(seed, 200), "x" * 5000])
        assert len(encoder._words) <= 50
