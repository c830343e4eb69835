"""Production settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import SparkSession

from martforge.llm.mixing import SourceMixer, round_robin_weights
from martforge.llm.simhash import SimHash
from martforge.llm.tokens import Vocabulary, resolve_tokenizer_path

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, radius=3, seed=42)
SOURCE_MIX = SourceMixer(round_robin_weights([5, 2, 1]), scale=1.5, max_copies=2)
SEQUENCE_LENGTH = 2048


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the sequence packing vocabulary, whose end-of-document token id is 1."""
    return Vocabulary.load(
        spark, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), end_id=1
    )


def load_store_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the token store vocabulary, whose end-of-document token id is 0."""
    return Vocabulary.load(
        spark, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
