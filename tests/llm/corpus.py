"""Small test corpora. All texts, including the malformed ones, are synthetic."""

import random
import re
import zlib

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from martforge.llm.tokens import resolve_tokenizer_path
from tests.support import make_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_NAMES = (
    "doc key row count size group kept keep_id text_sha256 winner member place spans removed stays"
    " fingerprint quality score level stratum counts host path rule verdict site start ids copy"
    " offset target copies chunks smallest later _content _salt _other_key odd.name"
).split()
SYLLABLES = {
    "en": "th er ing tion an he wh ly ed sh ou ble".split(),
    "de": "sch ung keit ü ein ber tz ach pf ä lich zu".split(),
    "fr": "é eau oi que è ment aux ç ier ê tre elle".split(),
}


def document(doc_id, text, lang="en", source="web") -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def documents(spark, records) -> DataFrame:
    return make_df(spark, DOCUMENTS, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_NAMES})


def labels(spark, pairs) -> DataFrame:
    records = ({"doc_id": doc_id, "quality": quality} for doc_id, quality in pairs)
    return make_df(spark, {"doc_id": "bigint", "quality": "int"}, records)


def prose(seed, num_words: int = 60, lang: str = "en", per_line: int = 12) -> str:
    rng = random.Random(f"{seed}{lang}")
    random_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(random_words[n : n + per_line]) + "."
        for n in range(0, num_words, per_line)
    )


def make_edge_case_documents() -> list[dict]:
    """Return records with nulls in every column, empty and long texts, duplicate IDs and rows."""
    return [
        document(1, prose(1)),
        document(1, prose(1)),
        document(1, prose(2, lang="de"), "de"),
        document(2, prose(1).upper(), source="books"),
        document(3, None),
        document(4, ""),
        document(5, " \t\r\n\x0b\x0c\n"),
        document(6, prose(6), None, None),
        document(7, prose(7, 70_000)),
        document(8, "x" * 30_000, None),
        document(
            9,
            "ÉTÉ İ \u212a Σ\u00a0x\u2003y\x1c\x00 😀 漢字 <|endoftext|> it's\r\n",
            None,
            "",
        ),
        document(10, "ther"),
        document(None, prose(10)),
        document(None, prose(10)),
        document(None, prose(6)),
        document(None, None, None, None),
        document(-(2**63), prose(11, lang="fr"), "fr", "é"),
        document(2**63 - 1, "he an " * 40),
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(vocabulary: str, texts, eos_id: int) -> list[list[int]]:
    """Tokenize each text without chunking and return its token IDs followed by ``eos_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def checksum(token_ids) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def run_in_duckdb(sql: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()
