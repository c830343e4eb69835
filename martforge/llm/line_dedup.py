"""Remove runs of lines that occur earlier in the corpus, such as footers and quoted passages.

Texts are split by content-defined chunking, using a rolling hash over the line hashes. Chunks with
a duplicate hash are compared byte by byte, and all but the first occurrence, ordered by ``doc_id``
and position, are removed. A long passage gets the same boundaries wherever it appears, but its
edges and short passages may not. A second pass therefore deduplicates the remaining text using the
minimum-size chunk starting at each line. A single repeated line never counts as a duplicate chunk,
and the first occurrence of every line is kept.

Lines are delimited by line feeds. Blank lines are not counted and belong to the preceding line.
Null ids sort first. Rows with the same id and text are treated as one document and get the same
result. Null and empty texts are unchanged, and long texts are chunked without truncation. Empty
input returns no rows, and other columns may have any name.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from martforge.errors import ConfigurationError
from martforge.llm.corpus import WORD_PATTERN, document_key, let, join_decisions
from martforge.llm.tasks import TextBlock, map_texts
from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize, staged

_BASE = 0x9E3779B97F4A7C15
_MODULUS = (1 << 61) - 1
# Lines ``first`` to ``last`` are compared. Trailing blank lines extend to ``end`` (exclusive).
_SPAN_FIELDS = ("first", "last", "end")
_CHUNKS_ARROW_TYPE = pa.list_(
    pa.struct([("hash", pa.int64()), *((name, pa.int32()) for name in _SPAN_FIELDS)])
)
_CHUNKS_DDL = "array<struct<hash: long, first: int, last: int, end: int>>"

Chunk = tuple[int, int, int, int]


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker using a rolling hash of the last ``window`` lines modulo ``period``.

    Each remainder defines one set of chunk boundaries. All sets are used, so if a chunk in one
    straddles the edge of a passage, another may still align. A chunk has ``min_lines`` to
    ``max_lines`` lines. A shorter final chunk is extended backwards to ``min_lines``.
    """

    window: int = 2
    period: int = 2
    min_lines: int = 2
    max_lines: int = 4

    def __post_init__(self):
        if (
            min(self.window, self.period) < 1
            or not 2 <= self.min_lines <= self.max_lines
        ):
            raise ConfigurationError(f"cannot cut chunks of several lines with {self}")

    def chunks(self, text: bytes) -> Iterator[Chunk]:
        """Yield the hash and span of each chunk, using zero-based line numbers."""
        lines, nonblank_indices = _split_lines(text)
        if len(nonblank_indices) < self.min_lines:
            return
        remainders = self._remainders(
            [xxh3_64_intdigest(lines[i]) for i in nonblank_indices]
        )
        boundary_sets = (
            self._cuts(remainders, remainder) for remainder in range(self.period)
        )
        spans = {
            (min(start, end - self.min_lines), end)
            for boundaries in boundary_sets
            for start, end in pairwise(boundaries)
        }
        yield from _hash_chunks(lines, nonblank_indices, sorted(spans))

    def smallest_chunks(self, text: bytes) -> list[Chunk | None]:
        """Return the chunk of ``min_lines`` lines starting at each line, or None if absent."""
        lines, nonblank_indices = _split_lines(text)
        spans = enumerate(range(self.min_lines, len(nonblank_indices) + 1))
        chunks_by_line = dict(
            zip(nonblank_indices, _hash_chunks(lines, nonblank_indices, spans))
        )
        return [chunks_by_line.get(i) for i in range(len(lines))]

    def _remainders(self, hashes: list[int]) -> list[int]:
        """Return the polynomial hash of the window ending at each line, modulo the period."""
        weight = pow(_BASE, self.window, _MODULUS)
        rolling_hash = 0
        remainders = []
        for incoming, outgoing in zip(hashes, [0] * self.window + hashes):
            rolling_hash = (
                rolling_hash * _BASE + incoming - outgoing * weight
            ) % _MODULUS
            remainders.append(rolling_hash % self.period)
        return remainders

    def _cuts(self, remainders: list[int], target: int) -> list[int]:
        boundaries = [0]
        for end, remainder in enumerate(remainders[:-1], 1):
            if end - boundaries[-1] >= (
                self.min_lines if remainder == target else self.max_lines
            ):
                boundaries.append(end)
        return [*boundaries, len(remainders)]


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and ``removed_lines`` count."""
    return _rewrite_documents(docs, chunker).select(
        "key.doc_id", "text", "removed_lines"
    )


def without_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove duplicate chunks from each text, preserving all input columns.

    Documents that lose all their words are dropped. ``n_chars`` is updated if present.
    """
    is_changed = col("removed_lines") > 0
    text = col("text")
    doc = col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        length = when(is_changed, F.length(text)).otherwise(col("doc.n_chars"))
        doc = doc.withField("n_chars", length)
    deduped_df = _rewrite_documents(docs, chunker).filter(
        ~is_changed | text.rlike(WORD_PATTERN)
    )
    return deduped_df.select(doc.alias("doc")).select("doc.*")


def _rewrite_documents(docs: DataFrame, chunker: Chunker) -> DataFrame:
    joined_df = join_decisions(
        docs,
        document_key(),
        _group_spans_by_document(_find_repeated_chunks(docs, chunker)),
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    removed_indices = transform(
        "spans", lambda span: sequence(span["first"], span["end"] - 1)
    )
    deduped_text = when(
        col("removed").isNotNull(), let(_document_lines(), rebuild_text)
    )
    return joined_df.withColumn(
        "removed", array_distinct(flatten(removed_indices))
    ).select(
        "key",
        "doc",
        deduped_text.otherwise(col("doc.text")).alias("text"),
        zeroifnull(array_size("removed")).cast("long").alias("removed_lines"),
    )


def _find_repeated_chunks(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the ``key`` and ``span`` of duplicate chunks: content-defined, then minimum-size."""

    def chunk_texts(texts: TextBlock) -> pa.Array:
        chunks = pa.array(
            [list(chunker.chunks(text)) for text in texts], _CHUNKS_ARROW_TYPE
        )
        min_chunks = pa.array(
            [chunker.smallest_chunks(text) for text in texts], _CHUNKS_ARROW_TYPE
        )
        return pa.StructArray.from_arrays([chunks, min_chunks], ["chunks", "smallest"])

    schema = f"cuts struct<chunks: {_CHUNKS_DDL}, smallest: {_CHUNKS_DDL}>"
    mapped_df = map_texts(docs, col("text"), [document_key()], chunk_texts, schema)
    with staged(mapped_df.select("key", "cuts.*")) as chunked_df:
        duplicates_df = _find_later_occurrences(docs, chunked_df)
        with staged(_get_remaining_chunks(chunked_df, duplicates_df)) as remaining_df:
            return duplicates_df.unionByName(
                _find_later_occurrences(docs, remaining_df)
            )


def _find_later_occurrences(docs: DataFrame, chunked_df: DataFrame) -> DataFrame:
    """Return the ``key`` and ``span`` of ``chunks`` that are byte-identical to an earlier one."""
    with staged(_find_candidate_duplicates(chunked_df)) as candidates_df:
        first_occurrences_df = _find_first_occurrences(docs, candidates_df)
        return materialize(
            candidates_df.join(first_occurrences_df, ["key", "span"], "left_anti")
        )


def _find_candidate_duplicates(chunked_df: DataFrame) -> DataFrame:
    """Return the ``key`` and ``span`` of ``chunks`` with a duplicate hash. No text is shuffled."""
    chunks_df = chunked_df.select("key", inline("chunks"))
    position_hash = xxhash64("key", "first")
    duplicate_hashes_df = materialize(
        chunks_df.groupBy("hash")
        .agg((F.min(position_hash) < F.max(position_hash)).alias("again"))
        .filter("again")
        .drop("again")
    )
    candidates_df = join_lookup(chunks_df, duplicate_hashes_df, ["hash"], "inner")
    return candidates_df.select("key", struct(*_SPAN_FIELDS).alias("span")).distinct()


def _get_remaining_chunks(chunked_df: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    """Return each text's minimum-size ``chunks``, excluding those contained in a removed chunk.

    Excluded chunks also appear in the removed chunk's earliest copy, so none is a first occurrence.
    """

    def get_min_chunk(line_index: Column) -> Column:
        return get("smallest", line_index)

    def get_contained_starts(span: Column) -> Column:
        line_indices = sequence(span["first"], span["last"])
        return F.filter(
            line_indices, lambda i: get_min_chunk(i)["last"] <= span["last"]
        )

    excluded_starts = coalesce(
        flatten(transform("spans", get_contained_starts)), array()
    )
    starts = array_except(sequence(lit(0), size("smallest") - 1), excluded_starts)
    joined_df = join_lookup(
        chunked_df.select("key", "smallest"),
        materialize(_group_spans_by_document(duplicates_df)),
        ["key"],
    )
    return joined_df.select(
        "key", array_compact(transform(starts, get_min_chunk)).alias("chunks")
    )


def _find_first_occurrences(docs: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Group candidate chunks by their bytes and return the first occurrence in each group.

    Map-side aggregation means a task shuffles each distinct chunk once, however frequent it is.
    """

    def extract_contents(lines: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_lines = F.slice(
                lines, span["first"] + 1, span["last"] - span["first"] + 1
            )
            return struct(
                span.alias("span"), array_join(span_lines, "\n").alias("content")
            )

        return transform("spans", extract_span)

    return (
        join_decisions(
            docs, document_key(), _group_spans_by_document(candidates_df), "inner"
        )
        .select("key", inline(let(_document_lines(), extract_contents)))
        .groupBy(col("content").cast("binary"))
        .agg(F.min(struct("key", "span")).alias("earliest"))
        .select("earliest.*")
    )


def _group_spans_by_document(spans_df: DataFrame) -> DataFrame:
    return spans_df.groupBy("key").agg(collect_list("span").alias("spans"))


def _document_lines() -> Column:
    return split(col("doc.text").cast("string"), "\n")


def _split_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """Return the lines of a text and the indices of its non-blank lines."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip()]


def _hash_chunks(
    lines: list[bytes], nonblank_indices: list[int], spans: Iterable[tuple[int, int]]
) -> Iterator[Chunk]:
    """Yield a hashed chunk for each (start, end) span. Input spans count non-blank lines only."""
    bounds = [*nonblank_indices, len(lines)]
    for start, end in spans:
        first, last = bounds[start], bounds[end - 1]
        yield xxh3_64_intdigest(
            b"\n".join(lines[first : last + 1])
        ) >> 1, first, last, bounds[end]
