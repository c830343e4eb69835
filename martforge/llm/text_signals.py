"""Per-row text statistics computed with built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martforge.llm.corpus import WORD_PATTERN, let

_WINDOW_WORDS = 3


def text_counts(text: Column) -> Column:
    """Return a struct of counts, all of which are 0 for an empty text.

    - ``n_words``, ``word_chars``: words, and their total length in code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters.
    - ``n_lines``, ``n_dup_lines``: lines containing a word, and those that repeat an earlier one.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Each n-gram's hash and start index are packed into a long and sorted first, so strings are
    only built for the few candidates that share a hash.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return sequence(ngram["start"], ngram["start"] + _WINDOW_WORDS - 1)

    starts = sequence(lit(0), size(words) - _WINDOW_WORDS)
    candidates = _find_duplicate_items(
        transform(starts, pack_ngram), lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicate_items(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    positions = array_distinct(flatten(transform(duplicates, get_word_positions)))
    return when(size(words) > _WINDOW_WORDS, size(positions)).otherwise(0)


def _find_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key is not unique. Sorting the items must make equal keys adjacent."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), select_duplicates)
