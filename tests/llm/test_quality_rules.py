import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from martforge.llm import queries
from martforge.llm.quality_rules import QualityRules, with_allowed_rejections
from martforge.session import create_literal_df
from tests.llm.corpus import (
    document,
    documents,
    labels,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, get_physical_plan, read_records

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def plain_counts(record) -> tuple:
    text = record["text"] or ""
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len({start + n for start in starts for n in range(3)})
    counts = (
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return record["doc_id"], len(tokens), *counts, n_repeat_words, failed


def test_job_matches_reference_counts_and_keeps_good_documents(spark, medium_dir):
    result = queries.rule_verdicts(spark, medium_dir)
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    assert to_multiset(result, *BASE_COLUMNS) == to_multiset(
        map(plain_counts, read_records(medium_dir, "documents"))
    )
    rows = {row.doc_id: row for row in result.collect()}
    for label in read_records(medium_dir, "labels"):
        row = rows[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_only_base_rules_apply_with_edge_case_rows_and_too_few_labels(spark, unshared):
    texts = ["a a a", "a a a a", "a b c x a b c", "ab c d a bc d", "a\n \n \na\na "]
    texts.append(prose(1) + "#" * 99)
    records = [
        *make_edge_case_documents(),
        *(document(20 + n, text) for n, text in enumerate(texts)),
    ]
    labels_df = labels(spark, [(1, 1), (1, 0), (None, 1), (2, None), (25, 0), (999, 1)])
    result = QualityRules().judge(
        with_conflicting_columns(documents(spark, records)), labels_df
    )
    expected = [(*counts, not counts[-1]) for counts in map(plain_counts, records)]
    assert to_multiset(result, *BASE_COLUMNS, "kept") == to_multiset(expected)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(trials: int) -> int:
        masses = (math.comb(trials, k) * 19 ** (trials - k) for k in range(trials + 1))
        tails = (Fraction(tail, 20**trials) for tail in accumulate(masses))
        return sum(tail <= Fraction(1, 100) for tail in tails) - 1

    sizes = [0, 1, 89, 90, 129, 130, 500, 3000]
    sizes_df = create_literal_df(
        spark, [(size,) for size in (*sizes, 10**8)], "good long"
    )
    allowed = dict(with_allowed_rejections(sizes_df, 0.05, 0.01).collect())
    assert abs(allowed.pop(10**8) - (5e6 - 2.3263 * math.sqrt(4.75e6))) < 3
    assert allowed == {size: compute_exact_bound(size) for size in sizes}


def test_per_stratum_thresholds_generalize_to_unlabelled_documents(spark):
    rng = random.Random(9)

    def make_record(doc_id: int) -> dict:
        """Build a record. Good code has more symbols than bad prose and overlaps with bad code."""
        source = ("prose", "code")[doc_id % 2]
        is_good = doc_id % 5 < 2
        median_symbols = {"prose": (20, 1), "code": (60, 30)}[source][is_good]
        text = prose(doc_id) + "#" * int(median_symbols * rng.lognormvariate(0, 0.4))
        return document(doc_id, text, source=source) | {"good": is_good}

    records = [make_record(doc_id) for doc_id in range(6000)]
    rules = QualityRules("source")
    labels_df = labels(
        spark, [(record["doc_id"], int(record["good"])) for record in records[:3000]]
    )
    verdicts = {
        row.doc_id: row
        for row in rules.judge(documents(spark, records), labels_df).collect()
    }

    def get_rejection_rate(source: str, is_good: bool) -> float:
        subset = [
            r for r in records[3000:] if (r["source"], r["good"]) == (source, is_good)
        ]
        return sum(not verdicts[record["doc_id"]].kept for record in subset) / len(
            subset
        )

    assert (
        get_rejection_rate("prose", True) <= 0.01
        and get_rejection_rate("prose", False) >= 0.97
    )
    assert (
        0 < get_rejection_rate("code", True) <= 0.05
        and get_rejection_rate("code", False) >= 0.3
    )
    assert {row.rule for row in verdicts.values()} == {None, "symbols"}
