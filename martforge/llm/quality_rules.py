"""Quality rules with cutoffs calibrated to bound the false rejection rate in every stratum.

Implements "learn then test" (Angelopoulos et al., 2021). Each rule has a nominal limit, fixed
independently of the labels, and a level scales all limits together. Per stratum, levels are tested
from loosest to strictest with an exact binomial test on the number of false rejections, using a
Bonferroni correction across strata. Any passing level satisfies the guarantee; the one with the
fewest misclassifications is selected, with ties broken by distance from the nominal level.

Counts cover the full text, and all rows are evaluated, including duplicates. Empty input returns no
rows, and other columns are ignored regardless of name.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    ceil,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    min_by,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from martforge.errors import ConfigurationError
from martforge.llm.corpus import document_id, or_empty
from martforge.llm.text_signals import text_counts
from martforge.operators.joins import join_lookup, join_skewed
from martforge.sources.scratch import materialize


class Rule(NamedTuple):
    """Flags a document if the ratio ``counted / per`` of its ``text_counts`` exceeds ``limit``."""

    name: str
    counted: str
    per: str
    limit: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.4),
    Rule("capitals", "n_capitals", "word_chars", 0.25),
    Rule("long_words", "word_chars", "n_words", 10.0),
    Rule("short_words", "n_words", "word_chars", 1 / 3),
)
# Level n multiplies the limits by 2 ** (n / 8). The loosest level rejects nothing.
_LEVELS_PER_DOUBLING = 8
_STRICTEST = -16
_LOOSEST = 48


@dataclass(frozen=True)
class QualityRules:
    """Quality rules and the risk bounds used to calibrate their cutoffs.

    With probability ``confidence``, no stratum loses more than ``max_false_rejection`` of its good
    documents that pass the base rules, provided that the labelled ones are a random sample. Strata
    with too few labels to establish this bound are pooled. If the pool also has too few, only the
    base rules apply to it: ``min_words``, and at most ``max_repeat_percent`` repeated words.
    """

    stratum: str = "lang"
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise ConfigurationError(
                "quality rules need a rule, and risks between 0 and 1"
            )

    def judge(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``text_counts``, ``base_failed``, ``kept`` and ``rule``.

        For rows rejected by the cutoffs, ``rule`` is the rule exceeded by the largest factor. Rows
        exactly at a cutoff are kept. Null texts fail the base rules, and null is its own stratum.
        """
        metrics_df = self.measure(docs)
        cutoffs_df = self.cutoffs(metrics_df, labels).select("stratum", "cutoff")
        is_rejected = ~col("base_failed") & (col("level") > col("cutoff"))
        is_accepted = ~col("base_failed") & ~is_rejected
        result_columns = {"kept": is_accepted, "rule": when(is_rejected, col("worst"))}
        result_df = join_lookup(metrics_df, cutoffs_df, ["stratum"]).withColumns(
            result_columns
        )
        return result_df.drop("stratum", "level", "worst", "cutoff")

    def measure(self, docs: DataFrame) -> DataFrame:
        """Compute each row's counts, its ``worst`` rule and the strictest ``level`` it passes."""
        stratum = struct(col(self.stratum).cast("string").alias("name")).alias(
            "stratum"
        )
        counts_df = docs.select(
            document_id(), stratum, text_counts(or_empty("text")).alias("counts")
        )
        limit_ratios = [
            struct(
                (try_divide(rule.counted, rule.per) / rule.limit).alias("factor"),
                lit(rule.name).alias("name"),
            )
            for rule in self.rules
        ]
        worst_rule = array_max(array(*limit_ratios))
        num_words = col("n_words")
        level = ceil(_LEVELS_PER_DOUBLING * log2(worst_rule["factor"]))
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        metric_columns = {
            "base_failed": (num_words < self.min_words) | is_repetitive,
            "worst": worst_rule["name"],
            "level": least(greatest(level, lit(_STRICTEST)), lit(_LOOSEST)),
        }
        return (
            materialize(counts_df)
            .select("doc_id", "stratum", "counts.*")
            .withColumns(metric_columns)
        )

    def cutoffs(self, metrics_df: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the ``cutoff`` level, rule ``limits`` and test statistics for each ``stratum``.

        The statistics are the number of ``good`` labelled documents, the ``false_rejections`` among
        them and how many were ``allowed``; for a ``pooled`` stratum they cover the whole pool. A
        document is good if any label for its id has ``quality`` 1. Null labels are ignored.
        """
        quality = col("quality").cast("double")
        is_good = col("is_good")
        doc_labels_df = labels.groupBy(document_id()).agg(
            bool_or(quality == 1).alias("is_good")
        )
        labelled_df = join_skewed(metrics_df, doc_labels_df, ["doc_id"], "left")
        counts_df = materialize(
            labelled_df.groupBy("stratum", "level").agg(
                count_if(is_good & ~col("base_failed")).alias("good"),
                count_if(~is_good & ~col("base_failed")).alias("bad"),
            )
        )
        # Count one test per stratum that may have enough labels on its own, plus one for the pool.
        sizes_df = counts_df.groupBy("stratum").agg(F.sum("good").alias("good"))
        num_tests = (
            sizes_df.filter(
                col("good") >= self._labels_needed(1 - self.confidence)
            ).count()
            + 1
        )
        alpha = (1 - self.confidence) / num_tests
        is_pooled = F.sum("good").over(
            Window.partitionBy("stratum")
        ) < self._labels_needed(alpha)
        group_key = struct(
            "pooled", when(~col("pooled"), col("stratum")).alias("stratum")
        )
        counts_df = materialize(
            counts_df.withColumn("pooled", is_pooled).withColumn("group", group_key)
        )

        factor = when(
            col("cutoff") < _LOOSEST, 2 ** (col("cutoff") / _LEVELS_PER_DOUBLING)
        )
        limits = struct(
            *((factor * rule.limit).alias(rule.name) for rule in self.rules)
        )
        strata_df = counts_df.select("stratum", "pooled", "group").distinct()
        cutoffs_df = strata_df.join(self._choose_levels(counts_df, alpha), "group")
        return materialize(cutoffs_df.drop("group").withColumn("limits", limits))

    def _labels_needed(self, alpha: float) -> float:
        """Return the number of good labels needed for zero rejections to be significant."""
        return math.log(alpha) / math.log1p(-self.max_false_rejection)

    def _choose_levels(self, counts_df: DataFrame, alpha: float) -> DataFrame:
        """Select the passing level with the fewest misclassifications for each group.

        Rejections increase monotonically with strictness, so the passing levels are contiguous.
        """
        cutoff = col("cutoff")
        false_rejections = col("false_rejections")
        reject_flag = (col("level") > cutoff).cast("long")
        candidates_df = (
            counts_df.withColumn(
                "cutoff", explode(sequence(lit(_STRICTEST), lit(_LOOSEST)))
            )
            .groupBy("group", "cutoff")
            .agg(
                F.sum(reject_flag * col("good")).alias("false_rejections"),
                F.sum((1 - reject_flag) * col("bad")).alias("missed"),
            )
        )
        sizes_df = counts_df.groupBy("group").agg(F.sum("good").alias("good"))
        bounds_df = with_allowed_rejections(sizes_df, self.max_false_rejection, alpha)
        sort_key = struct(false_rejections + col("missed"), F.abs(cutoff), -cutoff)
        test_stats = struct("cutoff", "good", "false_rejections", "allowed")
        return (
            candidates_df.join(bounds_df, "group")
            .filter((false_rejections <= col("allowed")) | (cutoff == _LOOSEST))
            .groupBy("group")
            .agg(min_by(test_stats, sort_key).alias("best"))
            .select("group", "best.*")
        )


def with_allowed_rejections(
    sizes_df: DataFrame, rate: float, alpha: float
) -> DataFrame:
    """Add ``allowed``: the greatest k with P(Binomial(``good``, rate) <= k) <= alpha, or -1.

    The probability mass function is computed by recurrence. The omitted terms, more than twelve
    standard deviations from the mean, sum to less than the precision of a double.
    """
    trials, k = col("good"), col("k")
    half_width = 12 * sqrt(trials * rate * (1 - rate)) + 40
    low = greatest(floor(trials * rate - half_width), lit(0))
    high = least(ceil(trials * rate + half_width), trials)
    log_pmf_ratio = when(
        k > low, log((trials - k + 1) / k * rate / (1 - rate))
    ).otherwise(0.0)
    group_window = Window.partitionBy(*sizes_df.columns)

    def cumulative_sum(values: Column | str) -> Column:
        return F.sum(values).over(group_window.orderBy(k))

    return (
        sizes_df.withColumn("k", explode(sequence(low, high)))
        .withColumn("log_mass", cumulative_sum(log_pmf_ratio))
        .withColumn("mass", exp(col("log_mass") - F.max("log_mass").over(group_window)))
        .withColumn("tail", cumulative_sum("mass") / F.sum("mass").over(group_window))
        .groupBy(*sizes_df.columns)
        .agg(F.max(when(col("tail") <= alpha, k).otherwise(-1)).alias("allowed"))
    )
