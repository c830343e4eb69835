"""Unsupervised estimation of match weights for probabilistic record linkage.

Implements the Fellegi-Sunter model (1969). Each field of a pair has an agreement level, whose
weight is the log likelihood ratio of that level among matches versus non-matches.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, get, lit, zeroifnull

from martforge.errors import ConvergenceError
from martforge.session import create_literal_df
from martforge.sources.tables import Table

AGREEMENT_LEVELS = ("different", "close", "equal")

_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class MatchWeights:
    """The prior log odds of a match, and the additive weight of each field's agreement levels."""

    prior: float
    evidence: dict[str, list[float]]

    def probability(self) -> Column:
        """Compute the match probability from each field's level column, ignoring null levels."""
        terms = (
            zeroifnull(get(lit(w), col(name))) for name, w in self.evidence.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior))))

    def save(self, table: Table) -> None:
        schema = "field string, weights array<double>"
        weights_df = create_literal_df(table.spark, self.evidence.items(), schema)
        table.replace(weights_df, {"prior": self.prior, "levels": AGREEMENT_LEVELS})

    @classmethod
    def load(cls, table: Table) -> "MatchWeights":
        return cls(table.notes["prior"], dict(sorted(table.read().collect())))


def fit_match_weights(
    candidates: DataFrame,
    random_pairs: DataFrame,
    fields: Sequence[str],
    record_count: int,
    max_iterations: int = 10_000,
) -> MatchWeights:
    """Fit the weights by expectation maximization, treating non-candidate pairs as non-matches.

    Spark counts the pairs per agreement pattern. The fit needs only those counts, of which there
    are a few hundred at most. Warns if the fit does not converge within ``max_iterations``.
    """
    patterns, pair_counts = _count_agreement_patterns(candidates, fields)
    u_probs = _estimate_level_probabilities(
        *_count_agreement_patterns(random_pairs, fields)
    )
    total_pairs = record_count * (record_count - 1) / 2
    match_probs = np.full(len(pair_counts), 0.5)
    for _ in range(max_iterations):
        expected_matches = pair_counts * match_probs
        weights = np.log(
            _estimate_level_probabilities(patterns, expected_matches) / u_probs
        )
        total_matches = expected_matches.sum()
        prior = np.log(
            (total_matches + _PSEUDO_COUNT)
            / (total_pairs - total_matches + _PSEUDO_COUNT)
        )
        previous_probs = match_probs
        match_probs = 1 / (1 + np.exp(-prior - np.tensordot(patterns, weights)))
        if np.allclose(previous_probs, match_probs):
            break
    else:
        warnings.warn(
            f"the match weights still change after {max_iterations} steps",
            ConvergenceError,
            2,
        )
    return MatchWeights(float(prior), dict(zip(fields, weights.tolist(), strict=True)))


def _count_agreement_patterns(
    pairs: DataFrame, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a one-hot array indexed by (pattern, field, level) and the pair count per pattern."""
    count_rows = pairs.groupBy(*fields).count().fillna(-1).collect()
    matrix = np.array(sorted(count_rows), dtype=float).reshape(-1, len(fields) + 1)
    return (matrix[:, :-1, None] == np.arange(len(AGREEMENT_LEVELS))).astype(
        float
    ), matrix[:, -1]


def _estimate_level_probabilities(
    patterns: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    counts = np.tensordot(pair_counts, patterns, axes=1) + _PSEUDO_COUNT
    return counts / counts.sum(axis=1, keepdims=True)
