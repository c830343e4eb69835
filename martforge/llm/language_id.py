"""Identify languages from document text and metadata using Bayes' rule.

    posterior ~ P(text | language) * P(declared language | language) * P(language | host)

Each document first contributes a soft vote based on its text alone. Summed by group, the votes
estimate the reliability of declared languages and each host's language distribution. Priors are
smoothed hierarchically: host towards domain, domain towards TLD, and TLD towards the corpus prior,
weighted in favour of the TLD's country languages. A document's own vote is left out of its host's.

The full text is scored. Nulls are treated as empty in every column, empty input produces no rows,
and other columns are ignored regardless of name.
"""

from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    every,
    exp,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from martforge.llm.corpus import document_key, let, or_empty, join_decisions
from martforge.llm.tasks import TextBlock, to_list_array, map_texts
from martforge.llm.trigrams import TrigramModel
from martforge.llm.url_filter import url_host
from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize

# Country-code TLDs where each language is commonly used.
COUNTRY_TLDS_BY_LANGUAGE = {
    "de": ["at", "ch", "de", "li"],
    "en": ["au", "ca", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"],
    "fr": ["be", "ca", "ch", "fr", "lu", "mc"],
    "it": ["it"],
    "ja": ["jp"],
    "nl": ["be", "nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}
_TLD_ODDS = 10.0
# Prior probability that a declared language is correct, before observing the corpus.
_DECLARED_LANGUAGE_RELIABILITY = 0.9

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w{1,10};"
)
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_TWO_PART_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}\z"


def extract_page_signals(pages: DataFrame, key: Column) -> DataFrame:
    """Extract each page's visible ``text``, ``declared`` language and URL ``host``."""
    return pages.select(
        key.alias("key"),
        regexp_replace(or_empty("html"), _MARKUP_PATTERN, " ").alias("text"),
        lower(regexp_extract(or_empty("html"), _HTML_LANG_PATTERN, 1)).alias(
            "declared"
        ),
        regexp_replace(url_host(or_empty("url")), r"\A.*@|:\d*\z", "").alias("host"),
    )


def extract_document_signals(docs: DataFrame, key: Column) -> DataFrame:
    """Extract signals from plain documents, with no declared language and ``source`` as host."""
    return docs.select(
        key.alias("key"),
        or_empty("text").alias("text"),
        lit("").alias("declared"),
        or_empty("source").alias("host"),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Accepts texts that are in a ``wanted`` language with at least ``min_confidence``.

    ``wanted`` defaults to all of the model's languages. ``smoothing`` is the weight of the parent
    level's prior, as a pseudo-count of votes.
    """

    model: TrigramModel
    wanted: Collection[str] | None = None
    min_confidence: float = 0.65
    smoothing: float = 10.0

    def identify(self, signals: DataFrame) -> DataFrame:
        """Return ``key``, ``language``, ``confidence`` and ``accepted`` for each input row.

        The language is null and the row is rejected if the text has no letters or matches none of
        the model's languages. Ties are broken by the model's language order. A model with no
        languages accepts every row. Rows without a host are grouped as one host, and duplicate
        rows each contribute a vote.
        """
        text_votes = materialize(self._text_votes(signals))
        groups = materialize(self._group_votes(text_votes))
        joined_df = join_lookup(text_votes, groups, ["host", "declared"])
        odds = zip_with(
            self._host_prior(groups), self._declaration(groups), lambda a, b: a * b
        )
        posterior = _softmax(
            zip_with("logs", odds, lambda log, factor: log + F.log(factor))
        )

        confidence = array_max("posterior")
        language = col("language")
        languages = lit([*self.model.languages, None]).cast("array<string>")
        best = languages[array_position("posterior", confidence) - 1]
        allowed = self.model.languages if self.wanted is None else self.wanted
        accepted = language.isin(*allowed) & (col("confidence") >= self.min_confidence)
        return (
            joined_df.withColumn("posterior", posterior)
            .withColumns(
                {"language": when(_has_letters(), best), "confidence": confidence}
            )
            .select("key", "language", "confidence")
            .withColumn(
                "accepted", coalesce(accepted, lit(False)) | (not self.model.languages)
            )
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter plain documents to the accepted rows, preserving all columns."""
        key = document_key("source")
        predictions = self.identify(extract_document_signals(docs, key))
        # Aggregating evaluates "accepted" once per row, instead of again in a pushed-down filter.
        decisions = predictions.groupBy("key").agg(every("accepted").alias("accepted"))
        rejected_keys = decisions.filter(~col("accepted")).select("key")
        return join_decisions(docs, key, rejected_keys, "left_anti").select("doc.*")

    def _text_votes(self, signals: DataFrame) -> DataFrame:
        def score_texts(texts: TextBlock) -> pa.Array:
            return to_list_array(self.model.log_likelihoods(texts))

        keep_cols = ["key", "host", "declared"]
        scored_df = map_texts(
            signals, col("text"), keep_cols, score_texts, "logs array<double>"
        )
        vote = when(_has_letters(), _softmax(col("logs"))).otherwise(col("logs"))
        return scored_df.withColumn("text_votes", vote)

    def _group_votes(self, text_votes: DataFrame) -> DataFrame:
        """Sum votes by host and declared language, and join the totals for each grouping level."""
        host = col("host")
        domain = when(
            host.rlike(_TWO_PART_SUFFIX_PATTERN), substring_index(host, ".", -3)
        )
        levels = {
            "domain": domain.otherwise(substring_index(host, ".", -2)),
            "suffix": when(
                host.contains("."), substring_index(host, ".", -1)
            ).otherwise(""),
        }
        totals = text_votes.groupBy("host", "declared").agg(
            self._sum("text_votes").alias("votes")
        )
        joined_df = groups = materialize(totals.withColumns(levels))
        for level in ("declared", "suffix", "domain", "host"):
            votes = groups.groupBy(level).agg(
                self._sum("votes").alias(f"{level}_votes")
            )
            joined_df = join_lookup(joined_df, votes, [level])
        return joined_df

    def _host_prior(self, groups: DataFrame) -> Column:
        """Estimate P(language | host), excluding child-level votes to avoid double counting."""
        weights = [
            when(
                col("suffix").isin(COUNTRY_TLDS_BY_LANGUAGE.get(lang, [])), _TLD_ODDS
            ).otherwise(1.0)
            * (votes + 1)
            for lang, votes in self._totals(groups)
        ]
        prior = _normalize_weights(array(*weights))
        for level, child_level in (
            ("suffix", "domain"),
            ("domain", "host"),
            ("host", "text"),
        ):
            other_votes = _leave_one_out_votes(level, child_level)
            prior = _normalize_weights(
                zip_with(other_votes, prior, lambda n, p: n + self.smoothing * p)
            )
        return prior

    def _declaration(self, groups: DataFrame) -> Column:
        """Estimate P(declared language | language) from the other texts that declare a language."""
        declared = col("declared")
        matching_votes = _leave_one_out_votes("declared", "text")
        totals = self._totals(groups.filter(declared != ""))
        error_rate = (1 - _DECLARED_LANGUAGE_RELIABILITY) / len(totals)
        languages = lit([lang for lang, _ in totals]).cast("array<string>")
        declared_totals = lit([votes for _, votes in totals])

        def likelihood(votes: Column, index: Column) -> Column:
            prior = when(
                declared == languages[index], _DECLARED_LANGUAGE_RELIABILITY
            ).otherwise(error_rate)
            other_votes = declared_totals[index] - col("text_votes")[index]
            return (votes + self.smoothing * prior) / (other_votes + self.smoothing)

        uniform = lit([1.0] * len(totals))
        return when(declared != "", transform(matching_votes, likelihood)).otherwise(
            uniform
        )

    def _totals(self, groups: DataFrame) -> list[tuple[str | None, float]]:
        votes = groups.agg(self._sum("votes")).first()[0]
        return list(zip([*self.model.languages, None], votes))

    def _sum(self, votes_col: str) -> Column:
        indices = range(len(self.model.languages) + 1)
        return array(*(zeroifnull(F.sum(col(votes_col)[index])) for index in indices))


def _has_letters() -> Column:
    return col("logs")[0] < 0


def _leave_one_out_votes(level: str, child_level: str) -> Column:
    return zip_with(
        f"{level}_votes",
        f"{child_level}_votes",
        lambda total, own: greatest(total - own, lit(0.0)),
    )


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: transform(values, lambda value: value / divisor)
        )

    return let(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return let(
            array_max(values), lambda x_max: transform(values, lambda x: exp(x - x_max))
        )

    return _normalize_weights(let(logits, shifted_exp))
