"""Allow or block URLs using an arbitrarily large table of host and path rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
joined to the rules on a four-byte hash prefix, and the few candidate matches are verified against
the full SHA-256 digest. URLs may be of any length, empty input yields no rows, and extra columns
are ignored regardless of their names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from martforge.errors import ConfigurationError
from martforge.functions.text import ascii_lower, is_full_match
from martforge.llm.corpus import or_empty
from martforge.operators.joins import join_lookup
from martforge.sources.scratch import materialize

RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The
    longest rule takes precedence, with ties broken by the longer host and then by ``block``. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A null ``url``, or one without
    ``://``, has an empty host and path. Duplicate rows are preserved and get the same verdict.
    Raises ``ConfigurationError`` if a rule is malformed.
    """
    depths, lengths = _get_rule_depths_and_lengths(rules)
    url = or_empty("url")
    host = col("host")
    path = col("path")
    # Rules depend only on this host suffix and path prefix, so URLs sharing them are evaluated once.
    site = struct(
        substring_index(host, ".", -max(depths)).alias("host"),
        substring(path, 1, max(lengths)).alias("path"),
    )
    parsed_urls = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    parsed_urls = parsed_urls.withColumn("site", site)
    sites = materialize(parsed_urls.select("site").distinct())

    ranked_rules = _rank_rules(rules)
    lookup_keys = _build_lookup_expressions(sites, depths, lengths)
    candidates = join_lookup(
        lookup_keys, ranked_rules.select("prefix"), ["prefix"], "left_semi"
    )
    matches = join_lookup(candidates, ranked_rules.drop("prefix"), ["digest"], "inner")
    best_matches = materialize(
        matches.groupBy("site").agg(F.max("choice").alias("choice"))
    )
    verdict = coalesce("choice.verdict", lit(default)).alias("verdict")
    urls_with_rules = join_lookup(parsed_urls, best_matches, ["site"])
    return urls_with_rules.select("page_id", "host", "path", "choice.rule", verdict)


def _get_rule_depths_and_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and return their distinct host label counts and path lengths.

    Both lists are bounded by the length of the longest rule.
    """
    is_valid = (
        or_empty("verdict").isin("allow", "block")
        & is_full_match(or_empty("host"), r"[^/?#]+")
        & is_full_match(or_empty("path"), r"(/[^?#]*)?")
    )
    depths, lengths, malformed = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length(or_empty("path"))),
        F.min(when(~is_valid, to_json(struct("verdict", "host", "path")))),
    ).first()
    if malformed:
        raise ConfigurationError(f"malformed address rule: {malformed}")
    return sorted(depths) or [1], sorted(lengths) or [0]


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's digest and a ``choice`` struct where greater means higher precedence."""
    rule = concat(ascii_lower("host"), or_empty("path"))
    precedence = (
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
    )
    return _with_digest_and_prefix(
        rules, rule, struct(*precedence, rule.alias("rule")).alias("choice")
    )


def _build_lookup_expressions(
    sites: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    host = col("site.host")
    path = col("site.path")
    suffixes = array_distinct(array(*(substring_index(host, ".", -n) for n in depths)))
    prefix_lengths = F.filter(lit(lengths), lambda length: length <= F.length(path))
    prefixes = transform(prefix_lengths, lambda length: left(path, length))
    pairs = sites.withColumn("suffix", explode(suffixes)).withColumn(
        "start", explode(prefixes)
    )
    return _with_digest_and_prefix(pairs, concat("suffix", "start"), col("site"))


def _with_digest_and_prefix(
    df: DataFrame, expression: Column, passthrough_col: Column
) -> DataFrame:
    digests = df.select(passthrough_col, unhex(sha2(expression, 256)).alias("digest"))
    return digests.withColumn("prefix", substring("digest", 1, 4))
