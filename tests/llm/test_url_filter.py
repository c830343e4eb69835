"""Tests for URL filtering. All URLs are synthetic."""

import hashlib
import random
from itertools import count

import pytest

from martforge.errors import ConfigurationError
from martforge.llm import queries, settings, sql
from martforge.llm.corpus import read_table
from martforge.llm.url_filter import RULE_SCHEMA, apply_url_rules
from martforge.session import create_literal_df
from tests.llm.corpus import run_in_duckdb, with_conflicting_columns
from tests.support import to_multiset


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    pages_df = create_literal_df(spark, enumerate(urls), "page_id long, url string")
    rules_df = create_literal_df(spark, rules, RULE_SCHEMA)
    result = apply_url_rules(with_conflicting_columns(pages_df), rules_df, **options)
    return [row[1:] for row in sorted(result.collect())]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_in_duckdb(
        sql.URL_VERDICTS, pages=read_table(spark, medium_dir, "pages")
    )
    assert to_multiset(queries.url_verdicts(spark, medium_dir)) == to_multiset(expected)


def test_handles_edge_case_urls(spark):
    cases = {
        "HTTP://M.Example.COM/en/a?x#y": (
            "m.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?to=y://a.net/es/": ("example.com", "", None, "allow"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"x://{'a.' * 9000}net/es/": (f"{'a.' * 9000}net", "/es/", "net/es/", "block"),
    }
    assert run_url_filter(spark, cases, settings.URL_RULES) == list(cases.values())


def test_preserves_duplicate_rows_and_null_ids(spark):
    pages_df = create_literal_df(
        spark, [(None, "x://a.net/es/")] * 3, "page_id long, url string"
    )
    result = apply_url_rules(
        pages_df, create_literal_df(spark, settings.URL_RULES, RULE_SCHEMA)
    )
    assert to_multiset(result, "page_id", "verdict") == to_multiset(
        [(None, "block")] * 3
    )


def test_large_rule_set_matches_linear_search(spark, unshared):
    rng = random.Random(1)

    def make_site(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_parts)))
        return (
            host,
            ("/" + "".join(rng.choices("ab/", k=max_parts)))[
                : rng.randint(0, max_parts + 1)
            ],
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matches, default=("block", None))
        return host, path, rule, verdict

    rules = [(rng.choice(["allow", "block"]), *make_site(3)) for _ in range(40)]
    sites = [make_site(5) for _ in range(400)] + [("a.b", "/a")] * 200
    urls = [f"https://{host}{path}" for host, path in sites]
    assert run_url_filter(spark, urls, rules, default="block") == [
        find_longest_match(*site) for site in sites
    ]


def test_hash_prefix_collision_is_not_a_match(spark):
    seen = {}
    for host in (f"h{number}" for number in count()):
        if (
            colliding_host := seen.setdefault(
                hashlib.sha256(host.encode()).digest()[:4], host
            )
        ) != host:
            break
    verdicts = run_url_filter(
        spark, [f"x://{host}", f"x://{colliding_host}"], [("block", host, "")]
    )
    assert [row[-1] for row in verdicts] == ["block", "allow"]


def test_uses_default_without_rules_and_rejects_malformed_rules(spark):
    assert run_url_filter(spark, ["x://a/b"], []) == [("a", "/b", None, "allow")]
    for rule in [("deny", "a", "/"), ("block", None, "/"), ("block", "a.co", "m/")]:
        with pytest.raises(ConfigurationError, match="malformed"):
            run_url_filter(spark, [], [rule])
