"""Tests for URL rules and their propagation to aliases. All sites and pages are synthetic."""

from __future__ import annotations

import duckdb
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_tuples
from wattmart.llm.tables import CORPUS_SCHEMAS
from wattmart.llm.url_filter import (
    DEFAULT_RULES,
    RULE_SCHEMA,
    URL_RULES_SQL,
    extract_alias_links,
    classify_urls,
    url_verdicts,
)


def pages(spark, rows):
    return create_df(
        spark,
        CORPUS_SCHEMAS["pages"],
        [(page_id, *row) for page_id, row in enumerate(rows)],
    )


def make_canonical_link_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def collect_by_page_id(df, *columns):
    return [row[1:] for row in collect_sorted_tuples(df, "page_id", *columns)]


@pytest.fixture(scope="module")
def rules(spark):
    return create_df(spark, RULE_SCHEMA, DEFAULT_RULES)


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = sorted(connection.sql(URL_RULES_SQL).fetchall())
    actual_df = url_verdicts(spark, sample_dir).selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert collect_sorted_tuples(actual_df) == expected


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = {
        "https://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/y://z/\n": ("net", "/fr/y://z/\n", "net/fr/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(pages(spark, [(url, None) for url in cases]), rules)
    assert collect_by_page_id(classified_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_extracts_and_resolves_alias_links_from_html(spark):
    cases = {
        make_canonical_link_html("//b.org/x?a=1&amp;b=2"): "https://b.org/x?a=1&b=2",
        make_canonical_link_html("/top"): "https://a.org/top",
        make_canonical_link_html("../up/./x"): "https://a.org/one/up/x",
        make_canonical_link_html("?page=1"): "https://a.org/one/two/three?page=1",
        "<LINK HREF=http://c.org REL='Canonical'>": "http://c.org",
        """<meta content="0; URL='next'" http-equiv="Refresh">""": "https://a.org/one/two/next",
    }
    html = "".join([*cases, '<link rel="stylesheet" href="/a.css"><a href="/b">'])
    links_df = extract_alias_links(
        pages(spark, [("https://a.org/one/two/three?page=2", html)])
    )
    assert [row.target for row in links_df.collect()] == list(cases.values())


def test_blocks_propagate_along_alias_chains_unless_an_alias_is_allowed(spark, rules):
    cases = {
        ("http://a.org/1", make_canonical_link_html("http://b.org/2/")): (
            "block",
            True,
        ),
        (
            "https://B.org/2?utm_source=x#top",
            make_canonical_link_html("http://c.org/3"),
        ): ("block", True),
        ("http://d.org/4", None): ("block", True),
        ("http://x.net/fr/", make_canonical_link_html("http://d.org/4")): (
            "block",
            False,
        ),
        ("http://x.net:443/fr/", None): ("block", True),
        ("http://b.org/2?page=2", None): ("allow", False),
        ("http://y.net/es/5", make_canonical_link_html("http://e.com/5")): (
            "block",
            False,
        ),
        ("http://e.com/5", None): ("allow", False),
        ("http://f.org/5", make_canonical_link_html("http://y.net/es/5")): (
            "allow",
            False,
        ),
        ("http://g.org/", make_canonical_link_html("/")): ("allow", False),
        (None, make_canonical_link_html("http://x.net/fr/")): ("allow", False),
    }
    redirects = [
        ("http://c.org/3", "/hop"),
        ("http://c.org/hop", "http://gone.net/es/"),
        (None, None),
    ]
    classified_df = classify_urls(
        pages(spark, cases),
        rules,
        create_df(spark, "url string, target string", redirects),
    )
    assert collect_by_page_id(classified_df, "verdict", "by_alias") == list(
        cases.values()
    )


def test_handles_ties_malformed_rules_duplicate_rows_and_conflicting_columns(spark):
    malformed_rules = [
        (None, "org", "/"),
        ("block", None, "/"),
        *[("block", "B.org", None)] * 2,
    ]
    rules_df = create_df(
        spark,
        RULE_SCHEMA,
        [("block", "a.org", "/"), ("allow", "a.org", "/"), *malformed_rules],
    )
    long_page = "http://c.org/" + "x" * 100_000, "<link " * 100_000
    rows = [
        (None, "http://a.org/", ""),
        *[(1, "http://b.org", None)] * 2,
        (2, *long_page),
    ]
    conflicting_df = with_conflicting_columns(
        create_df(spark, CORPUS_SCHEMAS["pages"], rows), "verdict", "node", "link"
    )
    classified_df = classify_urls(conflicting_df, rules_df)
    assert collect_sorted_tuples(
        classified_df, "page_id", "rule", "verdict", "node"
    ) == [
        (None, "a.org/", "allow", "mine"),
        *[(1, "b.org", "block", "mine")] * 2,
        (2, None, "allow", "mine"),
    ]
    assert classify_urls(conflicting_df.limit(0), rules_df.limit(0)).collect() == []
