"""Tests for URL filtering. All URLs and pages are synthetic."""

from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col

from tests.llm.support import CONFLICTING_COLUMNS, to_multiset
from winnowfit.llm import url_filter
from winnowfit.llm.queries import URL_RULES
from winnowfit.llm.url_filter import (
    extract_alias_edges,
    classify_urls,
    create_rule_table,
)
from winnowfit.llm.urls import resolve_url
from winnowfit.sources.frames import create_small_dataframe

BLOCKED = "https://a.net/es/1"
ALLOWED = "https://shop.com/1"


def canonical_link_html(target):
    return f'<head><LINK href="{target}" rel="canonical"></head>'


def meta_refresh_html(target):
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def run_url_filter(spark, rows, rules=URL_RULES, redirects=()):
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    pages_df = pages_df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "source", "target")
        ),
    )
    edges_df = extract_alias_edges(pages_df).union(
        create_small_dataframe(spark, redirects, "source string, target string")
    )
    return classify_urls(pages_df, create_rule_table(spark, rules), edges_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "BROADCAST_RULE_BYTES", broadcast_bytes)
    edge_case_rules = [
        ("block", "Tie.org", None),
        ("allow", "tie.org", ""),
        ("block", None, "/"),
        ("ban", "org", "/"),
    ]
    cases = [
        (
            "https://Blog.EXAMPLE.com/en/1?q=/#x",
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/2",
            "a.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/3", "notexample.com", "/en/3", "com/", "allow"),
        ("http://example.com/EN/4", "example.com", "/EN/4", "com/", "allow"),
        ("http://example.com?u=http://b.net/es/5", "example.com", "", None, "allow"),
        ("x://net/fr/6#/", "net", "/fr/6", "net/fr/", "block"),
        ("http://b.net:80/es/7", "b.net:80", "/es/7", None, "allow"),
        ("http://É.planet/es/8", "É.planet", "/es/8", None, "allow"),
        (
            "http://" + "a." * 5000 + "net/es/9",
            "a." * 5000 + "net",
            "/es/9",
            "net/es/",
            "block",
        ),
        ("http://tie.org", "tie.org", "", "tie.org", "allow"),
        ("file:///es/10", "", "/es/10", None, "allow"),
        ("a.net/es/11", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[0])]
    result_df = run_url_filter(
        spark,
        [(page_id, case[0], None) for page_id, case in cases_with_ids],
        [*URL_RULES, *URL_RULES, *edge_case_rules],
    )
    assert to_multiset(result_df) == to_multiset(
        (page_id, *case[1:], False) for page_id, case in cases_with_ids
    )


def test_block_propagates_to_aliases_unless_one_is_explicitly_allowed(spark):
    cases = [
        ("http://one.org/a", canonical_link_html("http://A.net/es/1#top"), "block"),
        (
            "http://two.org/b",
            "<p>" * 50_000 + meta_refresh_html("//one.org/a"),
            "block",
        ),
        ("http://two.org/dir/c", canonical_link_html("../b"), "block"),
        ("http://two.org/dir/c/?utm_source=feed", "", "block"),
        ("http://short.org/x", None, "block"),
        (
            "http://quiet.org/a",
            f"<!-- {canonical_link_html(BLOCKED)} --><script>'{meta_refresh_html(BLOCKED)}'</script>",
            "allow",
        ),
        (
            "http://quiet.org/b",
            f'<a href="{BLOCKED}"><link rel="stylesheet" href="{BLOCKED}">',
            "allow",
        ),
        (
            "http://both.org/a",
            canonical_link_html(ALLOWED) + meta_refresh_html("http://a.net/fr/2"),
            "allow",
        ),
        ("http://a.net/fr/2", "", "block"),
        (ALLOWED, "", "allow"),
        (
            "http://loop.org/a",
            canonical_link_html("/b") + meta_refresh_html("mailto:x@loop.org"),
            "allow",
        ),
        ("http://loop.org/b", canonical_link_html("/a"), "allow"),
    ]
    redirects = [
        ("http://short.org/x", "http://hop.org/1"),
        ("https://hop.org/1", BLOCKED),
        (None, BLOCKED),
    ]
    result_df = run_url_filter(
        spark,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        redirects=redirects,
    )
    assert to_multiset(
        result_df.select("page_id", "verdict", "inherited")
    ) == to_multiset(
        (page_id, case[2], page_id < 5) for page_id, case in enumerate(cases)
    )


def test_resolve_url_matches_urljoin(spark):
    references = (
        "g ./g g/ /g //h.org/g ?y g?y/../x #s . .. ../g ../../../g g/./h/..".split()
    )
    pairs = [
        (base, reference)
        for base in ("http://a.org/b/c/d?q", "http://a.org")
        for reference in references
    ]
    df = create_small_dataframe(spark, pairs, "base string, reference string")
    for base, reference, url in df.withColumn(
        "url", resolve_url(col("base"), col("reference"))
    ).collect():
        assert (
            url.partition("://")[2]
            == urljoin(base, reference).partition("://")[2].partition("#")[0]
        )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, [(1, BLOCKED, "")], rules=[]).first().verdict == "allow"
    )
