"""Tests for URL rule matching, alias resolution and block propagation. All sites are fictitious."""

import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from cardlake.llm import queries, urls
from cardlake.llm.url_filter import filter_urls
from tests.llm.corpus import (
    collect_sorted,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, True, None, "allow"))[2:]


def test_rules_match_brute_force_for_edge_case_and_duplicate_urls(spark):
    page_urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?x=/es/",
            "x://ORG/#",
        ),
        *(
            "https://A.B.Example.ORG/es/1?q#f",
            "http://example.org/ES/",
            "http://badexample.org/es/",
            "http://É.com/de/",
        ),
        *(
            "http://example.org/en/12",
            "http://example.org/en/2",
            "http://example.org:8/es/",
            "http://.com/de/x\ny",
        ),
        *(
            "http://a.net/?u=http://b.com/de/",
            "http://" + "a." * 20_000 + "com/de/" + "x" * 50_000,
            "http://t.io/a",
        ),
    ]
    rules = [*queries.URL_RULES, ("t.io", "/a", "block"), ("t.io", "/a", "allow")]
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(page_urls)]
        + [(None, page_urls[7], "")] * 2,
    )
    invalid_rules = [(None, "/", "block"), ("net", "/", None)]
    result_df = filter_urls(
        with_conflicting_columns(pages, "host", "rule", "address"),
        make_df(spark, RULES_SCHEMA, rules * 2 + invalid_rules),
    )
    expected = [brute_force(url, rules) for url in page_urls + [page_urls[7]] * 2]
    assert [
        (row.host, row.path, row.rule, row.verdict)
        for row in collect_sorted(result_df, "page_id")
    ] == expected
    assert "Python" not in get_physical_plan(result_df)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    article_template = f"<nav>%s</nav><article class=a>{'Some words. ' * 30}</article>"
    cases = [
        ("http://bad.test/page", article_template % 1, "block", None),
        (
            "http://one.test/x",
            '<LINK href="//www.bad.test/page/#top" rel=canonical>',
            "block",
            "bad.test/",
        ),
        (
            "http://one.test/d/y",
            "<meta http-equiv='refresh' content='0; URL=../x?utm_id=1'>",
            "block",
            "bad.test/",
        ),
        (
            "http://good.test/",
            '<link rel="canonical" href="http://one.test/x">',
            "allow",
            None,
        ),
        (
            "http://via-good.test/",
            '<link rel="canonical" href="http://good.test/">',
            "block",
            "bad.test/",
        ),
        ("https://hop0.test/", None, "block", "bad.test/"),
        ("http://mirror.test/", article_template % 2, "block", "bad.test/"),
        (
            "http://one.test/x?page=2",
            '<link rel="stylesheet" href="http://bad.test/page">',
            "allow",
            None,
        ),
        (
            "http://loop.test/a",
            '<link rel="canonical" href="b"><article>Not found</article>',
            "allow",
            None,
        ),
        ("http://bad.test/gone", "<article>Not found</article>", "block", None),
    ]
    hops = [f"http://hop{i}.test" for i in range(30)] + [
        "http://bad.test/never-crawled"
    ]
    redirects = [
        *zip(hops, hops[1:]),
        ("http://loop.test/b", "http://loop.test/a"),
        (None, hops[0]),
        ("junk", hops[0]),
    ]
    result_df = filter_urls(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
        ),
        make_df(
            spark,
            RULES_SCHEMA,
            [("bad.test", "/", "block"), ("good.test", None, "allow")],
        ),
        make_df(spark, "url string, target string", redirects),
        mirrors=True,
    )
    assert [
        (row.verdict, row.inherited_rule)
        for row in collect_sorted(result_df, "page_id")
    ] == [case[2:] for case in cases]


def test_relative_link_resolution_matches_urljoin(spark):
    links = (
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "#s",
        "g?y/../x#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "https://o/p",
    )
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    resolved_df = make_df(spark, "base string, link string", pairs).select(
        "*", urls.resolve_url(col("base"), col("link"))
    )
    assert set(resolved_df.collect()) == {
        (base, link, urljoin(base, link)) for base, link in pairs
    }


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(
            make_df(spark, PAGES_SCHEMA, []),
            make_df(spark, RULES_SCHEMA, queries.URL_RULES),
            mirrors=True,
        ).collect()
        == []
    )
    assert (
        filter_urls(
            make_df(spark, PAGES_SCHEMA, [(1, "http://a/", "")]),
            make_df(spark, RULES_SCHEMA, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_sample_pages_match_brute_force(spark, tiny_dir):
    page_urls = (
        pq.read_table(f"{tiny_dir}/pages.parquet").sort_by("page_id")["url"].to_pylist()
    )
    for row, url in zip(
        collect_sorted(queries.url_verdicts(spark, tiny_dir), "page_id"),
        page_urls,
        strict=True,
    ):
        *match_fields, verdict = brute_force(url, queries.URL_RULES)
        assert row[1:5] == (
            *match_fields,
            "block" if row.inherited_rule and not row.rule else verdict,
        )
