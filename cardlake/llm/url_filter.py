"""URL allowlist and blocklist filtering that also blocks the aliases of a blocked page.

Redirects and canonical links form a graph of normalized URLs whose connected components are alias
classes. Blocking any member blocks the whole class, except for URLs that a rule explicitly allows.
Allow rules never propagate, because a page could otherwise evade a block by linking to an allowed site.

Matching uses only joins and aggregations, so it scales to millions of rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    when,
)

from cardlake.functions.sql import named_exprs
from cardlake.llm import urls
from cardlake.llm.columns import ascii_lower, bind_once, null_to_empty
from cardlake.operators.graph import connected_components
from cardlake.operators.joins import skew_join
from cardlake.sources.scratch import materialize, materialize_with_metrics

# Shorter articles, such as error messages, can be identical across unrelated pages.
MIN_MIRROR_CHARS = 200


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    mirrors: bool = False,
) -> DataFrame:
    """Apply ``rules`` (see ``match_rules``) to each ``page_id, url, html`` row and propagate blocks to aliases.

    Aliases come from each page's canonical link and meta refresh, from crawler-logged ``redirects``
    (``url, target``), and from URLs that are equal after ``urls.normalize_url``. With ``mirrors``,
    pages with an identical ``<article>`` use the lowest of their URLs as an implicit canonical link.
    A link is used even if its other endpoint is not in ``pages``.

    Returns ``page_id, url, host, path``, the directly matching ``rule`` or null, the ``verdict``
    (``allow`` or ``block``), ``alias_class`` (the lowest normalized URL in the class) and, for pages
    blocked only through an alias, the lowest of the blocking rules as ``inherited_rule``.

    Duplicate rows and rows with null ids are preserved. A URL that is null or has no host matches no
    rule, has no aliases and is allowed. Null HTML yields no links. Other columns are ignored.
    """
    parsed = materialize(
        pages.select(
            "page_id",
            "url",
            urls.extract_declared_aliases("url", "html").alias("targets"),
            (_article_digest("html") if mirrors else lit(None).cast("binary")).alias(
                "article"
            ),
        )
    )
    links = parsed.selectExpr("url", "explode(targets) AS target")
    if mirrors:
        links = links.union(_build_mirror_edges(parsed))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links)

    url_parts = _with_url_parts(
        parsed.select("url").union(links.selectExpr("explode(array(url, target))"))
    ).drop("url")
    rule_matches = materialize(match_rules(url_parts, rules))
    edges = links.select(
        urls.normalize_url("url").alias("src"),
        urls.normalize_url("target").alias("dst"),
    )
    alias_classes = materialize(
        connected_components(edges).selectExpr(
            "node AS address", "component AS alias_class"
        )
    )

    def with_alias_class(df: DataFrame) -> DataFrame:
        return df.join(alias_classes, "address", "left").withColumn(
            "alias_class", coalesce("alias_class", "address")
        )

    blocked_classes = (
        with_alias_class(rule_matches.filter("verdict = 'block'"))
        .groupBy("alias_class")
        .agg(*named_exprs(class_rule="min(rule)"))
    )
    page_verdicts = with_alias_class(
        _with_url_parts(parsed.select("page_id", "url")).join(
            rule_matches, ["host", "path", "address"], "left"
        )
    )
    return skew_join(page_verdicts, blocked_classes, "alias_class", "left").select(
        *("page_id", "url", "host", "path", "rule"),
        *named_exprs(
            verdict="coalesce(verdict, IF(class_rule IS NULL, 'allow', 'block'))"
        ),
        "alias_class",
        *named_exprs(inherited_rule="IF(rule IS NULL, class_rule, NULL)"),
    )


def match_rules(url_parts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the distinct rows of ``url_parts`` (``host, path, ...``) that match a rule, with ``rule`` and ``verdict``.

    A rule is a ``host, path, verdict`` row that matches its host and all subdomains by path prefix.
    The longest rule (host plus path) takes precedence; ties go to an allow rule, then to the
    lexicographically last rule. A null rule path matches every path. Rules without a host, or with
    a verdict other than ``allow`` or ``block``, are ignored.

    Each path is truncated only to the prefix lengths used by its domains' rules and then equi-joined,
    which avoids a Cartesian product for hosts with many rules and many pages.
    """
    valid_rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')")
    valid_rules = valid_rules.select(
        ascii_lower("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    unique_rules, _, metrics = materialize_with_metrics(
        valid_rules.groupBy("domain", "prefix").agg(
            *named_exprs(allows="bool_or(verdict = 'allow')")
        ),
        depth=r"coalesce(max(size(split(domain, r'\.'))), 1)",
    )
    prefix_lengths = unique_rules.groupBy("domain").agg(
        *named_exprs(lengths="collect_set(length(prefix))")
    )

    domains = f"array_distinct(transform(sequence(1, {metrics['depth']}), n -> substring_index(host, '.', -n)))"
    domain_matches = skew_join(
        url_parts.selectExpr("*", f"explode({domains}) AS domain"),
        prefix_lengths,
        "domain",
    )
    prefixes = (
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix"
    )
    matches = domain_matches.selectExpr(*url_parts.columns, "domain", prefixes).join(
        unique_rules, ["domain", "prefix"]
    )
    best_matches = matches.groupBy(*url_parts.columns).agg(
        *named_exprs(
            best="max(struct(length(domain || prefix) AS length, allows, domain || prefix AS rule))"
        )
    )
    return best_matches.select(
        *url_parts.columns,
        "best.rule",
        *named_exprs(verdict="IF(best.allows, 'allow', 'block')"),
    )


def _with_url_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "host": urls.host("url"),
            "path": urls.path("url"),
            "address": urls.normalize_url("url"),
        }
    )


def _article_digest(html: str) -> Column:
    """Return the SHA-256 of a page's first article, or null if it is too short to identify the page."""
    article_body = regexp_extract(
        substring_index(html, "</article>", 1), r"(?s)<article\b[^<>]*+>(.*)", 1
    )
    return bind_once(
        article_body,
        lambda article: when(
            length(article) >= MIN_MIRROR_CHARS, unhex(sha2(article, 256))
        ),
    )


def _build_mirror_edges(parsed: DataFrame) -> DataFrame:
    """Link each page to the lowest URL with the same article, so the edge count stays linear in the number of pages."""
    articles = parsed.filter(col("article").isNotNull() & (urls.host("url") != ""))
    canonical_urls = (
        articles.groupBy("article")
        .agg(*named_exprs(target="min(url)", n_pages="count(*)"))
        .filter("n_pages > 1")
    )
    return (
        skew_join(articles, canonical_urls, "article")
        .filter("url <> target")
        .select("url", "target")
    )
