"""Column expressions for parsing, normalizing and resolving URLs, and for extracting alias links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    concat,
    concat_ws,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from cardlake.llm.columns import Text, ascii_lower, null_to_empty

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

_TRACKING_PARAMETER = r"\A(?:utm_\w+|fbclid|gclid)(?:=|\z)"

_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""


def host(url: Text) -> Column:
    """Extract the ASCII-lowercased host. Returns an empty string for null or a URL without ``://``."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def path(url: Text) -> Column:
    """Extract the path, excluding query and fragment. Returns an empty string for null or a URL without ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Text) -> Column:
    """Normalize a URL by removing the parts that commonly vary across redirects. Returns null if it has no host.

    Removes the scheme, ``www.``, a default port, a trailing slash, tracking parameters and the fragment.
    """
    parameters = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    normalized_host = regexp_replace(host(url), r"\Awww\.|:(?:80|443)\z", "")
    host_and_path = concat(normalized_host, regexp_replace(path(url), r"/\z", ""))
    return when(
        host(url) != "",
        concat_ws("?", host_and_path, nullif(array_join(query, "&"), lit(""))),
    )


def extract_declared_aliases(url: Text, html: Text) -> Column:
    """Return the absolute target URLs of a page's canonical link and meta refresh redirect, if present."""
    links = array(
        *[
            regexp_extract(null_to_empty(html), pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        ]
    )
    links = transform(
        array_remove(links, ""), lambda link: replace(link, lit("&amp;"), lit("&"))
    )
    return transform(links, lambda link: resolve_url(null_to_empty(url), link))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the ``base`` URL (RFC 3986, section 5.2)."""
    link_path, query_and_fragment = [
        regexp_extract(link, r"(?s)\A([^?#]*)(.*)", group) for group in (1, 2)
    ]
    base_dir = regexp_extract(path(base), r"(?s)\A(.*)/", 1)
    merged_path = (
        when(link_path == "", path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    origin = regexp_extract(base, r"(?s)\A.*?://[^/?#]*", 0)
    return (
        when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), link)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .when(link.startswith("#"), concat(substring_index(base, "#", 1), link))
        .otherwise(
            concat(origin, _remove_dot_segments(merged_path), query_and_fragment)
        )
    )


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    segments = split(regexp_replace(absolute_path, r"/\.\.?\z", "$0/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
