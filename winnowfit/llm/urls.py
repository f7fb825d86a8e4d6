"""Column expressions for parsing URLs and extracting canonical link and redirect targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from winnowfit.llm.documents import lower_ascii

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)="
# HTML comments and scripts are not page content. If unclosed, they match to the end of the input.
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script>|\z)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link\b(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?\s*([^"'\s<>]+)"""
_META_REFRESH_PATTERN = r"""(?i)<meta\b(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s<>]+)"""


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (first ``://`` to the next ``/``, ``?`` or ``#``), or an empty string."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path between the host and the next ``?`` or ``#``, or an empty string."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which do not affect page identity. Return null if there is no host."""
    return when(
        extract_host(url) != "",
        concat(
            lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
        ),
    )


def canonicalize_url(url: Column) -> Column:
    """Normalize a URL and strip tracking parameters, index file and trailing slash, as redirects commonly do."""
    params = split(substr(_extract_url_part(url, 3), lit(2)), "&")
    query = array_join(
        F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    path = regexp_replace(extract_path(url), r"/(index\.html?)?\z", "")
    canonical_url = concat_ws(
        "?", concat(lit("://"), extract_host(url), path), nullif(query, lit(""))
    )
    return when(extract_host(url) != "", canonical_url)


def extract_alias_targets(html: Column) -> Column:
    """Extract all canonical link and meta refresh targets, ignoring comments and scripts."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = concat(
        *(
            regexp_extract_all(markup, lit(pattern))
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    unescaped = transform(
        targets, lambda target: replace(target, lit("&amp;"), lit("&"))
    )
    return when(
        html.rlike(f"{_CANONICAL_LINK_PATTERN}|{_META_REFRESH_PATTERN}"), unescaped
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against a base URL per RFC 3986. Return null if it does not resolve to a web URL."""
    host_prefix = when(extract_host(base) != "", concat(lit("://"), extract_host(base)))
    base_dir = concat(regexp_replace(extract_path(base), r"/[^/]*\z", ""), lit("/"))
    reference_path, query_and_fragment = (
        regexp_extract(reference, r"(?s)([^?#]*)(.*)", group_index)
        for group_index in (1, 2)
    )
    path = (
        when(reference_path == "", extract_path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(concat(base_dir, reference_path))
    )
    return (
        when(reference.rlike(r"(?i)^https?://"), reference)
        .when(reference.startswith("//"), concat(lit(":"), reference))
        .when(reference.startswith("#"), base)
        .when(
            ~reference.rlike(r"^[^/?#]*:"),
            concat(host_prefix, _remove_dot_segments(path), query_and_fragment),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(terminated_path, lit("/([^/]*)")), lit(""), apply_segment
    )
