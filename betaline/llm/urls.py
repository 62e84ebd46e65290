"""Column expressions for parsing URLs and extracting canonical and meta refresh links."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from betaline.llm.text import lower_ascii, null_to_empty

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)\??([^#]*+)"

# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|fbclid|gclid|msclkid)="

_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical[\s"'/>])"""
    r"""[^<>]*?\shref\s*=\s*["']?\s*([^\s"'<>]+)"""
)
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh[\s"'/>])"""
    r"""[^<>]*?\scontent\s*=\s*["']?[\d.\s]*+[;,]\s*(?:url\s*=\s*)?["']?([^\s"'<>]+)"""
)

# Leading parent directory (`../`) segments of a relative link.
_PARENT_SEGMENTS_PATTERN = r"^(?:\./)?((?:\.\./)*+)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme (keeping `://`), fragment and tracking parameters; null if there is no host."""
    query_params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    query = array_join(
        F.filter(query_params, lambda p: ~p.rlike(_TRACKING_PARAM_PATTERN)), "&"
    )
    base_url = concat(lit("://"), extract_host(url), extract_path(url))
    return when(
        extract_host(url) != "", concat_ws("?", base_url, nullif(query, lit("")))
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the first canonical link and first meta refresh URL, ignoring comments and scripts."""
    stripped_html = regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    targets = array(
        *(
            regexp_extract(stripped_html, pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
    )
    non_empty_targets = F.filter(targets, lambda target: target != "")
    return transform(
        non_empty_targets, lambda target: replace(target, lit("&amp;"), lit("&"))
    )


def resolve_link(link: Column, host: Column, path: Column) -> Column:
    """Resolve a page's link to a normalized URL; null for fragment-only and non-HTTP(S) links."""
    origin = concat(lit("://"), host)
    parent_levels = length(regexp_extract(link, _PARENT_SEGMENTS_PATTERN, 1)) / len(
        "../"
    )
    base_depth = greatest(regexp_count(path, lit("/")) - parent_levels, lit(1)).cast(
        "int"
    )
    base_dir = array_join(F.slice(split(path, "/"), 1, base_depth), "/")
    return normalize_url(
        when(link.rlike(r"(?i)^https?://"), link)
        .when(link.rlike(r"^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)"), lit(None))
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .otherwise(
            concat(
                origin,
                base_dir,
                lit("/"),
                regexp_replace(link, _PARENT_SEGMENTS_PATTERN, ""),
            )
        )
    )
