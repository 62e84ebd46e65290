"""Redirect-aware URL allowlist and blocklist filtering using native DataFrame operations.

A blocklist is easy to bypass with a mirror, a short link or an old domain. URLs connected by
redirects or canonical links are therefore treated as aliases of one resource, and a block on any
of them propagates to all the others, except those that a rule explicitly allows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_count,
    struct,
    substring_index,
    transform,
    when,
)

from betaline.llm.skew import salted_left_join
from betaline.llm.text import lower_ascii, null_to_empty
from betaline.llm.urls import (
    normalize_url,
    extract_alias_links,
    extract_host,
    extract_path,
    resolve_link,
)
from betaline.operators.columns import with_columns_once
from betaline.operators.components import connected_components
from betaline.session import materialize

ALLOW, BLOCK = "allow", "block"

# Per-rule overhead in a join's hash table, excluding the rule text.
_RULE_BYTES = 128


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (action, host, path). Prefer files for long lists."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_structs.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Classify each page (`page_id`, `url`, `html`) as allowed or blocked.

    A rule (`action`, `host`, `path`) matches its host and all subdomains when its path is a prefix
    of the URL's path. The longest matching rule takes precedence, and allow wins ties. A page with
    no matching rule is blocked if a rule blocks any of its aliases, crawled or not, and is allowed
    otherwise. Allows never propagate, since any page could then bypass a block by pointing to an
    allowed page. Links come from the page HTML and from the crawl's `redirects` (`url`, `target`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and, for linked pages, `alias_group` (the
    group's minimum address) and `blocked_alias` (its minimum blocked address). Each input row
    produces one output row, including duplicates and null ids; other columns are ignored. A URL
    that is null or lacks `://` has an empty host and path, no rule and no aliases. Rules with no
    host or an unknown action are ignored, and a null rule path matches all paths. Rules are
    broadcast if their size is at most `broadcast_bytes`; otherwise salted joins are used, with the
    same result.
    """
    url = col("url")
    parsed_pages = materialize(
        pages.select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            normalize_url(url).alias("address"),
            extract_alias_links(col("html")).alias("links"),
        )
    )
    aliases = materialize(_find_alias_groups(parsed_pages, redirects))
    addresses = (
        parsed_pages.select("address")
        .union(aliases.select("address"))
        .dropna()
        .distinct()
    )
    rule_matches = materialize(_match_rules(addresses, rules, broadcast_bytes))
    blocked_groups = (
        aliases.join(rule_matches.filter(col("action") == BLOCK), "address")
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocked_alias"))
    )
    alias_blocks = salted_left_join(
        aliases, blocked_groups, "alias_group", spread_by="address"
    )
    decisions = rule_matches.join(alias_blocks, "address", "full")
    alias_verdict = when(col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return (
        salted_left_join(
            parsed_pages.drop("links"), decisions, "address", spread_by="page_id"
        )
        .withColumn("verdict", coalesce("action", alias_verdict))
        .select(
            "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_alias"
        )
    )


def _find_alias_groups(
    parsed_pages: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Return the `alias_group` (connected component) of each linked `address`."""
    links = parsed_pages.select(
        "address", "host", "path", explode("links").alias("link")
    )
    target = resolve_link(col("link"), col("host"), col("path"))
    edges = with_columns_once(links, {"target": target}).select("address", "target")
    if redirects is not None:
        endpoints = {
            "address": normalize_url(col("url")),
            "target": normalize_url(col("target")),
        }
        redirect_edges = with_columns_once(redirects.select("url", "target"), endpoints)
        edges = edges.union(redirect_edges.select(*endpoints))
    members = connected_components(edges, [], "address", "target")
    roots = (
        members.select("component")
        .distinct()
        .select(col("component").alias("node"), "*")
    )
    return members.unionByName(roots).toDF("address", "alias_group")


def _match_rules(
    addresses: DataFrame, rules: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return the highest-precedence `rule` and its `action` for each address with a match.

    Avoids a cross join between a host's addresses and its rules. Each address first looks up the
    rule path lengths for every suffix of its host, then joins on its path prefixes of those lengths.
    """
    rules = materialize(_deduplicate_rules(rules))
    domain_depth = regexp_count("place.domain", lit(r"\."))
    rule_size = octet_length("rule") + _RULE_BYTES
    max_depth, rule_bytes = (
        n or 0 for n in rules.agg(F.max(domain_depth), F.sum(rule_size)).first()
    )

    def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
        if rule_bytes <= broadcast_bytes:
            return df.join(broadcast(lookup), key)
        joined = salted_left_join(materialize(df), lookup, key, spread_by="address")
        return joined.dropna(subset=lookup.columns)

    address = col("address")
    url_parts = with_columns_once(
        addresses, {"host": extract_host(address), "path": extract_path(address)}
    )
    host_suffixes = array(
        *(substring_index("host", ".", -1 - n) for n in range(max_depth + 1))
    )
    domains = url_parts.select(
        "address", "path", explode(array_distinct(host_suffixes)).alias("domain")
    )
    prefix_lengths = rules.groupBy("place.domain").agg(
        collect_set(F.length("place.prefix")).alias("lengths")
    )
    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))
    candidates = (
        join_lookup(domains, prefix_lengths, "domain")
        .withColumn("prefix", explode(prefixes))
        .select("address", struct("domain", "prefix").alias("place"))
    )
    precedence = struct(F.length("rule"), col("action") == ALLOW, "rule", "action")
    return (
        join_lookup(candidates, rules, "place")
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.action")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep one `rule` and `action` per `place` (domain and path prefix). Allow overrides block."""
    domain = lower_ascii(col("host")).alias("domain")
    prefix = null_to_empty("path").alias("prefix")
    action = when(bool_or(col("action") == ALLOW), ALLOW).otherwise(BLOCK)
    return (
        rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
        .groupBy(struct(domain, prefix).alias("place"))
        .agg(action.alias("action"))
        .withColumn("rule", concat("place.domain", "place.prefix"))
    )
