import random
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from betaline.llm.definitions import URL_RULES_SQL
from betaline.llm.inputs import SCHEMAS
from betaline.llm.queries import URL_RULES, url_verdicts
from betaline.llm.url_filter import apply_url_rules, create_rules_df
from betaline.llm.urls import extract_alias_links, resolve_link
from tests.llm.support import collect_by_id, run_duckdb_query, with_extra_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    make_df,
    collect_sorted_rows,
)

# All URLs in this file are fake test values.
RULES = [
    ("block", "bad.test", ""),
    ("allow", "good.test", "/"),
    ("block", "good.test", "/"),
]


def pages(rows):
    return make_df(SCHEMAS["pages"], [(n, *row) for n, row in enumerate(rows)])


def make_canonical_html(target):
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12?a#b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/?u=http://a.org/": ("É.com", "/de/", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "file:///de/": ("", "/de/", None, "allow"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_extra_columns(
        pages((url, None) for url in cases), "host", "address", "rule", "links"
    )
    result = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))
    assert [row[1:5] for row in collect_sorted_rows(result)] == list(cases.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_host_with_many_rules_matches_brute_force(broadcast_bytes):
    rng = random.Random(0)

    def generate_host_and_path(min_length, max_length):
        host = rng.choice(
            ["hot.test"] * 4 + ["a.hot.test", "shot.test", "test", "other"]
        )
        return host, "/" + "".join(
            rng.choices("a/é😀", k=rng.randint(min_length, max_length))
        )

    def get_expected_verdict(host, path):
        matching_rules = [
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules)[2:] if matching_rules else (None, "allow")

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(1, 5))
        for _ in range(400)
    ]
    host_paths = [generate_host_and_path(0, 7) for _ in range(1500)]
    result = apply_url_rules(
        pages((f"http://{host}{path}", None) for host, path in host_paths),
        make_df("action string, host string, path string", rules),
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (n, *get_expected_verdict(*host_path)) for n, host_path in enumerate(host_paths)
    ]
    assert collect_sorted_rows(result, "page_id", "rule", "verdict") == expected


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    meta_refresh = '<META content="0; URL=//a.test/1#top" http-equiv=Refresh>'
    cases = [
        (
            "http://a.test/1",
            make_canonical_html("https://bad.test/never-crawled"),
            "block",
        ),
        ("http://b.test/", meta_refresh, "block"),
        ("https://B.test/?utm_source=x", None, "block"),
        ("http://b.test/?page=2", "", "allow"),
        ("http://good.test/", make_canonical_html("http://b.test/"), "allow"),
        ("http://short.test/0", None, "block"),
        ("http://c.test/x", make_canonical_html("y"), "allow"),
        (
            "http://d.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} -->",
            "allow",
        ),
        (None, make_canonical_html("http://bad.test/"), "allow"),
        *[
            (f"http://mirror.test/{n}", make_canonical_html("//short.test/0"), "block")
            for n in range(200)
        ],
    ]
    hops = [(f"http://short.test/{n}", f"http://short.test/{n + 1}") for n in range(5)]
    hops += [
        ("http://short.test/5", "http://bad.test"),
        ("http://c.test/x", None),
        hops[0][::-1],
    ]
    with configured(LARGE_DATA_CONF):
        redirects_df = make_df("url string, target string", hops)
        result = apply_url_rules(
            pages(case[:2] for case in cases),
            create_rules_df(spark, RULES),
            redirects_df,
        )
        rows_by_id = collect_by_id(result, "page_id")
    assert [rows_by_id[n]["verdict"] for n in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert rows_by_id[4]["blocked_alias"] == "://bad.test/never-crawled"
    assert (rows_by_id[6]["alias_group"], rows_by_id[6]["blocked_alias"]) == (
        "://c.test/x",
        None,
    )


def test_link_resolution_matches_urljoin():
    links = [
        "y",
        "./y",
        "../y",
        "../../../y",
        "/y",
        "?q=1",
        "//o.test/y",
        "https://o.test/y?a=1",
    ]
    links_df = make_df(
        "link string", [(link,) for link in [*links, "#top", "mailto:a@b.test"]]
    )
    resolved_df = links_df.withColumn(
        "to", resolve_link(col("link"), lit("h.test"), lit("/a/b/c"))
    )
    expected = {
        link: urljoin("https://h.test/a/b/c", link).removeprefix("https")
        for link in links
    }
    assert dict(collect_sorted_rows(resolved_df)) == expected | {
        "#top": None,
        "mailto:a@b.test": None,
    }


def test_alias_extraction_handles_markup_variants_and_long_html():
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=canonical>": ["/a?x=1&y=2"],
        '<link rel="stylesheet" href="/s"><link rel="canonical" href="/a"/>': ["/a"],
        '<meta http-equiv="refresh" content="30">': [],
        f"<script>document.write('{make_canonical_html('/a')}')</script>": [],
        "<link <meta " * 100_000 + make_canonical_html("/late"): ["/late"],
    }
    html_df = make_df("html string", [(html,) for html in cases])
    assert (
        dict(
            collect_sorted_rows(
                html_df.withColumn("links", extract_alias_links(col("html")))
            )
        )
        == cases
    )


def test_handles_duplicate_or_null_ids_and_rules_and_empty_input(spark):
    pages_df = make_df(
        SCHEMAS["pages"], [(n, "http://a.test/", None) for n in (1, 1, None)]
    )
    edge_case_rules = [("block", "A.test", None)] * 2 + [
        (None, "a.test", "/"),
        ("allow", None, "/"),
    ]
    result = apply_url_rules(
        pages_df, make_df("action string, host string, path string", edge_case_rules)
    )
    assert collect_sorted_rows(result, "page_id", "verdict") == [
        (None, "block"),
        (1, "block"),
        (1, "block"),
    ]
    assert apply_url_rules(pages([]), create_rules_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, sample_market):
    expected = run_duckdb_query(URL_RULES_SQL, sample_market)
    assert_same_rows(
        url_verdicts(spark, sample_market).select(expected.column_names), expected
    )
