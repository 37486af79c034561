"""Test URL filtering. All hosts and pages are synthetic."""

import numpy as np
import pytest

from tapewick.llm.queries import URL_RULES
from tapewick.llm.url_filter import (
    extract_host_links,
    compute_host_scores,
    classify_pages,
    create_rule_table,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_by_id, table, with_conflicting_columns


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.COM/x?q=/en/": ("shop.com", "/x", "com/", "allow"),
        "https://a.example.com/en/1#top": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://net/es/?to=http://x.com/": ("net", "/es/", "net/es/", "block"),
        "http://Éa.org#/es/": ("Éa.org", "", None, "allow"),
        "http://bare.com": ("bare.com", "", None, "allow"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "http://"
        + "a." * 20_000
        + "net/fr/": ("a." * 20_000 + "net", "/fr/", "net/fr/", "block"),
        "x.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(expected)] + [
        (None, "", "")
    ] * 2
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("net", "/es/", "allow"),
        (None, "/", "block"),
        ("org", None, None),
    ]
    result_df = classify_pages(
        pages(spark, rows), create_rule_table(spark, rules)
    ).drop("trust", "distrust")
    assert_same_rows(result_df, [(page_id, *expected[url]) for page_id, url, _ in rows])


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<a href="/own"> <A class=x HREF='HTTP://B.org/x'> <a href=//c.org> <a href="https://a.org/self">
        <a href="http://b.org?again"> <img src="http://d.org/i"> <abbr href="//e.org"> <a data-href="//f.org">"""
    result_df = extract_host_links(
        pages(
            spark,
            [(1, "http://a.org/", html), (2, None, html), (3, "http://b.org/", None)],
        )
    )
    assert_same_rows(result_df, [("a.org", "b.org"), ("a.org", "c.org")])


def test_scores_solve_pagerank_equations(spark):
    adjacency = (np.random.default_rng(0).random((12, 12)) < 0.25) & ~np.eye(
        12, dtype=bool
    )
    links_df = table(
        spark,
        [(str(a), str(b)) for a, b in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = table(
        spark,
        [("0", "allow", 1.0), ("1", "block", 1.0)],
        "host string, verdict string, mass double",
    )
    actual = collect_by_id(
        compute_host_scores(links_df, seeds_df, damping=0.5, tolerance=1e-3), "host"
    )
    for score_col, edges, seed in (
        ("trust", adjacency, 0),
        ("distrust", adjacency.T, 1),
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(12) - 0.5 * transition_matrix.T, np.eye(12)[seed]
        )
        assert [
            actual.get(str(host), {score_col: 0})[score_col] for host in range(12)
        ] == pytest.approx(expected, abs=2e-3)


def test_distrust_propagates_to_linking_hosts_unless_outweighed_by_trust(spark):
    links = {
        "good": ["news"],
        "news": ["bad"],
        "farm": ["bad"],
        "feeder": ["farm"],
        "bad": ["victim"],
        "victim": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(links.items())
    ]
    rules_df = create_rule_table(
        spark, [("good.test", None, "allow"), ("bad.test", "/", "block")]
    )
    actual = collect_by_id(classify_pages(pages(spark, rows), rules_df), "host")
    blocked_hosts = {host for host, row in actual.items() if row["verdict"] == "block"}
    assert blocked_hosts == {"bad.test", "farm.test", "feeder.test"}


def test_empty_pages_and_rules_give_empty_result(spark):
    assert classify_pages(pages(spark, []), create_rule_table(spark, [])).isEmpty()
