"""Tests for URL filtering and host reputation. All hosts and pages are synthetic."""

import numpy as np
import pytest

from tapetone.llm.queries import URL_RULES
from tapetone.llm.urls import (
    BLOCK,
    Rule,
    build_domain_links,
    filter_urls,
    compute_host_reputation,
)
from tests.llm.corpora import table, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_applies_and_malformed_urls_get_a_verdict(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?q=/",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("ftp://x.net/es/a#b://c", "x.net", "/es/a", "net/es/", "block"),
        ("http://y.net/ES/", "y.net", "/ES/", None, "allow"),
        ("http://Ä.com?x/", "Ä.com", "", None, "allow"),
        (
            "http://z.org/a\n" + "b" * 99_999,
            "z.org",
            "/a\n" + "b" * 99_999,
            None,
            "allow",
        ),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, PAGE_SCHEMA, [(None, url, None) for url, *_ in cases])
    rows = filter_urls(pages_df, URL_RULES).collect()
    assert sort_rows(row[1:5] for row in rows) == sort_rows(case[1:] for case in cases)


def test_blocks_host_for_outbound_links_but_not_inbound_links(spark):
    pages = [
        (1, "http://bad.test/", '<a href="http://victim.test/">'),
        (
            2,
            "http://fan.test/",
            "<A class=x HREF='//BAD.test/x'> <a href='/own'>" + "<p>" * 99_999,
        ),
        (3, "http://victim.test/", ""),
    ]
    verdicts_df = filter_urls(
        table(spark, PAGE_SCHEMA, pages), [Rule(BLOCK, "bad.test")]
    )
    verdicts = dict(verdicts_df.select("page_id", "verdict").collect())
    assert verdicts == {1: "block", 2: "block", 3: "allow"}


def test_links_host_and_parent_domain_in_both_directions(spark):
    hosts = [
        "a.b.site.test",
        "m.site.test:8080",
        "site.test",
        "10.0.0.1",
        "i.blogs.test",
        "",
        None,
    ]
    links_df = build_domain_links(
        table(spark, "host string", [(host,) for host in hosts]), ["blogs.test"]
    )
    parent_links = [("a.b.site.test", "b.site.test"), ("m.site.test:8080", "site.test")]
    assert sort_rows(links_df.collect()) == sort_rows(
        parent_links + [pair[::-1] for pair in parent_links]
    )


def test_distrust_propagates_to_sibling_subdomains_except_on_shared_domains(spark):
    blocked_hosts = [
        f"{name}.{domain}.test" for name in "abc" for domain in ("spam", "blogs")
    ]
    hosts = [*blocked_hosts, "new.spam.test", "new.blogs.test"]
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(i, f"http://{host}/", None) for i, host in enumerate(hosts)],
    )
    rules = [Rule(BLOCK, host) for host in blocked_hosts]
    rows = filter_urls(pages_df, rules, shared_domains=["blogs.test"]).collect()
    assert {row.host for row in rows if row.verdict == BLOCK} == {
        *blocked_hosts,
        "new.spam.test",
    }


def test_hub_distributes_trust_evenly_across_targets(spark):
    links_df = table(
        spark, "origin string, target string", [("hub", str(n)) for n in range(2000)]
    )
    seeds_df = table(
        spark, "host string, trust double, distrust double", [("hub", 1.0, 0.0)]
    )
    trust = dict(
        compute_host_reputation(links_df, seeds_df, damping=0.5)
        .select("host", "trust")
        .collect()
    )
    assert trust.pop("hub") == pytest.approx(2 / 3)
    assert list(trust.values()) == pytest.approx([1 / 6000] * 2000)


@pytest.mark.parametrize(
    ("edges", "damping"),
    [
        ([(0, 1), (0, 2), (1, 2), (2, 0), (2, 3), (4, 3), (5, 4), (5, 0)], 0.4),
        ([(0, 2), (2, 0), (1, 2), (2, 1), (4, 2), (2, 4), (5, 3)], 0.99),
    ],
    ids=["cycles and dead ends", "a closed site, where mass hardly fades"],
)
def test_reputation_matches_forward_and_reverse_personalized_pagerank(
    spark, monkeypatch, edges, damping
):
    monkeypatch.setattr("tapetone.llm.urls._STEPS_PER_SUM", 3)
    seeds = np.array([[1.0, 0.0], [0.5, 0.0], [0, 0], [0.0, 1.0], [0, 0], [0, 0]])
    links_df = table(
        spark,
        "origin string, target string",
        [(str(src), str(dst)) for src, dst in edges],
    )
    seed_rows = [(str(host), *seed_scores) for host, seed_scores in enumerate(seeds)]
    seeds_df = table(spark, "host string, trust double, distrust double", seed_rows)
    actual = np.zeros((6, 2))
    for host, *scores in compute_host_reputation(
        links_df, seeds_df, damping, tolerance=0.005
    ).collect():
        actual[int(host)] = scores

    adjacency = np.zeros((6, 6))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    for score_index, graph in enumerate((adjacency, adjacency.T)):
        out_degree = graph.sum(axis=1, keepdims=True)
        personalization = seeds[:, score_index]
        transition = np.where(
            out_degree > 0,
            graph / np.maximum(out_degree, 1),
            personalization / personalization.sum(),
        )
        expected = np.linalg.solve(
            np.eye(6) - damping * transition.T, (1 - damping) * personalization
        )
        assert actual[:, score_index] == pytest.approx(expected, abs=0.003)


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, PAGE_SCHEMA, []), URL_RULES).collect() == []
