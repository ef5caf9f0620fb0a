"""Tests that URL rules take precedence and that link-graph reputation classifies URLs with no matching rule."""

import random
import re

import pytest

from tablewright.llm import link_graph
from tablewright.llm.link_graph import extract_host_links, compute_host_reputation
from tablewright.llm.url_filter import filter_urls
from tablewright.sources.scratch import ScratchSpace
from tests.helpers import assert_rows, get_physical_plan, get_physical_plan
from tests.llm.brute_force import personalized_pagerank

RULES = [
    ("test", "/", "block"),
    ("good.test", "/en/", "allow"),
    ("test", "/long/path", "allow"),
    ("Tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    (None, "/", "block"),
]


@pytest.fixture
def hosts(table):
    return lambda *names: table("host string", zip(names))


@pytest.fixture
def rules(table):
    return lambda rows: table("host string, path string, verdict string", rows)


def build_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(pages, rules, hosts):
    expected = {
        "HTTP://WWW.Good.Test/en/a?x=/b#c": (
            "www.good.test",
            "/en/a",
            "good.test/en/",
            "allow",
        ),
        "http://good.test/EN/": ("good.test", "/EN/", "test/", "block"),
        "http://notgood.test/en/": ("notgood.test", "/en/", "test/", "block"),
        "http://good.test?to=http://x.test/": ("good.test", "", None, "allow"),
        "x://tie.test/long/path\n": (
            "tie.test",
            "/long/path\n",
            "test/long/path",
            "allow",
        ),
        "://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        "http://É.test:80/": ("É.test:80", "/", None, "allow"),
        f"http://{'a.' * 50_000}test/": (f"{'a.' * 50_000}test", "/", "test/", "block"),
        "good.test/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = filter_urls(
        pages((url, None) for url in expected), rules(RULES), hosts(), hosts(None, "")
    )
    assert_rows(
        result.select("url", "host", "path", "rule", "verdict"),
        [(url, *row) for url, row in expected.items()],
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_host_linking_to_spam_is_blocked_unless_trust_outweighs_distrust(
    pages, rules, hosts
):
    cases = {
        "library.test": (["blog.test"], "allow"),
        "blog.test": (["spam.test"], "allow"),
        "spam.test": (["victim.test"], "block"),
        "farm.test": (["spam.test"], "block"),
        "feeder.test": (["farm.test"], "block"),
        "victim.test": ([], "allow"),
        "pardoned.test": (["spam.test"], "allow"),
    }
    pages_df = pages(
        (f"http://{host}/", build_links_html(*targets))
        for host, (targets, _) in cases.items()
    )
    allowlist_df = rules([("pardoned.test", "/", "allow")])
    result = filter_urls(
        pages_df, allowlist_df, hosts("library.test", "spam.test"), hosts("SPAM.test")
    )
    assert_rows(
        result.select("host", "verdict"),
        [(host, verdict) for host, (_, verdict) in cases.items()],
    )


def test_scores_match_brute_force_on_graph_with_hub_and_cycles(
    table, hosts, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(link_graph, "LINKS_PER_PART", 4)
    rng = random.Random(9)
    names = [f"h{i}" for i in range(40)]
    links = {tuple(rng.sample(names, 2)) for _ in range(80)} | {
        (name, "h0") for name in names[1:]
    }
    trust = personalized_pagerank(links, {"h1", "h2"}, 0.85, 3)
    distrust = personalized_pagerank({link[::-1] for link in links}, {"h0"}, 0.85, 3)
    links_df = table("origin string, target string", links)
    with pytest.warns(RuntimeWarning):
        scores = compute_host_reputation(
            links_df, hosts("h1", "h2", "h2"), hosts("h0"), max_steps=3
        )
    assert_rows(
        scores,
        [
            (name, float(trust[name]), float(distrust[name]), name == "h0")
            for name in trust + distrust
        ],
    )


def test_propagation_step_does_not_shuffle_cached_links(
    spark, table, without_broadcasts
):
    links_df = table("origin string, target string", [("a", "b")])
    mass_rows = [("a", False, 1.0)]
    with ScratchSpace(spark) as scratch, link_graph._cached_graph(
        link_graph._build_transitions(links_df, scratch), scratch
    ) as graph:
        plan = get_physical_plan(
            graph.pass_on(
                table("host string, distrusts boolean, mass double", mass_rows), 0.85
            )
        )
    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )


def test_scores_converge_within_tolerance_on_cycle(table, hosts):
    cycle_df = table("origin string, target string", [("a", "b"), ("b", "a")])
    trust = {
        row.host: row.trust
        for row in compute_host_reputation(cycle_df, hosts("a"), hosts()).collect()
    }
    assert trust == pytest.approx(
        {"a": 1 / (1 - 0.85**2), "b": 0.85 / (1 - 0.85**2)}, abs=1e-3
    )


def test_contributions_below_tolerance_still_propagate_to_hub(table, hosts):
    links_df = table(
        "origin string, target string",
        [link for n in "0123456789" for link in (("seed", n), (n, "hub"))],
    )
    scores = compute_host_reputation(links_df, hosts("seed"), hosts(), tolerance=0.1)
    assert_rows(scores.filter("host = 'hub'").select("trust"), [(0.85**2,)])


def test_warns_when_not_converged_within_max_steps(table, hosts):
    cycle_df = table("origin string, target string", [("a", "b"), ("b", "a")])
    with pytest.warns(RuntimeWarning, match="did not converge in 2 steps"):
        compute_host_reputation(cycle_df, hosts("a"), hosts(), max_steps=2)


def test_extracts_distinct_external_links_and_skips_nofollow(pages):
    html = """<A class=x HREF='//B.test?q'><a href=http://b.test/2><a href="/local"><a href="http://a.test/self">
        <a href="http://c.test" rel="nofollow"><a data-href="http://d.test"><abbr href="http://e.test">"""
    assert_rows(
        extract_host_links(pages([("http://a.test/", html)] * 2 + [(None, html)])),
        [("a.test", "b.test")],
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(
    table, pages, rules, hosts
):
    df = table(
        "url string, html string, host int, verdict int, _host int",
        [("http://a.test/", "", 1, 2, 3)] * 2,
    )
    result = filter_urls(df, rules([]), hosts(), hosts())
    assert_rows(result.select("host", "verdict", "_host"), [("a.test", "allow", 3)] * 2)
    assert filter_urls(pages([]), rules(RULES), hosts(), hosts()).collect() == []
