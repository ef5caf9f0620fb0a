"""Tests that a line is removed if and only if it appears on enough distinct sites."""

import random

import pytest

from tablewright.llm.line_dedup import remove_cross_site_lines
from tests.helpers import assert_rows
from tests.llm.brute_force import without_cross_site_lines

SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_removed_lines_match_brute_force(request, table, joins):
    request.getfixturevalue(joins)
    rng = random.Random(3)
    lines = [
        "",
        "  ",
        *(f"{pad}line é{i}{pad}" for i in range(150) for pad in ("", " \r")),
    ]
    rows = [
        (
            "\n".join(rng.choices(lines, k=rng.randrange(8))),
            rng.choice([None, *"abcdefg"]),
        )
        for _ in range(150)
    ]
    rows += [(None, "a"), ("", None), *[("only here\nonly here", "a")] * 20]
    doc_rows = [(rng.choice([None, 1, 2]), *row) for row in rows]
    result = remove_cross_site_lines(table(SCHEMA, doc_rows), min_sites=4).select(
        "doc_id", "text", "source", "kept_text"
    )
    assert_rows(
        result,
        [
            (*row, kept_text)
            for row, kept_text in zip(doc_rows, without_cross_site_lines(rows, 4))
        ],
    )


def test_min_sites_threshold_is_exact_despite_sketch_error(table):
    site_counts = [50, *range(480, 520), 1000]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(1000)
    ]
    result = remove_cross_site_lines(
        table(SCHEMA, rows), min_sites=500, sketch_precision=7
    )
    assert result.filter("doc_id = 0").first().kept_text == "\n".join(
        f"on {n} sites" for n in site_counts if n < 500
    )


def test_handles_long_text_and_column_name_collisions(table):
    unique_lines = [f"own {i}" for i in range(50_000)]
    rows = [
        (1, "\nshared\n".join(unique_lines), "a", "x", 5, 6),
        (2, "shared", "b", "y", 7, 8),
    ]
    result = remove_cross_site_lines(
        table(f"{SCHEMA}, n_lines string, _found int, _id_hash int", rows), min_sites=2
    )
    expected = [(99_999, 49_999, "\n".join(unique_lines), 5, 6), (1, 1, "", 7, 8)]
    assert_rows(
        result.select("n_lines", "n_removed", "kept_text", "_found", "_id_hash"),
        expected,
    )


def test_empty_input_returns_no_rows(table):
    assert remove_cross_site_lines(table(SCHEMA, [])).collect() == []
