"""Tests that detected periodic runs match a brute-force search over every period."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import tandem_repeats
from tablewright.llm.periodic_runs import RunThresholds, collapse_periodic_runs
from tests.helpers import assert_rows, get_physical_plan
from tests.llm import brute_force


def find_all_runs(symbols):
    return list(
        zip(
            *(
                field.tolist()
                for field in tandem_repeats.find_runs(np.array(symbols, np.int64))
            )
        )
    )


def fibonacci_word(length):
    """Return a Fibonacci word, which has close to the maximum number of runs for its length."""
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=400)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 2), max_size=6), st.integers(1, 5)),
        max_size=6,
    )
)
def test_every_run_is_found_once_with_its_smallest_period(segments):
    symbols = [
        symbol for pattern, repetitions in segments for symbol in pattern * repetitions
    ]
    assert find_all_runs(symbols) == brute_force.find_periodic_runs(symbols, 2, 2)


def test_runs_are_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(tandem_repeats, "TESTS_AT_ONCE", 50)
    assert find_all_runs(fibonacci_word(900)) == brute_force.find_periodic_runs(
        fibonacci_word(900), 2, 2
    )


def test_collapsed_documents_match_brute_force(documents):
    rng = random.Random(2)
    texts = [
        *(
            "a " * 5,
            "a " * 6,
            "a b " * 3 + "a",
            "a b " * 4,
            "a A " * 3,
            "é\té\né\x0bé\x0cé\r é",
            "a\xa0" * 9,
        ),
        ("la " * 7 + "end ") * 5,
        "x " * 6 + "y x " * 4,
        *("half of it", "half of it") * 4,
        *(None, "", " \n ", "\0 " * 8),
        *(" ".join(rng.choices("ab", [5, 1], k=80)) for _ in range(40)),
    ]
    result = collapse_periodic_runs(documents(texts).coalesce(1))
    for row in result.collect():
        words = brute_force.words_of(row.text)
        runs = brute_force.find_periodic_runs(words)
        assert ([tuple(run) for run in row.runs], row.collapsed_text) == (
            runs,
            brute_force.collapse_runs(words, runs),
        )
        assert (row.n_words, row.n_dropped) == (
            len(words),
            len(words) - len(brute_force.words_of(row.collapsed_text)),
        )
    assert "Exchange" not in get_physical_plan(result)


def test_long_texts_are_not_truncated(documents, prose):
    prefix, pattern = prose(100_000), prose(30_000)
    result = collapse_periodic_runs(
        documents([" ".join([prefix, *[pattern] * 4]), "go " * 300_000])
    )
    assert_rows(
        result.selectExpr("doc_id", "inline(runs)"),
        [(0, 100_000, 120_000, 30_000), (1, 0, 300_000, 1)],
    )
    assert_rows(result.select("collapsed_text"), [(f"{prefix} {pattern}",), ("go",)])


def test_handles_custom_thresholds_duplicate_rows_and_column_name_collisions(table):
    docs_df = table(
        "doc_id bigint, `the.text` string, runs string, N_WORDS int",
        [(None, "so so good", "x", 1)] * 2,
    )
    result = collapse_periodic_runs(
        docs_df, RunThresholds(min_words=2, min_rounds=2), "the.text"
    )
    assert_rows(
        result.select("doc_id", "n_words", "collapsed_text"), [(None, 3, "so good")] * 2
    )


def test_empty_input_returns_no_rows(documents):
    assert collapse_periodic_runs(documents([])).collect() == []


def test_rejects_min_rounds_below_two():
    with pytest.raises(ValueError, match="at least twice"):
        RunThresholds(min_rounds=1)
