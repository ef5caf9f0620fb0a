"""Fixtures for building corpus tables. All texts, pages and hosts in these tests are synthetic."""

from __future__ import annotations

import random

import pytest

from tablewright.operators import joins


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a documents DataFrame from texts, with sequential ids starting at 0."""
    return lambda texts: table("doc_id bigint, text string", enumerate(texts))


@pytest.fixture(scope="session")
def pages(table):
    """Return a factory that builds a pages DataFrame from (url, html) pairs, with sequential ids starting at 0."""
    return lambda rows: table(
        "page_id bigint, url string, html string",
        [(n, *row) for n, row in enumerate(rows)],
    )


@pytest.fixture
def prose():
    """Return a factory that generates a text of ``n_words`` random words, each unlikely to occur anywhere else."""
    rng = random.Random(7)
    return lambda n_words: " ".join(f"w{rng.getrandbits(40):x}" for _ in range(n_words))


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    monkeypatch.setattr(joins, "fits_broadcast", lambda df: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
