"""Tests that the factorization machine matches its definition and the classifier is accurate on held-out documents."""

import itertools
import random

import numpy as np
import pytest

from tablewright.llm.factorization_machine import FactorizationMachine, SparseRows
from tablewright.llm.quality_classifier import QualityClassifier
from tablewright.llm.quality_features import extract_document_features
from tests.helpers import assert_rows

SCHEMA = "doc_id bigint, text string, topic string, quality int"
ROWS = SparseRows(
    np.array([0, 1, 5, 8]), np.array([2, 0, 1, 3, 5, 5, 4, 0]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(0).normal(0, 0.5, (4, 6))


@pytest.fixture(scope="module")
def corpus(table):
    """Return documents labeled positive when their vocabulary matches their topic, so neither is predictive alone."""
    rng, rows = random.Random(10), []
    for doc_id in range(1_200):
        topic, word_prefix = rng.choices(["sea", "sky"], k=2)
        text = " ".join(f"{word_prefix}{rng.randrange(30)}" for _ in range(25))
        rows.append((doc_id, text, topic, int(topic == word_prefix)))
    return table(SCHEMA, rows)


@pytest.fixture(scope="module")
def classifier(corpus):
    return QualityClassifier.fit(
        corpus,
        corpus.filter("doc_id < 900"),
        metadata_columns=["topic"],
        max_examples=700,
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    for row, probability in enumerate(
        FactorizationMachine(PARAMETERS).probabilities(ROWS)
    ):
        entries = range(ROWS.offsets[row], ROWS.offsets[row + 1])
        terms = [
            PARAMETERS[:, ROWS.features[entry]] * ROWS.values[entry]
            for entry in entries
        ]
        logit = sum(term[0] for term in terms) + sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-logit)))


def test_document_scores_match_explicit_pairwise_sum(corpus):
    model = QualityClassifier.fit(corpus, corpus, max_examples=200)
    for row in model.score(corpus.filter("doc_id < 10")).collect():
        _, features, values = extract_document_features([row.text.encode()], [])
        terms = (model.machine.parameters[:, features] * values).T.astype(float)
        logit = terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in itertools.combinations(terms, 2)
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-5)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def log_loss(parameters):
        return -np.log(
            np.abs(1 - labels - FactorizationMachine(parameters).probabilities(ROWS))
        ).mean()

    perturbations = 1e-6 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    expected = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(
        FactorizationMachine(PARAMETERS).gradient(ROWS, labels).ravel(),
        expected,
        atol=1e-7,
    )


def test_learns_interaction_between_words_and_metadata(corpus, classifier):
    held_out = classifier.score(corpus.filter("doc_id >= 900")).toPandas()
    assert ((held_out.score > 0.5) == held_out.quality).mean() > 0.98


def test_model_is_independent_of_partitioning_and_round_trips_through_save(
    spark, corpus, classifier, tmp_path
):
    repartitioned_df = corpus.repartition(5)
    labels_df = repartitioned_df.filter("doc_id < 900")
    model = QualityClassifier.fit(
        repartitioned_df, labels_df, metadata_columns=["topic"], max_examples=700
    )
    model.save(spark, str(tmp_path))
    assert_rows(
        QualityClassifier.load(spark, str(tmp_path)).score(corpus),
        classifier.score(corpus).collect(),
    )


def test_edge_case_rows_are_scored_and_long_texts_are_not_truncated(table, classifier):
    sea_text, sky_text = (
        " ".join(f"{word_prefix}{i}" for i in range(25)) + " "
        for word_prefix in ("sea", "sky")
    )
    rows = [
        (None, None, "x"),
        ("", None, "x"),
        *[(sea_text, "sea", "x")] * 2,
        (sea_text * 400 + sky_text * 10_000, "sea", "x"),
    ]
    scored_df = classifier.score(table("text string, topic string, score string", rows))
    null_score, empty_score, sea_score, duplicate_score, long_score = (
        row.score for row in scored_df.collect()
    )
    assert (
        0 <= null_score == empty_score <= 1
        and sea_score == duplicate_score > 0.5 > long_score
    )


def test_handles_null_duplicate_and_conflicting_labels(table):
    rows = [(1, "a", 1), (1, "a", 0), (2, None, 0), (3, "b", None), (None, "a", 1)]
    df = table("doc_id bigint, text string, quality int", rows)
    scores = {
        row.text: row.score for row in QualityClassifier.fit(df, df).score(df).collect()
    }
    assert scores["a"] == pytest.approx(0.5, abs=0.05) and scores[None] < 0.1


def test_handles_empty_labels_and_empty_input(table, corpus):
    untrained_model = QualityClassifier.fit(corpus, table(SCHEMA, []))
    assert_rows(untrained_model.score(corpus).select("score").distinct(), [(0.5,)])
    assert untrained_model.score(table(SCHEMA, [])).collect() == []
