"""Tests that sketches have their theoretical properties and that near-duplicate groups match brute force."""

import random

import numpy as np
import pytest

from tablewright.llm import near_dedup, near_families, setsketch
from tablewright.llm.components import connected_components
from tablewright.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tablewright.llm.shingles import SimilaritySettings
from tablewright.sources.scratch import ScratchSpace
from tests.helpers import assert_rows
from tests.llm import brute_force


def build_sketches(sets):
    return setsketch.sketch_sets(
        np.concatenate(list(sets)), np.cumsum([0, *map(len, sets)])
    )


def apply_random_edits(text, num_edits, rng):
    """Return the text with random words replaced, deleted or duplicated."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [words[pos]] * 2, [f"new{rng.randrange(3)}"]]
        )
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    sets = [elements[:60_000], elements[50_000:], elements, elements[:1], elements[:0]]
    first, second, union, single, empty = build_sketches(sets)
    assert (setsketch.merge(first, second) == union).all() and (
        setsketch.merge(union, single) == union
    ).all()
    assert single.all() and not empty.any()


@pytest.mark.parametrize(
    ("own", "shared", "other"), [(15, 170, 15), (0, 85, 15), (300, 300, 400), (1, 8, 1)]
)
def test_likelihood_estimate_is_unbiased_and_as_precise_as_minhash(own, shared, other):
    elements = np.random.default_rng(1).integers(
        0, 2**64, (400, own + shared + other), np.uint64
    )
    first = elements[:, : own + shared]
    second = elements[:, own:]
    sizes = [np.full(len(elements), sets.shape[1]) for sets in (first, second)]
    estimates = setsketch.JointLikelihood(
        build_sketches(first), build_sketches(second), *sizes
    ).estimate()
    jaccard = shared / elements.shape[1]
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    assert estimates.std() <= 1.1 * np.sqrt(
        jaccard * (1 - jaccard) / setsketch.NUM_REGISTERS
    )


@pytest.mark.parametrize(
    ("width", "threshold", "crowded_bucket"), [(3, "0.85", 16), (5, "0.8", 1)]
)
def test_groups_match_brute_force(table, prose, width, threshold, crowded_bucket):
    rng = random.Random(5)
    original = prose(120)
    passage = prose(80)
    edit_chain = [prose(100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *(apply_random_edits(original, rng.randrange(1, 9), rng) for _ in range(150)),
        *(f"{passage} {prose(rng.randrange(1, 30))}" for _ in range(60)),
        *edit_chain,
        *[prose(40)] * 30,
        *(
            None,
            None,
            "",
            " \n",
            "One",
            "one ",
            "one two",
            "É",
            "é",
            "la " * 50,
            "la " * 70,
        ),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    similarity = SimilaritySettings(width, float(threshold))
    groups = find_near_duplicate_groups(
        table("doc_id bigint, text string", rows),
        similarity,
        crowded_bucket=crowded_bucket,
    )
    assert_rows(groups, brute_force.near_duplicate_groups(rows, width, threshold))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(table, prose):
    words = prose(100).split()
    other_words = prose(100).split()
    prefix = prose(40_000)
    texts = [words, words[:85], other_words, other_words[:84]]
    texts += [[prefix, prose(20_000)], [prefix, prose(20_000)], [prefix], [prefix, "x"]]
    rows = [
        *enumerate(map(" ".join, texts)),
        (None, " ".join(words)),
        (None, "alone"),
        (6, prefix),
        (6, "apart"),
    ]
    groups = find_near_duplicate_groups(
        table("doc_id bigint, text string", rows), SimilaritySettings(1, 0.85)
    )
    assert_rows(groups, brute_force.near_duplicate_groups(rows, 1, "0.85"))


def test_keeps_one_row_per_group_and_preserves_columns(
    table, prose, without_broadcasts
):
    text, other_text = prose(100), prose(100)
    rows = [
        (3, text, 1, 1),
        (3, text, 1, 1),
        (4, f"{text} more", 2, 2),
        (None, text, 3, 3),
    ]
    rows += [(None, other_text, 4, 4), (5, None, 5, 5)]
    deduplicated_df = drop_near_duplicates(
        table("doc_id bigint, text string, node int, _is_first int", rows)
    )
    assert_rows(deduplicated_df, [rows[0], rows[4], rows[5]])


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


@pytest.fixture
def rows_compared(monkeypatch):
    """Record the number of candidate pairs generated and the number of rows assigned to family tiles."""
    counts = []
    pair_fn = near_dedup._beside_other
    tile_fn = near_families._in_tiles

    def record_count(df):
        counts.append(df.count())
        return df

    monkeypatch.setattr(
        near_dedup,
        "_beside_other",
        lambda *args, **kwargs: record_count(pair_fn(*args, **kwargs)),
    )
    monkeypatch.setattr(
        near_families, "_in_tiles", lambda *args: record_count(tile_fn(*args))
    )
    return counts


def get_family_components(table, texts, similarity):
    sizes = [
        len(brute_force.shingle_set(text, similarity.shingle_words)) for text in texts
    ]
    rows = [(node, 0, node, sizes[node], text) for node, text in enumerate(texts)]
    family_df = table(
        "node bigint, family bigint, component bigint, size bigint, text string", rows
    )
    with ScratchSpace(family_df.sparkSession) as scratch:
        edges_df = near_families.find_links_within_families(
            family_df, similarity, scratch
        )
        return dict(connected_components(edges_df, scratch).collect())


def test_texts_sharing_only_a_passage_are_not_compared(table, prose, rows_compared):
    passage = prose(100)
    assert (
        get_family_components(
            table,
            [f"{passage} {prose(12)}" for _ in range(300)],
            SimilaritySettings(1, 0.85),
        )
        == {}
    )
    assert rows_compared == [0]


@pytest.mark.parametrize(
    "block_weight",
    [near_families.BLOCK_WEIGHT, 2_000, 150],
    ids=["whole", "tiles", "cells"],
)
def test_family_components_match_brute_force_regardless_of_partitioning(
    table, prose, monkeypatch, without_broadcasts, block_weight
):
    monkeypatch.setattr(near_families, "BLOCK_WEIGHT", block_weight)
    rng, original = random.Random(11), prose(60)
    variants = [
        original,
        prose(60),
        *(apply_random_edits(original, rng.randrange(3, 12), rng) for _ in range(40)),
    ]
    texts = [
        apply_random_edits(rng.choice(variants), rng.randrange(5), rng)
        for _ in range(200)
    ]
    groups = brute_force.near_duplicate_groups(list(enumerate(texts)), 2, "0.8")
    expected = {node: group_id for node, _, group_id, is_kept in groups if not is_kept}
    assert len(set(expected.values())) > 15
    assert get_family_components(table, texts, SimilaritySettings(2, 0.8)) == expected


def test_rows_compared_scale_linearly_for_family_just_below_threshold(
    documents, prose, rows_compared
):
    rng = random.Random(12)
    words = prose(200).split()
    totals = []
    for size in (200, 800):
        edits_per_doc = [rng.sample(range(200), 4) for _ in range(size)]
        texts = [
            " ".join(prose(1) if i in edits else word for i, word in enumerate(words))
            for edits in edits_per_doc
        ]
        groups = find_near_duplicate_groups(
            documents(texts), SimilaritySettings(3, 0.85)
        )
        assert_rows(
            groups, brute_force.near_duplicate_groups(list(enumerate(texts)), 3, "0.85")
        )
        totals.append(sum(rows_compared) - sum(totals))
    assert totals[1] < 4.5 * totals[0] < 4_000


def test_connected_components_of_shuffled_chain_and_star_graphs(spark, table):
    chain = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (70, 70),
    ]
    with ScratchSpace(spark) as scratch:
        components = connected_components(table("a int, b int", edges), scratch)
        expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
            [*range(101, 400), 900], 100
        )
        assert_rows(components, expected.items())
