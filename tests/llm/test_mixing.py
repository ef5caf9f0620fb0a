"""Tests that a corpus mix meets its word-count targets and that its shards are as random as a global shuffle."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import CorpusMix, MixSettings
from tablewright.llm.splitting_tree import (
    allocate_to_shards,
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
)
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.brute_force import capped_targets, words_of

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {
    "large": 1.0,
    "middle": 2.0,
    "small": 2.0,
    "tiny": 5.0,
    None: 1.0,
    "blank": 9.0,
}
SMALL_BLOCKS = MixSettings(block_words=16, shard_blocks=64, min_shards=3)


def big(value):
    return F.lit(value).cast("bigint")


@pytest.fixture(scope="module")
def rows():
    """Return documents with globally unique words, so each output word can be traced back to its origin."""
    rng = random.Random(8)
    sources = (
        ["large"] * 150 + ["middle"] * 40 + ["small"] * 15 + ["tiny"] * 2 + [None] * 20
    )
    texts = [
        " \n".join(f"d{n}w{position}" for position in range(rng.randrange(60)))
        for n in range(len(sources))
    ]
    return [
        *zip(range(len(sources)), texts, sources),
        (900, None, "large"),
        (901, " ", "blank"),
    ]


@pytest.fixture(scope="module")
def weights(table):
    return table("source string, weight double", WEIGHTS.items())


@pytest.fixture(scope="module")
def mix(table, rows, weights):
    return CorpusMix.plan(table(SCHEMA, rows), weights, SMALL_BLOCKS)


def test_sources_meet_capped_targets(mix, rows):
    sizes = Counter()
    sampled_words = Counter()
    usage = mix.usage().collect()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    targets = capped_targets(sizes, WEIGHTS, sizes.total(), 3)
    assert targets["small"] == 3 * sizes["small"] and targets["large"] < sizes["large"]
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(words_of(text))) for doc_id, text, _ in rows
    ]
    for row in usage:
        sampled_words[row.source] += row.taken
        epochs = row.target / max(row.source_size, 1)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_words_are_unique_per_epoch_and_shards_are_balanced(table, mix, rows):
    texts_df = mix.texts(table(SCHEMA, rows))
    chunks = texts_df.collect()
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    shard_sizes = Counter()
    for chunk in chunks:
        assert (
            chunk.text in text_by_id[chunk.doc_id]
            and chunk.position == shard_sizes[chunk.shard]
        )
        assert (
            words_of(chunk.text)
            == words_of(text_by_id[chunk.doc_id])[chunk.first_word :][: chunk.n_words]
        )
        shard_sizes[chunk.shard] += chunk.n_words
    assert set(
        Counter(
            (word, chunk.epoch) for chunk in chunks for word in words_of(chunk.text)
        ).values()
    ) == {1}
    assert len(shard_sizes) > 3 and min(shard_sizes.values()) > 0.9 * max(
        shard_sizes.values()
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(texts_df),
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    table, mix, rows, weights
):
    reordered = CorpusMix.plan(
        table(SCHEMA, rows[::-1]).repartition(3), weights, SMALL_BLOCKS
    )
    reseeded = CorpusMix.plan(
        table(SCHEMA, rows),
        weights,
        MixSettings(block_words=16, shard_blocks=64, min_shards=3, seed=1),
    )
    first, second, third = (
        sorted(plan.pieces.drop("row", "source").collect())
        for plan in (reordered, mix, reseeded)
    )
    assert first == second != third


def test_handles_duplicate_rows_null_ids_long_text_and_column_name_collisions(table):
    rows = [
        *[(None, "one two", "a", "x", 1)] * 2,
        (None, "word " * 100_000, "a", "y", 2),
        (7, "unwanted", "b", "z", 3),
    ]
    docs_df = table(f"{SCHEMA}, shard string, size int", rows)
    weights_df = table("source string, weight int", [("a", 1), ("b", None)])
    mix = CorpusMix.plan(docs_df, weights_df, MixSettings(max_epochs=1, min_shards=2))
    assert_rows(
        mix.usage().select("doc_id", "taken"),
        [(None, 2), (None, 2), (None, 100_000), (7, 0)],
    )
    assert_rows(
        mix.texts(docs_df).groupBy("size").sum("n_words"), [(1, 4), (2, 100_000)]
    )


def test_document_in_two_sources_is_sampled_for_each(table, weights):
    docs_df = table(
        SCHEMA, [(1, "one two three", "middle"), (1, "one two three", "small")] * 2
    )
    texts_df = CorpusMix.plan(docs_df, weights, MixSettings(min_shards=2)).texts(
        docs_df
    )
    assert_rows(
        texts_df.groupBy("source").sum("n_words"), [("middle", 6), ("small", 6)]
    )


def test_empty_input_returns_no_rows(table, weights):
    mix = CorpusMix.plan(table(SCHEMA, []), weights, SMALL_BLOCKS)
    assert mix.usage().collect() == mix.texts(table(SCHEMA, [])).collect() == []


def test_samples_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 3, 2], 20_000
    sample_col = sample_multivariate_hypergeometric(
        F.array(*map(big, counts)), big(10), big(4), F.col("id")
    )
    outcome_counts = spark.range(trials).groupBy(sample_col).count().collect()
    assert len(outcome_counts) == 11
    for outcome, observed in outcome_counts:
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(10, 4)
        )
        assert abs(observed - expected) < 4 * math.sqrt(expected)


def test_samples_from_large_population_have_expected_mean_and_stddev(spark):
    samples = (
        spark.range(400)
        .select(
            sample_hypergeometric(big(10**12), big(10**6), big(10**10), F.col("id"))
        )
        .toPandas()
    )
    assert samples.mean().item() == pytest.approx(
        10_000, abs=20
    ) and samples.std().item() == pytest.approx(99.5, rel=0.15)


def test_allocation_assigns_each_block_once_to_equal_sized_shards(table):
    quotas = {"a": 9_000, "b": 2_999, "c": 1, "d": 0}
    allocation = allocate_to_shards(
        table("source string, blocks int", quotas.items()), 300, seed=1
    ).toPandas()
    for source, ranges in allocation.groupby("source"):
        blocks = sorted(
            block
            for start, n in zip(ranges["first"], ranges.blocks)
            for block in range(start, start + n)
        )
        assert blocks == list(range(quotas[source]))
    assert allocation.groupby("shard").blocks.sum().to_dict() == dict.fromkeys(
        range(300), 40
    )
    assert np.std(allocation.blocks[allocation.source == "a"]) == pytest.approx(
        math.sqrt(40 * 0.75 * 0.25), rel=0.15
    )


def test_shards_stay_balanced_when_sources_span_multiple_trees(spark):
    quotas_df = spark.range(3_000).selectExpr(
        "string(id) AS source", "1 + id % 3 AS blocks"
    )
    allocation = allocate_to_shards(
        quotas_df, 12, seed=1, sources_per_tree=4
    ).toPandas()
    ranges = zip(allocation.source, allocation["first"], allocation.blocks)
    blocks = sorted(
        (int(source), block)
        for source, start, n in ranges
        for block in range(start, start + n)
    )
    assert blocks == [
        (source, block) for source in range(3_000) for block in range(1 + source % 3)
    ]
    assert allocation.groupby("shard").blocks.sum().to_dict() == pytest.approx(
        dict.fromkeys(range(12), 500), rel=0.1
    )
