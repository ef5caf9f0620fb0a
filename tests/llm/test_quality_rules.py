"""Tests that the repetition metrics used by the quality rules match brute force."""

import random

import pytest

from tablewright.llm.quality_rules import QualityRules, apply_quality_rules
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.brute_force import (
    longest_repeat,
    count_words_in_repeated_ngrams,
    words_of,
)


def measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    repeats = (
        count_words_in_repeated_ngrams(words, 8),
        count_words_in_repeated_ngrams(words, 4),
        longest_repeat(words, 4),
    )
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        *repeats,
    )


def test_metrics_match_brute_force(documents):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "A ", "é#\n", "a\xa0b\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [None, "", " \n \n", "x " * 9, "x " * 8, "a\na\n a\na\r\n", "<|>\0😀"]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_covered_words",
        "longest_repeat",
    ]
    metrics_df = apply_quality_rules(documents(texts)).select("doc_id", *columns)
    assert_rows(
        metrics_df, [(doc_id, *measures(text)) for doc_id, text in enumerate(texts)]
    )


def test_each_rule_rejects_independently(documents, prose):
    phrase = prose(5)
    sentence = prose(15)
    passage = prose(251)
    expected = {
        prose(19): (True, False),
        prose(20): (False, True),
        f"{sentence} {prose(70)} {sentence}": (False, True),
        f"{sentence} {prose(69)} {sentence}": (True, False),
        " ".join(f"{phrase} {prose(2)}" for _ in range(10)): (False, False),
        f"{passage} {prose(3000)} {passage}": (False, False),
    }
    result = apply_quality_rules(documents(expected)).select(
        "text", "base_failed", "kept"
    )
    assert_rows(result, [(text, *flags) for text, flags in expected.items()])


def test_long_texts_are_not_truncated(documents, prose):
    repeated_phrase = prose(12)
    result = apply_quality_rules(
        documents(
            [f"{repeated_phrase} {prose(200_000)} {repeated_phrase}", "la " * 200_000]
        )
    )
    assert_rows(
        result.select("n_repeat_words", "longest_repeat"),
        [(24, 12), (200_000, 199_999)],
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table, prose):
    schema = "doc_id bigint, text string, N_WORDS string, kept string, `a.b` int"
    df = table(schema, [(None, prose(30), "x", "y", 1)] * 2)
    assert_rows(
        apply_quality_rules(df).select("doc_id", "n_words", "kept", "`a.b`"),
        [(None, 30, True, 1)] * 2,
    )


def test_empty_input_returns_no_rows(documents):
    assert apply_quality_rules(documents([])).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(documents):
    plan = get_physical_plan(apply_quality_rules(documents(["text"])).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_rejects_min_repeat_words_above_window_size():
    with pytest.raises(ValueError, match="min_repeat_words"):
        QualityRules(min_repeat_words=9)
