"""Tests that substring deduplication matches brute force."""

import random

import pytest

from tablewright.llm import substring_dedup
from tablewright.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import assert_rows
from tests.llm.brute_force import find_repeated_passages, without_repeated_substrings


def assert_matches_brute_force(result, texts, min_length):
    actual = [
        ([tuple(span) for span in row.spans], row.kept_bytes)
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == without_repeated_substrings(texts, min_length)


def test_removes_repeats_at_min_length_within_and_across_documents(documents, prose):
    at_limit = prose(40)[:400]
    below_limit = prose(40)[:399]
    split_text = prose(40)[:400]
    repeated_text = prose(60)
    texts = [
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (at_limit, below_limit)
            for delimiter in "[]"
        ),
        *(split_text[:200], split_text[200:], split_text),
        f"{repeated_text} {prose(30_000)} {repeated_text}",
        *("a" * 400, "b" * 401, "né " * 3000, "\0" * 500),
        *(f"é{at_limit}", f"ǩ{at_limit}"),
        *(None, ""),
    ]
    result = remove_repeated_substrings(documents(texts).coalesce(1))
    assert_matches_brute_force(result, texts, 400)
    assert_rows(
        result.filter("startswith(text, 'é')").select("kept_text"), [("\ufffd",)]
    )


def test_oversized_buckets_are_split_without_missing_repeats(
    documents, prose, monkeypatch
):
    rng = random.Random(4)
    original = prose(25)
    anchor_lengths = []
    edit_positions = [rng.randrange(len(original)) for _ in range(200)]
    texts = [
        f"{original[:pos]}{rng.choice('XYZ')}{original[pos:]}" for pos in edit_positions
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(30)]
    original_fn = substring_dedup._pieces_of_shared_buckets

    def record_anchor_length(texts, windows, anchor_length, scratch):
        anchor_lengths.append(anchor_length)
        return original_fn(texts, windows, anchor_length, scratch)

    monkeypatch.setattr(
        substring_dedup, "_pieces_of_shared_buckets", record_anchor_length
    )
    assert_matches_brute_force(
        remove_repeated_substrings(documents(texts), 50, max_bucket_bytes=200),
        texts,
        50,
    )
    assert anchor_lengths == [16, 48, 50]


def test_repeated_passages_are_reported_regardless_of_whitespace(documents, prose):
    rng = random.Random(5)
    at_limit = prose(12)
    below_limit = prose(11)
    texts = [
        f"{prose(9)} {at_limit} {prose(3)} {below_limit}",
        f"{below_limit} x {at_limit}".replace(" ", " \n"),
        None,
        "",
    ]
    texts += [" ".join(rng.choices("ab", [5, 1], k=80)) for _ in range(30)]
    result = remove_repeated_substrings(
        documents(texts), max_bucket_bytes=600, passage_words=12
    ).orderBy("doc_id")
    expected = find_repeated_passages(texts, 12)
    assert expected[:2] == [[(9, 21)], [(12, 24)]]
    assert [
        list(map(tuple, row.passages))
        for row in result.filter("size(spans) = 0").collect()
    ] == expected


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    table, prose, without_broadcasts
):
    duplicate_text, unique_text = prose(5), prose(5)
    rows = [
        (None, duplicate_text, "x", 1),
        (None, duplicate_text, "x", 1),
        (None, unique_text, "y", 2),
    ]
    result = remove_repeated_substrings(
        table("doc_id bigint, text string, spans string, data int", rows), 20
    )
    assert_rows(
        result.select("kept_text", "data"), [("", 1), ("", 1), (unique_text, 2)]
    )


def test_duplicate_ids_do_not_increase_intermediate_row_count(
    table, prose, monkeypatch
):
    text = prose(80)
    run_counts = []
    original_fn = substring_dedup._spans

    def record_run_count(runs_df, width):
        run_counts.append(runs_df.count())
        return original_fn(runs_df, width)

    monkeypatch.setattr(substring_dedup, "_spans", record_run_count)
    for doc_ids in (range(300), [1] * 300):
        result = remove_repeated_substrings(
            table("doc_id bigint, text string", [(doc_id, text) for doc_id in doc_ids])
        )
        assert_rows(result.select("kept_text"), [("",)] * 300)
    assert run_counts[0] == run_counts[1] < 300 * 20


def test_empty_input_returns_no_rows(documents):
    assert remove_repeated_substrings(documents([])).collect() == []


def test_rejects_min_length_below_anchor_length(documents):
    with pytest.raises(ValueError, match="at least 8 bytes"):
        remove_repeated_substrings(documents([]), 7)
