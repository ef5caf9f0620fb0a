"""Property-based tests that check tokenization, suffix arrays and suffix buckets against their definitions."""

from collections import defaultdict
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.arrays import merge_spans
from tablewright.llm.difference_cover import COVER, PERIOD, SuffixSorter
from tablewright.llm.suffix_array import suffix_array_with_lcp
from tablewright.llm.suffix_buckets import cut_into_pieces
from tablewright.llm.words import TokenizedTexts
from tests.llm.brute_force import words_of

many_examples = settings(max_examples=150)
edge_case_texts = st.lists(st.text("ab\0é😀 \t\n\xa0", max_size=60), max_size=5)
byte_chunks = st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 45, b"a" * 130])
repetitive_bytes = st.lists(byte_chunks, min_size=1, max_size=8).map(b"".join)


@many_examples
@given(edge_case_texts)
def test_tokenizer_counts_and_hashes_whole_words(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [words_of(text) for text in texts]
    assert list(tokenized.counts) == [len(words) for words in expected]
    assert list(tokenized.word_chars()) == [len("".join(words)) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )


@many_examples
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths)
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    assert [
        pos for span in zip(merged_starts, merged_ends) for pos in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@many_examples
@given(st.lists(st.integers(0, 2), max_size=50))
def test_suffix_array_and_lcp_match_brute_force(symbols):
    suffix_array, lcp = suffix_array_with_lcp(np.array(symbols, int))
    assert list(suffix_array) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    assert list(lcp) == [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@many_examples
@given(repetitive_bytes, st.integers(1, 3))
def test_sorts_suffix_subsets_with_long_common_prefixes(text, stride):
    starts = np.arange(0, len(text), stride)
    suffixes = [
        text[start:].ljust(len(text), b"\0")
        for start in starts[SuffixSorter(text).sort(starts)]
    ]
    assert suffixes == sorted(text[start:].ljust(len(text), b"\0") for start in starts)


@many_examples
@given(
    st.lists(repetitive_bytes | st.binary(max_size=90), min_size=1, max_size=4),
    st.integers(8, 30),
)
def test_pieces_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, anchor_length
):
    buckets_by_window = defaultdict(set)
    for text, pieces in zip(
        texts, cut_into_pieces(30, anchor_length, texts)["pieces"].to_pylist()
    ):
        windows = [
            (piece["start"] + i, piece["bucket"])
            for piece in pieces
            for i in range(piece["bytes"] - 29)
        ]
        assert [start for start, _ in windows] == list(range(len(text) - 29))
        for start, bucket in windows:
            buckets_by_window[text[start : start + 30]].add(bucket)
    assert all(len(buckets) == 1 for buckets in buckets_by_window.values())


def test_mean_windows_per_piece_is_about_half_the_anchors_per_window():
    text = np.random.default_rng(0).bytes(200_000)
    [pieces] = cut_into_pieces(400, 128, [text])["pieces"].to_pylist()
    assert 125 < len(text) / len(pieces) < 150
