"""Tests that benchmark overlap detection matches brute force and reports spans in the original text."""

import random

import pytest

from tablewright.llm.decontamination import find_benchmark_overlap
from tablewright.sources.scratch import pin
from tests.helpers import assert_rows, get_physical_plan
from tests.llm.brute_force import benchmark_hits

# Synthetic benchmark question.
QUESTION = "Which of the seven moons of Zorblax rises first in the long winter"


@pytest.fixture
def items(table):
    return lambda rows: table("item_id bigint, text string", rows)


@pytest.mark.parametrize("width", [1, 4, 7])
def test_hits_match_brute_force(documents, items, width):
    rng = random.Random(2)

    def generate_text(max_words):
        fragments = ["a ", "A,", "b\n", "É ", "é_", "7 ", "a"]
        return "".join(rng.choices(fragments, k=rng.randrange(4, max_words)))

    benchmark = [(item_id, generate_text(14)) for item_id in range(5, 13)]
    benchmark += [(9, "B 7"), (None, "7 7 7"), (20, None), (21, " ?! ")]
    texts = [*(generate_text(60) for _ in range(200)), None, "", "...", "a b", "7 a"]
    result = find_benchmark_overlap(documents(texts), items(benchmark), width)
    expected = [
        (doc_id, *hits, hits[1] > 0)
        for doc_id, hits in enumerate(benchmark_hits(texts, benchmark, width))
    ]
    assert_rows(
        result.select("doc_id", "n_words", "n_hit", "items", "contaminated"), expected
    )


def test_span_offsets_refer_to_original_text(documents, items, prose):
    reformatted = QUESTION.upper().replace(" ", " --\n")
    texts = [
        f"😀 né {prose(100_000)} {reformatted}? Né. {QUESTION}",
        QUESTION,
        f"x{QUESTION[:-16]}",
    ]
    rows = find_benchmark_overlap(
        documents(texts).coalesce(1), items([(1, QUESTION)])
    ).collect()
    passages = [[row.text[span.start : span.end] for span in row.spans] for row in rows]
    assert passages == [[reformatted, QUESTION], [QUESTION], []]


def test_ngrams_do_not_span_question_and_answer_columns(documents, table):
    benchmark = table(
        "name string, question string, answer string", [("q1", "one two", "three four")]
    )
    result = find_benchmark_overlap(
        documents(["two three", "Three, four!"]),
        benchmark,
        2,
        item_column="name",
        item_text_columns=["question", "answer"],
    )
    assert_rows(result.select("doc_id", "items"), [(0, []), (1, ["q1"])])


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(table, items):
    docs = table(
        "doc_id bigint, text string, items int, Spans int", [(None, QUESTION, 1, 2)] * 2
    )
    result = find_benchmark_overlap(docs, items([(1, QUESTION)] * 2))
    assert_rows(result.select("doc_id", "n_hit", "items"), [(None, 13, ["1"])] * 2)
    assert "Exchange" not in get_physical_plan(result)


def test_preserves_extra_columns_on_duplicate_rows(table, items):
    docs = table(
        "text string, _digest int, _spans int",
        [(f"So: {QUESTION}?", 1, 2)] * 3 + [(None, 3, 4)],
    )
    result = find_benchmark_overlap(docs, items([(1, QUESTION)]))
    assert result.columns == [
        *docs.columns,
        "n_words",
        "n_hit",
        "spans",
        "items",
        "contaminated",
    ]
    expected = [(1, 2, 13, [4], ["1"])] * 3 + [(3, 4, 0, [], [])]
    assert_rows(
        result.select("_digest", "_spans", "n_hit", "spans.start", "items"), expected
    )


def test_million_word_benchmark_uses_single_scan(spark, documents, items, prose):
    rng = random.Random(8)
    vocabulary = prose(30_000).split()
    benchmark = [rng.choices(vocabulary, k=100) for _ in range(10_000)]
    texts = [
        " ".join(
            [*benchmark[0][:9], "|so|", *benchmark[5_000][40:52], *benchmark[-1][-10:]]
        ),
        " ".join(reversed(benchmark[7])),
    ]
    docs = pin(documents(texts))
    result = find_benchmark_overlap(docs, items(enumerate(map(" ".join, benchmark))))
    assert (
        result.inputFiles() == docs.inputFiles()
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert_rows(
        result.select("doc_id", "n_hit", "items"),
        [(0, 22, ["5000", "9999"]), (1, 0, [])],
    )


def test_raises_when_benchmark_exceeds_size_limit(documents, items):
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_benchmark_overlap(
            documents([]), items([(1, QUESTION)]), max_benchmark_bytes=20
        )


def test_handles_empty_inputs(documents, items):
    assert find_benchmark_overlap(documents([]), items([(1, QUESTION)])).collect() == []
    empty_benchmark_result = find_benchmark_overlap(documents([QUESTION]), items([]))
    assert_rows(empty_benchmark_result.select("n_words", "contaminated"), [(13, False)])
