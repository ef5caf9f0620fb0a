"""Tests for the built-in jobs and the corpus pipeline, run on sample tables with injected nulls."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.llm import queries, queries_sql
from tablewright.llm.__main__ import main
from tablewright.llm.warc_format import sha1_base32
from tablewright.sources.scratch import pin
from tests.helpers import assert_rows
from tests.llm import brute_force

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tables(sample_dir):
    """Return the sample tables by name, with nulls injected into every non-key column."""

    def load_with_nulls(name):
        arrow_table = pq.read_table(f"{sample_dir}/{name}.parquet")
        rows = arrow_table.to_pylist()
        for offset, column in enumerate(arrow_table.column_names[1:]):
            for row in rows[offset::19]:
                row[column] = None
        return pa.Table.from_pylist(rows, arrow_table.schema)

    return {
        name: load_with_nulls(name)
        for name in ("documents", "pages", "benchmark", "labels", "embeddings")
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def columns(arrow_table, *names):
    return list(zip(*(arrow_table[name].to_pylist() for name in names)))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (
            queries.documents_without_boilerplate,
            queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        ),
        (queries.close_copy_groups, queries_sql.CLOSE_COPY_GROUPS),
    ],
    ids=["benchmark", "lines", "copies"],
)
def test_jobs_match_reference_sql(spark, tables, data_dir, job, sql):
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(sql))
    result = job(spark, data_dir)
    assert result.columns == expected.column_names
    assert_rows(result, columns(expected, *expected.column_names))


def test_page_texts_extracts_article_text(spark, tables, data_dir):
    expected = []
    for page_id, url, markup in columns(tables["pages"], "page_id", "url", "html"):
        article = "".join(
            re.findall("<article>(.*)</article>", markup or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir).drop("n_template_blocks"), expected)


def test_page_texts_uses_per_host_block_frequency_without_semantic_markup(
    spark, pages, tmp_path
):
    rng, pages_by_host = random.Random(1), {}
    for host, n_pages in (
        ("a.test", 3),
        ("b.test", 9),
        ("c.test", 40),
        ("d.test", 260),
    ):
        shared_blocks = [
            [f"Part {tenths}" for tenths in range(11) if rng.random() < tenths / 10]
            for _ in range(n_pages)
        ]
        pages_by_host[host] = [
            [f"Story {n}", *blocks] for n, blocks in enumerate(shared_blocks)
        ]
    rows, expected = [], []
    for host, host_pages in pages_by_host.items():
        counts = Counter(block for blocks in host_pages for block in blocks)
        template = {
            block
            for block, count in counts.items()
            if count >= max(4, min(len(host_pages) / 2, 100))
        }
        rows += [
            (f"http://{host}/", "".join(f"<div>{block}</div>" for block in blocks))
            for blocks in host_pages
        ]
        expected += [
            " ".join(block for block in blocks if block not in template)
            for blocks in host_pages
        ]
    pages(rows).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(
        queries.page_texts(spark, str(tmp_path)).select("page_id", "text"),
        enumerate(expected),
    )


def test_url_verdicts_on_linked_pages_match_brute_force_pagerank(
    spark, pages, tmp_path
):
    rng = random.Random(2)
    hosts = ["a.org", *(f"h{n}.test" for n in range(12)), "casino.test"]
    links = {
        (hosts[a], hosts[b])
        for a, b in (sorted(rng.sample(range(14), 2)) for _ in range(30))
    }
    html_bodies = [
        "".join(f'<a href="//{dst}">' for src, dst in links if src == host)
        for host in hosts
    ]
    pages(zip((f"http://{host}/" for host in hosts), html_bodies)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    trust = brute_force.personalized_pagerank(links, {hosts[0]}, 0.85, 14)
    distrust = brute_force.personalized_pagerank(
        {link[::-1] for link in links}, {hosts[-1]}, 0.85, 14
    )
    verdicts = [
        "block" if distrust[host] > max(0.05, trust[host]) else "allow"
        for host in hosts
    ]
    assert 2 < verdicts.count("block") < 12
    expected = [
        (host, float(trust[host]), float(distrust[host]), verdict)
        for host, verdict in zip(hosts, verdicts)
    ]
    assert_rows(
        queries.url_verdicts(spark, str(tmp_path)).select(
            "host", "trust", "distrust", "verdict"
        ),
        expected,
    )


def test_url_verdicts(spark, tables, data_dir):
    expected = []
    for page_id, url in columns(tables["pages"], "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url or "://").groups()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule[0]}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule[1])]
        is_spam = any(
            word in queries.BLOCKED_HOST_WORDS for word in re.split("[.-]", host)
        )
        domain, prefix, verdict = max(
            matching_rules,
            key=lambda rule: len(rule[0] + rule[1]),
            default=("", "", None),
        )
        expected.append(
            (
                page_id,
                host,
                path,
                domain + prefix or None,
                verdict or ("block" if is_spam else "allow"),
            )
        )
    assert_rows(
        queries.url_verdicts(spark, data_dir).drop("trust", "distrust"), expected
    )


def test_archive_round_trip(spark, tables, data_dir):
    first_ids, expected = {}, []
    for page_id, markup in sorted(columns(tables["pages"], "page_id", "html")):
        payload = (markup or "").encode()
        type_and_ref = (
            ("response", None)
            if first_ids.setdefault(payload, page_id) == page_id
            else ("revisit", first_ids[payload])
        )
        expected.append((page_id, len(payload), sha1_base32(payload), *type_and_ref))
    assert_rows(queries.archive_round_trip(spark, data_dir), expected)


def test_repeated_substrings(spark, tables, data_dir):
    rows = columns(tables["documents"], "doc_id", "text")
    expected = []
    texts = [text for _, text in rows]
    reference_results = zip(
        rows,
        brute_force.without_repeated_substrings(texts, 400),
        brute_force.find_repeated_passages(texts, 51),
    )
    for (doc_id, text), (spans, remaining), passages in reference_results:
        n_words = sum(end - start for start, end in passages)
        n_bytes = len((text or "").encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(remaining),
                len(spans),
                digest,
                n_words,
                remaining.decode(errors="replace"),
            )
        )
    assert_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_repetition_verdicts_keep_high_quality_documents(spark, tables, data_dir):
    verdicts = {
        row.doc_id: row
        for row in queries.repetition_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in columns(tables["documents"], "doc_id", "text"):
        assert verdicts[
            doc_id
        ].n_repeat_words == brute_force.count_words_in_repeated_ngrams(
            brute_force.words_of(text), 8
        )
    high_quality_rows = [
        verdicts[doc_id]
        for doc_id, quality in columns(tables["labels"], "doc_id", "quality")
        if quality
    ]
    assert all(row.kept == (row.n_words >= 20) for row in high_quality_rows)


def test_quality_scores_are_accurate_on_held_out_documents(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.001", "sf0.01")
    scores = queries.quality_scores(spark, larger_sample_dir).toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert list(scores.predicted) == list(scores.score >= 0.7)
    held_out = scores[scores.held_out].merge(
        pq.read_table(f"{larger_sample_dir}/labels.parquet").to_pandas()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_quality_scores_ignore_held_out_labels_languages_and_sources(
    spark, tables, data_dir, tmp_path
):
    labels = tables["labels"].to_pylist()
    documents = tables["documents"].to_pylist()
    for row in labels:
        row["quality"] = (
            int(not row["quality"])
            if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
            else row["quality"]
        )
    modified_tables = {
        "labels": labels,
        "documents": [row | {"lang": "xx", "source": "other"} for row in documents],
    }
    for name, rows in modified_tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, tables[name].schema),
            tmp_path / f"{name}.parquet",
        )
    assert_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, data_dir).collect(),
    )


def expected_targets(sizes):
    weights = {
        source: [5, 2, 1][i % 3]
        for i, source in enumerate([*sorted(set(sizes) - {None}), None])
    }
    return brute_force.capped_targets(sizes, weights, sizes.total(), 3)


def test_mix_usage(spark, tables, data_dir):
    sizes = Counter()
    for text, source in columns(tables["documents"], "text", "source"):
        sizes[source] += len(brute_force.words_of(text))
    targets = expected_targets(sizes)
    per_source = (
        queries.mix_usage(spark, data_dir)
        .groupBy("source", "source_size", "target")
        .sum("size", "taken")
    )
    assert_rows(
        per_source,
        [
            (name, size, targets[name], size, round(targets[name]))
            for name, size in sizes.items()
        ],
    )


def test_documents_without_loops(spark, tables, data_dir):
    expected = []
    for doc_id, text in columns(tables["documents"], "doc_id", "text"):
        words = brute_force.words_of(text)
        expected.append(
            (
                doc_id,
                brute_force.collapse_runs(words, brute_force.find_periodic_runs(words)),
            )
        )
    assert_rows(
        queries.documents_without_loops(spark, data_dir).select("doc_id", "text"),
        expected,
    )


def test_embedding_neighbors_meet_recall_target_with_exact_scores(spark, sample_dir):
    larger_sample_dir = sample_dir.replace("sf0.001", "sf0.1")
    rows = columns(
        pq.read_table(f"{larger_sample_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    expected = brute_force.nearest_neighbors(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    result = queries.embedding_neighbors(spark, larger_sample_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows(result.select("query_id", "rank"), [row[:2] for row in expected])
    true_positives = set(map(tuple, result.drop("rank").collect())) & {
        (query_id, *hit) for query_id, _, *hit in expected
    }
    assert len(true_positives) >= 0.9 * len(expected)


def test_embedding_clusters(spark, tables, data_dir):
    members, centroids = brute_force.integer_kmeans(
        columns(tables["embeddings"], "vec_id", "embedding"), 8, 64, 10, 3
    )
    inertias = [
        sum(distance for _, label, distance in members if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*member, inertias[member[1]], sum(inertias), digests[member[1]])
        for member in members
    ]
    assert_rows(queries.embedding_clusters(spark, data_dir), expected)


def test_cli_writes_job_output(spark, data_dir, tmp_path):
    main(["benchmark_overlap", "--data", data_dir, "--output", f"{tmp_path}/out"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        queries.benchmark_overlap(spark, data_dir).collect(),
    )


def test_each_stage_removes_only_expected_documents(spark, table, prose, tmp_path):
    question = prose(15)
    boilerplate = prose(20)
    syndicated = "\n".join(prose(50) for _ in range(4))
    table("item_id bigint, text string", [(1, question)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    clean_texts = {doc_id: prose(40) for doc_id in range(12)}
    texts = {
        **{doc_id: f"{text}\n{boilerplate}" for doc_id, text in clean_texts.items()},
        **{20: None, 21: "", 22: "again " * 50},
        30: boilerplate,
        **{doc_id: syndicated + " indeed" * (doc_id % 2) for doc_id in range(40, 64)},
        70: f"{prose(30)} {question.upper()}",
    }
    rows = [
        (doc_id, text, None, f"s{doc_id}", 0, "mine", "too")
        for doc_id, text in texts.items()
    ]
    docs = table(f"{DOCUMENTS_SCHEMA}, kept string, n_removed string", [*rows, rows[0]])
    removed_by_stage = [{20, 21, 22}, {30}, set(range(41, 64)), {70}]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        input_df = docs
        stage(spark, input_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs.collect()
        } == removed_ids
    expected_texts = {**clean_texts, 40: syndicated}
    assert_rows(
        docs,
        [
            (doc_id, text, None, f"s{doc_id}", len(text), "mine", "too")
            for doc_id, text in expected_texts.items()
        ],
    )


def run_dedup_stages(spark, table, rows):
    """Run line deduplication and then near-duplicate removal on (id, text, source) rows."""
    docs = table(
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, source, len(text)) for doc_id, text, source in rows],
    )
    stripped = pin(corpus_pipeline.strip_boilerplate(spark, docs, ""))
    return corpus_pipeline.drop_near_copies(spark, stripped, "").select(
        "doc_id", "text"
    )


def test_removes_shared_passage_even_when_much_longer_than_unique_text(
    spark, table, prose
):
    licences = [prose(35)] * 10 + [prose(300)] * 12
    unique_texts = {doc_id: prose(21 if doc_id < 10 else 25) for doc_id in range(22)}
    rows = [
        (doc_id, f"{text}\n{licences[doc_id]}", f"s{doc_id}")
        for doc_id, text in unique_texts.items()
    ]
    assert_rows(run_dedup_stages(spark, table, rows), list(unique_texts.items()))


def test_deduplicates_articles_of_any_length_and_strips_boilerplate(
    spark, table, prose, without_broadcasts
):
    boilerplate = prose(6)
    short_text = prose(21)
    long_text = f"{prose(60)}\n{prose(60)}"
    edited_text = f"{prose(20)}\n{prose(90)}"
    unique_texts = {doc_id: prose(30) for doc_id in range(10)}
    texts = {
        **{doc_id: f"{text}\n{boilerplate}" for doc_id, text in unique_texts.items()},
        **{doc_id: short_text for doc_id in range(20, 30)},
        **{doc_id: f"{long_text}\n{boilerplate}" for doc_id in range(40, 50)},
        **{doc_id: f"{edited_text} v{doc_id}" for doc_id in range(60, 70)},
    }
    rows = [(doc_id, text, f"s{doc_id % 10}") for doc_id, text in texts.items()]
    assert_rows(
        run_dedup_stages(spark, table, rows),
        [
            *unique_texts.items(),
            (20, short_text),
            (40, long_text),
            (60, f"{edited_text} v60"),
        ],
    )


def brute_force_filter_stages(rows, benchmark):
    """Apply brute-force versions of the four filtering stages to (id, text, source) rows."""
    rows = [row for row in rows if brute_force.passes_quality_rules(row[1])]
    stripped = brute_force.remove_boilerplate_keep_reprints(
        [row[1:] for row in rows], 10
    )
    rows = list(
        dict.fromkeys(
            (doc_id, text, source)
            for (doc_id, _, source), text in zip(rows, stripped)
            if text.strip()
        )
    )
    groups = brute_force.near_duplicate_groups([row[:2] for row in rows], 5, "0.8")
    rows = [row for row, (*_, is_canonical) in zip(rows, groups) if is_canonical]
    hits = brute_force.benchmark_hits([row[1] for row in rows], benchmark, 10)
    return [row for row, (_, n_hit, _) in zip(rows, hits) if not n_hit]


def test_pipeline_filtering_and_mixing_match_brute_force(
    spark, table, tables, prose, tmp_path, monkeypatch
):
    rng = random.Random(9)
    boilerplate = prose(15)
    article_words = "\n".join(prose(30) for _ in range(6)).split(" ")
    rows = columns(tables["documents"], "doc_id", "text", "source")
    rows += [
        rows[5],
        (None, prose(40), "s0"),
        (None, rows[7][1], None),
        (-1, f"{prose(60_000)}\n{boilerplate}", "s1"),
    ]
    for doc_id in range(-40, -10):
        edited_text = " ".join(
            prose(1) if rng.random() < 0.01 else word for word in article_words
        )
        rows += [
            (doc_id, f"{edited_text}\n{boilerplate}", f"s{doc_id % 15}"),
            (100 * doc_id, f"{prose(30)}\n{boilerplate}", f"s{doc_id % 15}"),
        ]
    table(
        DOCUMENTS_SCHEMA, [(*row[:2], None, row[2], 0) for row in rows]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    pq.write_table(tables["benchmark"], tmp_path / "benchmark.parquet")
    expected = brute_force_filter_stages(
        rows, columns(tables["benchmark"], "item_id", "text")
    )

    def check_input_and_mix(spark, docs, input_dir):
        assert_rows(docs.select("doc_id", "text", "source"), expected)
        return corpus_pipeline.mix_sources(spark, docs, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*corpus_pipeline.STAGES[:-1], ("mixing", check_input_and_mix)],
    )
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    texts = {doc_id: text for doc_id, text, _ in expected}
    sizes = Counter()
    for _, text, source in expected:
        sizes[source] += len(brute_force.words_of(text))
    assert len(rows) / 2 < len(expected) and {None, -1} <= set(texts)
    for chunk in mixed.collect():
        assert chunk.text in texts[chunk.doc_id] and chunk.n_words == len(
            brute_force.words_of(chunk.text)
        )
    expected_word_counts = [
        (source, round(target)) for source, target in expected_targets(sizes).items()
    ]
    assert_rows(mixed.groupBy("source").sum("n_words"), expected_word_counts)


def test_pipeline_handles_empty_inputs(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        pq.write_table(tables[name].slice(0, 0), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
