"""Predefined jobs that run the corpus operators on a data directory.

The directory contains these tables as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text), ``labels`` (doc_id, quality) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.centroid_clustering import ClusterSettings, cluster_vectors
from tablewright.llm.decontamination import find_benchmark_overlap
from tablewright.llm.html_extraction import extract_main_text
from tablewright.llm.line_dedup import remove_cross_site_lines
from tablewright.llm.mixing import CorpusMix
from tablewright.llm.near_dedup import find_near_duplicate_groups
from tablewright.llm.nearest_neighbors import VectorIndex
from tablewright.llm.periodic_runs import collapse_periodic_runs
from tablewright.llm.quality_classifier import QualityClassifier
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.shingles import SimilaritySettings
from tablewright.llm.substring_dedup import remove_repeated_substrings
from tablewright.llm.url_filter import ALLOW, BLOCK, filter_urls, match_rules_by_host
from tablewright.llm.urls import url_host
from tablewright.llm.warc import read_archives, write_archives
from tablewright.operators.joins import attach
from tablewright.operators.ranking import number_rows
from tablewright.sources.scratch import create_literal_df, pin, new_scratch_path

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]

# (host, path, verdict) rules, followed by the hostname keywords that mark a host as a blocked seed.
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]
BLOCKED_HOST_WORDS = [
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
]

PASSAGE_WORDS = 51
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(shingle_words=3, threshold=0.85)

# Documents are split into FOLDS folds, one of which is held out when training the quality classifier.
FOLDS, HELD_OUT_FOLD = 4, 2
MIN_QUALITY_SCORE = 0.7

# Embeddings whose ID is a multiple of QUERY_STEP are the queries. Each retrieves NEIGHBORS results from the full table.
QUERY_STEP, NEIGHBORS = 20, 20
TOPIC_CLUSTER_SETTINGS = ClusterSettings(
    clusters=8, dimensions=64, rounds=10, scale=1024, seed=3
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``SOURCE_WEIGHTS``. Sources are sorted by code point, nulls last."""
    numbered_sources = number_rows(
        docs.select("source").distinct(), [], key="source", name="place"
    )
    return numbered_sources.select(
        "source",
        F.lit(SOURCE_WEIGHTS)[F.col("place") % len(SOURCE_WEIGHTS)].alias("weight"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, removing site templates and other boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), separator=" "
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to its host's trust scores in the link graph.

    Trust is seeded from hosts with an allow rule for any path, and distrust from hostnames containing a blocked word.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    hosts = pin(pages.select(url_host(F.col("url")).alias("host")).distinct())
    trusted_seeds = match_rules_by_host(hosts, rules.filter(F.col("verdict") == ALLOW))
    blocked_seeds = hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(BLOCKED_HOST_WORDS))
    )
    verdicts = filter_urls(pages, rules, trusted_seeds, blocked_seeds)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to temporary WARC archives, read them back and index the records. Fails on a corrupt record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    error_message = F.format_string("%s at byte %d: %s", "archive", "offset", "error")
    records = read_archives(spark, archive_dir).filter(
        F.assert_true(F.isnull("error"), error_message).isNull()
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return each document's removal counts, remaining text and its digest.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, many of which are under 400 bytes.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_substrings(docs, passage_words=PASSAGE_WORDS)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        _total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        _total_span_length("passages").alias("n_repeated_words"),
        F.col("kept_text").alias("text"),
    )


def _total_span_length(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when sources are mixed by ``SOURCE_WEIGHTS``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    usage = CorpusMix.plan(docs, assign_source_weights(docs)).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item IDs."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and return each document's cleaned text and removed line count."""
    cleaned = remove_cross_site_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text")
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality rules."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``held_out`` documents are excluded from training and can serve as a test set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    classifier = QualityClassifier.fit(
        docs, labels.filter(~is_held_out), metadata_columns=["n_chars"]
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs, and its text with each run collapsed to a single period."""
    collapsed = collapse_periodic_runs(read_corpus_table(spark, data_dir, "documents"))
    return collapsed.select(
        "doc_id", "n_words", "runs", "n_dropped", F.col("collapsed_text").alias("text")
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors, by inner product, of every 20th embedding, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    search_result = VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STEP == 0), NEIGHBORS
    )
    return search_result.neighbors.withColumnRenamed("neighbor_id", "vec_id")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and squared distance, with cluster and total inertia and a centroid digest."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), TOPIC_CLUSTER_SETTINGS
    )
    [total_inertia] = clustering.clusters.agg(F.sum("inertia")).first()
    cluster_stats = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total_inertia).cast("bigint").alias("inertia"),
        F.sha2(F.concat_ws(",", "centroid"), 256).alias("centroid_sha256"),
    )
    return attach(clustering.members, cluster_stats, ["cluster"])


JOBS = (
    archive_round_trip,
    url_verdicts,
    page_texts,
    repetition_verdicts,
    quality_scores,
    documents_without_boilerplate,
    repeated_substrings,
    close_copy_groups,
    benchmark_overlap,
    mix_usage,
    documents_without_loops,
    embedding_neighbors,
    embedding_clusters,
)
