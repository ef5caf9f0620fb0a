"""Pipeline from raw documents to shuffled training shards: filter, clean, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Stage outputs are checkpointed to shared storage, so losing an executor never recomputes an earlier stage.

Every stage evaluates texts in full regardless of length, returns empty output for empty input, and accepts null ids,
sources and other values. Extra columns pass through regardless of name, except that mixing overwrites those that
collide with its output columns. Duplicate rows are preserved until the near-dedup stage keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.decontamination import find_benchmark_overlap
from tablewright.llm.frames import transform_columns
from tablewright.llm.line_dedup import remove_cross_site_lines
from tablewright.llm.mixing import CorpusMix
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.queries import read_corpus_table, assign_source_weights
from tablewright.sources.scratch import ScratchSpace, pin


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return transform_columns(
        docs, ["text"], lambda df: apply_quality_rules(df).filter("kept")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, update ``n_chars``, and drop documents left empty.

    An article syndicated to many sources consists entirely of such lines and would be removed from all of them. To
    prevent this, its exact and edited copies lose only the lines that also appear in documents with original text,
    and the next stage keeps one copy. Null and empty texts pass through unchanged.
    """

    def strip_lines(df: DataFrame) -> DataFrame:
        stripped_df = remove_cross_site_lines(df, spare_reprints=True).withColumn(
            "text", F.col("kept_text")
        )
        is_emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"\S")
        return stripped_df.filter(~is_emptied).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )

    return transform_columns(docs, ["doc_id", "text", "source", "n_chars"], strip_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group (5-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return transform_columns(
        docs,
        ["text"],
        lambda df: find_benchmark_overlap(df, benchmark_df).filter("NOT contaminated"),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixed text chunks with their ``shard`` and ``position``. Texts without words produce no rows."""
    chunks_df = CorpusMix.plan(docs, assign_source_weights(docs)).texts(docs)
    return chunks_df.withColumn("n_chars", F.length("text").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. The output files persist until the application exits."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *earlier_stages, (_, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in earlier_stages:
            docs, previous_docs = scratch.pin(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        return pin(last_stage(spark, docs, sf_dir))
