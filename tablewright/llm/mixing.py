"""Mix corpus sources to target weights and produce shuffled training shards, using only DataFrame operations.

Each source's documents are shuffled, and the resulting word stream is split into blocks. A source's target size
determines its block quota. A splitting tree allocates the quotas to shards; each shard samples a disjoint range of a
permutation of the blocks and shuffles them locally. Planning uses word counts only, so document text is not shuffled
until the mix is written out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols
from tablewright.llm.frames import ROW_KEY, let, row_key, join_results
from tablewright.llm.splitting_tree import allocate_to_shards
from tablewright.operators.joins import attach, join_on
from tablewright.sources.scratch import ScratchSpace, pin, materialize_summary

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_WITH_SPACING_PATTERN = r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
# Primes larger than any block count, so multiplying by one modulo the count always permutes the blocks.
_STRIDES = [2**61 - 1, 2**62 - 57, 2**63 - 25]


@dataclass(frozen=True)
class MixSettings:
    """Size, sharding and seed settings for a corpus mix.

    The mix has ``total_share`` times the corpus word count, with at most ``max_epochs`` passes over any source.
    Blocks hold ``block_words`` words. There are ``min_shards`` shards, or more if needed to keep each within
    ``shard_blocks`` blocks.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2_048
    shard_blocks: int = 8_192
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.total_share,
                self.max_epochs,
                self.block_words,
                self.shard_blocks,
                self.min_shards,
            )
            <= 0
        ):
            raise ValueError("All sizes of a mix must be positive")


@dataclass(frozen=True)
class CorpusMix:
    """A plan assigning document spans to shards. Deterministic for given rows and seed, regardless of partitioning.

    ``sources`` holds the ``source_size`` and ``target`` of each ``source``, in words. ``pieces`` has one row per
    document span in a sampled block: ``n_words`` words starting at ``first_word``, the ``epoch``, and the span's
    word offset (``position``) within its ``shard``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    source_column: str
    id_column: str
    text_column: str

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        settings: MixSettings = MixSettings(),
        source_column: str = "source",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> CorpusMix:
        """Allocate the word budget in proportion to the ``weight`` of each ``source`` in ``weights``.

        Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
        sources. Each source contributes its target, rounded to a word: full epochs first, then a random sample of
        its blocks.

        Words are delimited by ASCII whitespace. Null and empty texts have no words and belong to no block; a long
        text spans several. Null is a valid source. A source without a positive weight contributes nothing, and
        multiple weights for a source are summed. Duplicate rows and rows with null ids are separate documents.
        Empty input produces an empty mix. Other columns are not read.
        """
        word_count = (
            F.coalesce(F.regexp_count(col(text_column), F.lit(_WORD_PATTERN)), F.lit(0))
            .cast("bigint")
            .alias("size")
        )
        id_columns = [
            F.monotonically_increasing_id().alias("row"),
            col(id_column).alias("id"),
        ]
        with_sizes = docs.select(
            *id_columns,
            *row_key(id_column, text_column),
            col(source_column).alias("source"),
            word_count,
        )
        with ScratchSpace(docs.sparkSession) as scratch:
            doc_sizes = scratch.pin(with_sizes)
            sources = _with_target_sizes(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                weights,
                settings,
            )
            documents = pin(_with_stream_offsets(doc_sizes, settings.seed))
        # The blocks are exploded from a single row. Unless pinned, Spark underestimates their size and broadcasts them.
        pieces = _split_by_blocks(
            documents, pin(_sample_blocks(sources, settings)), settings.block_words
        )
        return cls(sources, documents, pieces, source_column, id_column, text_column)

    def usage(self) -> DataFrame:
        """Return each input row's id, ``source``, ``size``, ``source_size``, ``target`` and words sampled (``taken``)."""
        sampled_counts = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        with_counts = self.documents.join(sampled_counts, "row", "left").fillna(
            0, ["taken"]
        )
        with_source_stats = attach(
            with_counts,
            self.sources,
            ["source"],
            match_nulls=True,
            hot_keys_from=self.documents,
        )
        return with_source_stats.select(
            F.col("id").alias(self.id_column),
            "source",
            "size",
            "source_size",
            "target",
            "taken",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Build the mix from the ``docs`` used for planning: one row per piece, each shard sorted in one partition.

        The text column holds the piece with its original whitespace. The columns ``shard``, ``position``, ``epoch``,
        ``first_word`` and ``n_words`` are added, replacing existing columns with those names. Rows with the same id
        and text keep their own source, and take any remaining columns from one of the duplicates.
        """
        piece_columns = ["shard", "position", "epoch", "first_word", "n_words"]
        # Collect pieces per planned row, so each array is bounded by one text regardless of the number of duplicates.
        piece_list = F.collect_list(F.struct(*piece_columns)).alias("pieces")
        pieces_by_document = (
            self.pieces.repartition(*ROW_KEY)
            .groupBy(*ROW_KEY, "row", "source")
            .agg(piece_list)
        )
        words = F.regexp_extract_all(
            col(self.text_column), F.lit(_WORD_WITH_SPACING_PATTERN), 0
        )

        def extract_piece(all_words: Column, piece: Column) -> Column:
            text = F.array_join(
                F.slice(all_words, piece["first_word"] + 1, piece["n_words"]), ""
            )
            return F.struct(
                text.alias(self.text_column),
                *(piece[name].alias(name) for name in piece_columns),
            )

        def build_output_columns(match: Column) -> dict[str, Column]:
            excerpts = let(
                words,
                lambda all_words: F.transform(
                    match["pieces"], lambda piece: extract_piece(all_words, piece)
                ),
            )
            return {
                self.text_column: F.when(match.isNotNull(), excerpts),
                self.source_column: match["source"],
            }

        nested = join_results(
            docs,
            pieces_by_document,
            self.id_column,
            self.text_column,
            build_output_columns,
            once_per_key=True,
        )
        passthrough_columns = [
            name
            for name in docs.columns
            if name.lower() not in (self.text_column.lower(), *piece_columns)
        ]
        # Without the concat, Spark would infer a filter on the array size and split every text again to evaluate it.
        mixed = nested.select(
            *cols(passthrough_columns), F.inline(F.concat(col(self.text_column)))
        )
        return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def _with_target_sizes(
    source_sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize_summary(
        join_on(
            source_sizes, positive_weights, ["source"], "left", match_nulls=True
        ).fillna(0.0, ["weight"])
    )
    max_words = F.col("source_size") * float(settings.max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > max_words
        remaining_words = settings.total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        [(next_scale,)] = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).collect()
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * scale, max_words).alias("target"),
            )
        scale = next_scale


def _with_stream_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset in the shuffled order of its source.

    The n rows are hashed into about sqrt(n) strata, which limits each window partition to about sqrt(n) rows.
    """
    shuffle_key = F.xxhash64(F.lit(seed), *ROW_KEY)
    stratified = doc_sizes.withColumns(
        {
            "draw": shuffle_key,
            "stratum": F.pmod(shuffle_key, F.lit(math.isqrt(doc_sizes.count()) + 1)),
        }
    )
    strata = stratified.groupBy("source", "stratum").agg(F.sum("size").alias("size"))
    stratum_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("stratum")
    ) - F.col("size")
    stratum_starts = strata.select("source", "stratum", stratum_offset.alias("start"))
    with_starts = join_on(
        stratified, stratum_starts, ["source", "stratum"], "inner", match_nulls=True
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("source", "stratum").orderBy("draw", "row")
    ) - F.col("size")
    return with_starts.withColumn("start", F.col("start") + local_offset).drop(
        "draw", "stratum"
    )


def _sample_blocks(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each sampled ``block`` of a ``source`` with its ``epoch``, number of ``words`` used, shard and offset.

    An epoch iterates over a permutation of the full blocks and ends with the partial block. The last sampled block is
    truncated to meet the target.
    """
    block_size = settings.block_words
    streams = sources.selectExpr(
        "source", "source_size AS size", "bigint(round(target)) AS wanted"
    ).filter("size > 0")
    quota_sql = f"wanted div size * ceil(size / {block_size}) + ceil(wanted % size / {block_size})"
    quotas = streams.selectExpr(
        "struct(source, size, wanted) AS source", f"{quota_sql} AS blocks"
    )
    [(total_blocks,)] = quotas.agg(F.sum("blocks")).collect()
    num_shards = max(
        settings.min_shards, math.ceil((total_blocks or 0) / settings.shard_blocks)
    )

    allocations = allocate_to_shards(quotas, num_shards, settings.seed)
    samples = allocations.selectExpr(
        "shard", "source.*", "explode(sequence(first, first + blocks - 1)) AS draw"
    ).selectExpr(
        "*",
        f"draw div ceil(size / {block_size}) AS epoch",
        f"draw % ceil(size / {block_size}) AS turn",
        f"size div {block_size} AS full_blocks",
    )
    permuted_index = _permute(
        F.col("turn"),
        F.col("full_blocks"),
        F.xxhash64(F.lit(settings.seed), "source", "epoch"),
    )
    word_count = F.expr(
        f"least({block_size}, least(size, wanted - epoch * size) - turn * {block_size})"
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source", "draw", F.lit(settings.seed)), "source", "draw"
    )
    return samples.select(
        "source",
        F.when(F.col("turn") < F.col("full_blocks"), permuted_index)
        .otherwise(F.col("turn"))
        .alias("block"),
        "epoch",
        word_count.alias("words"),
        "shard",
        (F.sum(word_count).over(shard_window) - word_count).alias("block_position"),
    )


def _permute(index: Column, count: Column, seed: Column) -> Column:
    """Apply an affine permutation of ``[0, count)``, which suffices because block contents are already shuffled."""
    stride = F.lit(_STRIDES)[F.pmod(seed, F.lit(len(_STRIDES)))] % count
    return F.pmod(
        index.cast("decimal(18, 0)") * stride.cast("decimal(18, 0)") + seed, count
    ).cast("bigint")


def _split_by_blocks(
    documents: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    overlapping_block = F.expr(
        f"explode(sequence(start div {block_size}, (start + size - 1) div {block_size}))"
    ).alias("block")
    doc_blocks = documents.filter("size > 0").select(
        "row", *ROW_KEY, "source", "start", "size", overlapping_block
    )
    block_start = F.col("block") * block_size
    piece_start = F.greatest("start", block_start)
    piece_end = F.least(F.col("start") + F.col("size"), block_start + F.col("words"))
    return (
        join_on(doc_blocks, blocks, ["block", "source"], "inner", match_nulls=True)
        .filter(piece_start < piece_end)
        .select(
            "row",
            *ROW_KEY,
            "source",
            "epoch",
            (piece_start - F.col("start")).cast("int").alias("first_word"),
            (piece_end - piece_start).cast("int").alias("n_words"),
            "shard",
            (F.col("block_position") + piece_start - block_start).alias("position"),
        )
    )
