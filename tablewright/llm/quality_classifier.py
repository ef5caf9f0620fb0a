"""Score document quality with a factorization machine trained on labeled examples.

Pairwise interactions let the model learn that a word or statistic signals low quality only in combination with other
features. It is trained on a bounded sample, has a fixed size of a few megabytes, and scores the corpus in one scan
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablewright.functions.columns import col, number
from tablewright.llm.arrays import counts_to_offsets
from tablewright.llm.factorization_machine import FactorizationMachine, SparseRows
from tablewright.llm.frames import make_text_udf, with_struct_fields
from tablewright.llm.quality_features import FEATURE_COUNT, extract_document_features
from tablewright.sources.saved import SavedTable
from tablewright.sources.scratch import create_literal_df

MAX_EXAMPLES = 20_000
RANK = 8
EPOCHS = 3
BATCH_ROWS = 128
# Small samples are trained for extra epochs until this many steps have run.
MIN_STEPS = 150


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted quality model and its input columns."""

    machine: FactorizationMachine
    text_column: str = "text"
    metadata_columns: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        metadata_columns: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on the documents for at most ``max_examples`` ids, sampled from ``labels`` by hash.

        Labels are 0 or 1. Null labels and null ids are ignored, multiple labels for an id are averaged, and only one
        document is used per id. With no training examples, every score is 0.5.
        """
        valid_labels = labels.select(
            col(id_column).alias("id"), number(label_column).alias("label")
        ).dropna()
        mean_labels = valid_labels.groupBy("id").agg(F.avg("label").alias("label"))
        sampled_labels = (
            mean_labels.withColumn("draw", F.xxhash64("id", F.lit(seed)))
            .orderBy("draw", "id")
            .limit(max_examples)
        )

        inputs = F.struct(*_input_columns(docs, text_column, metadata_columns))
        labeled_docs = docs.select(
            col(id_column).alias("id"), inputs.alias("inputs")
        ).join(F.broadcast(sampled_labels), "id")
        examples = labeled_docs.groupBy("id", "draw", "label").agg(
            F.min("inputs").alias("inputs")
        )
        fields = [
            F.col("inputs")[name] for name in examples.schema["inputs"].dataType.names
        ]
        encode_udf = make_text_udf(
            _encode_features, "features array<int>, values array<float>"
        )
        sample = (
            with_struct_fields(examples, encode_udf(*fields))
            .select("draw", "label", "features", "values")
            .toArrow()
        )

        batches = [
            batch
            for batch in sample.sort_by("draw").combine_chunks().to_batches(BATCH_ROWS)
            if len(batch)
        ]
        model = FactorizationMachine.fit(
            [_decode_features(batch) for batch in batches],
            [batch["label"].to_numpy() for batch in batches],
            shape=(RANK, FEATURE_COUNT),
            steps=max(EPOCHS * len(batches), MIN_STEPS),
            seed=seed,
        )
        return cls(model, text_column, tuple(metadata_columns))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that each document has label 1, based on its full text.

        Null text is scored as empty text, and null metadata is treated as a separate category. Each input row produces
        one output row, identical rows get identical scores, and empty input produces no rows. An existing ``score``
        column is overwritten.
        """
        parameters = docs.sparkSession.sparkContext.broadcast(self.machine.parameters)
        score_udf = make_text_udf(partial(_score_batch, parameters), "score double")
        return with_struct_fields(
            docs,
            score_udf(*_input_columns(docs, self.text_column, self.metadata_columns)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table, overwriting any model already saved at ``path``."""
        row = (
            self.machine.parameters.astype("<f4").tobytes(),
            self.text_column,
            list(self.metadata_columns),
        )
        schema = "parameters binary, text_column string, metadata_columns array<string>"
        SavedTable(spark, path).replace(create_literal_df(spark, [row], schema))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by ``save``."""
        [(parameters, text_column, metadata_columns)] = (
            SavedTable(spark, path).read().collect()
        )
        model = FactorizationMachine(
            np.frombuffer(parameters, "<f4").reshape(-1, FEATURE_COUNT)
        )
        return cls(model, text_column, tuple(metadata_columns))


def _input_columns(
    docs: DataFrame, text_column: str, metadata_columns: Sequence[str]
) -> list[Column]:
    """Return the text column and one hash per metadata column. Numeric values are bucketed by sign and power of two."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(number(name)) * F.floor(F.log2(1 + F.abs(number(name))))
        return col(name)

    hashes = [F.xxhash64(F.lit(name), to_category(name)) for name in metadata_columns]
    return [
        col(text_column).alias("text"),
        *(value.alias(f"metadata_{i}") for i, value in enumerate(hashes)),
    ]


def _score_batch(
    parameters: Broadcast, texts: list[bytes], *metadata: pa.Array
) -> dict[str, object]:
    rows = extract_document_features(texts, [hashes.to_numpy() for hashes in metadata])
    return {"score": FactorizationMachine(parameters.value).probabilities(rows)}


def _encode_features(texts: list[bytes], *metadata: pa.Array) -> dict[str, object]:
    rows = extract_document_features(texts, [hashes.to_numpy() for hashes in metadata])
    offsets = rows.offsets.astype(np.int32)
    return {
        "features": pa.ListArray.from_arrays(offsets, rows.features.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, rows.values),
    }


def _decode_features(batch: pa.RecordBatch) -> SparseRows:
    features = batch["features"]
    values = batch["values"]
    offsets = counts_to_offsets(features.value_lengths().to_numpy())
    return SparseRows(
        offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
    )
