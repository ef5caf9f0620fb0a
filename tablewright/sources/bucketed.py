"""Tables bucketed by their join key, so that joins on that key avoid a shuffle.

Spark stores a table's bucket spec in its catalog, which by default is in memory and is lost when the session ends.
The spec is therefore also written next to the data files, and later sessions use it to re-register the table. The data
files are plain Parquet and remain compatible with other readers.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import col, cols, quoted
from tablewright.sources.files import HadoopFolder
from tablewright.sources.sizes import estimate_size_bytes

# Each bucket is read by one task, so aim for about this size. Spark allows no more than MAX_BUCKETS by default.
TARGET_BUCKET_BYTES = 256 * 1024 * 1024
MAX_BUCKETS = 2**16

_BUCKET_SPEC_FILE = "_bucketing.json"


def estimate_bucket_count(df: DataFrame) -> int:
    """Return a power-of-two bucket count for a stored table that targets ``TARGET_BUCKET_BYTES`` and uses all cores."""
    min_buckets = max(
        estimate_size_bytes(df) / TARGET_BUCKET_BYTES,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return min(2 ** math.ceil(math.log2(min_buckets)), MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write ``df`` to a new directory with one file per bucket, sorted by ``key``, and return the stored table.

    All rows with the same key go to one file, so keys should be unique or have few duplicates. Tables that will be
    joined need the same number of buckets.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    folder = HadoopFolder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    writer = (
        df.repartition(num_buckets, col(key))
        .write.bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=folder.uri)
    folder.write_text(
        _BUCKET_SPEC_FILE,
        json.dumps(
            {
                "name": table_name,
                "key": key,
                "buckets": num_buckets,
                "columns": df.dtypes,
            }
        ),
    )
    return spark.table(table_name)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a table written by ``write_bucketed`` in any session. Return ``None`` if it is missing or incomplete."""
    folder = HadoopFolder(spark, path)
    if not folder.has(_BUCKET_SPEC_FILE):
        return None
    bucket_spec = json.loads(folder.read_text(_BUCKET_SPEC_FILE))
    table_id = f"{bucket_spec['name']} {folder.uri}"
    table_name = f"bucketed_{hashlib.sha256(table_id.encode()).hexdigest()[:32]}"
    key = quoted(bucket_spec["key"])
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in bucket_spec["columns"]
    )
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(bucket_spec['buckets'])} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table_name)


def get_bucket_count(df: DataFrame, join_keys: Sequence[str]) -> int | None:
    """Return the bucket count if ``df`` reads a table bucketed by ``join_keys`` and preserves its partitioning."""
    relation = df._jdf.queryExecution().analyzed().collectLeaves().head()
    if relation.nodeName() != "LogicalRelation" or relation.catalogTable().isEmpty():
        return None
    bucket_spec = relation.catalogTable().get().bucketSpec()
    if bucket_spec.isEmpty() or bucket_spec.get().bucketColumnNames().mkString(
        "\0"
    ) != "\0".join(join_keys):
        return None
    num_partitions = (
        df._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
    )
    return num_partitions if num_partitions == bucket_spec.get().numBuckets() else None


def copartition(dfs: Sequence[DataFrame], join_keys: Sequence[str]) -> list[DataFrame]:
    """Repartition the inputs of a join to match the first bucketed one.

    Otherwise, Spark shuffles the bucketed table whenever another input has more partitions.
    """
    bucket_counts = [get_bucket_count(df, join_keys) for df in dfs]
    num_buckets = next(filter(None, bucket_counts), None)
    return [
        df if count == num_buckets else df.repartition(num_buckets, *cols(join_keys))
        for df, count in zip(dfs, bucket_counts)
    ]
