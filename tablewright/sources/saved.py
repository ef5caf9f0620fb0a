"""Versioned output tables with atomic commits.

Each write puts its data files in a new subfolder and then commits them in a numbered manifest under
``_versions``. Readers use the latest manifest, so an interrupted write leaves the previous version intact
and can safely be retried. Concurrent writers are not supported. A run deletes only the superseded versions
that it wrote itself; ``superseded`` lists those left by earlier runs.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.columns import col, cols
from tablewright.operators.joins import join_on
from tablewright.sources.csv import read_written_csv, write_csv
from tablewright.sources.files import HadoopFolder
from tablewright.sources.scratch import new_scratch_path

# Upserts write only the changed rows. Change sets are merged into one when their count exceeds this limit.
MAX_PENDING_UPSERTS = 8
# Number of its own versions that a run retains per table, for readers that are still using them.
KEPT_VERSIONS = 10
# Writing a small table leaves most of the cluster idle, so several tables are written concurrently.
CONCURRENT_WRITES = 6

_REMOVED_MARKER = "_removed"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Manifest:
    number: int
    schema: dict
    file_format: str
    base: str
    upserts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    batch_id: int | None = None
    origin: str | None = None

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"

    @property
    def folders(self) -> set[str]:
        return {self.base, *self.upserts}


# Manifests that this run has committed and not yet deleted, keyed by table path.
_session_manifests: dict[str, list[_Manifest]] = {}


class SavedTable:
    """A versioned, file-based table that supports overwrites and upserts with concurrent readers."""

    def __init__(
        self, spark: SparkSession, path: str, kept_versions: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._versions = HadoopFolder(spark, self._folder.child("_versions"))
        self._kept_versions = kept_versions or KEPT_VERSIONS

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def origin(self) -> str | None:
        """Return the source of the data, if the writer recorded one."""
        current = self._current()
        return current and current.origin

    def superseded(self) -> list[str]:
        """Return the paths of the subfolders referenced only by earlier versions."""
        manifests = [self._manifest(name) for name in self._manifest_names()]
        unused = {
            name
            for manifest in manifests[:-1]
            for name in manifest.folders - manifests[-1].folders
        }
        return [
            self._folder.child(name) for name in self._folder.names() if name in unused
        ]

    def includes_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch with this ID has already been committed."""
        current = self._current()
        return (
            current is not None
            and current.batch_id is not None
            and current.batch_id >= batch_id
        )

    def read(self) -> DataFrame:
        """Read the latest committed version with its saved schema."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"No finished table in {self.path}")
        return self._rows(current)

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        batch_id: int | None = None,
        origin: str | None = None,
    ) -> SavedTable:
        """Overwrite the table with ``df``, stored as ``parquet`` or ``csv``."""
        current = self._current()
        version = current.number + 1 if current else 1
        base = self._write(df, f"v{version}", file_format, partition_by)
        self._commit(
            _Manifest(
                version,
                df.schema.jsonValue(),
                file_format,
                base,
                batch_id=batch_id,
                origin=origin,
            )
        )
        return self

    def upsert(
        self, df: DataFrame, key: Sequence[str], remove: Column | None = None
    ) -> SavedTable:
        """Insert or update the rows of ``df``, which must be unique by ``key``. Key matching is null-safe.

        Rows for which ``remove`` is true delete their key instead. The operation is idempotent.
        """
        changes_df = df.withColumn(
            _REMOVED_MARKER, F.lit(False) if remove is None else remove.eqNullSafe(True)
        )
        current = self._current()
        if current is None:
            return self.replace(
                changes_df.filter(~col(_REMOVED_MARKER)).drop(_REMOVED_MARKER)
            )
        if (
            df.schema.simpleString()
            != StructType.fromJson(current.schema).simpleString()
        ):
            raise ValueError(
                f"The rows do not have the columns of the table in {self.path}"
            )
        if current.key not in ([], list(key)):
            raise ValueError(f"The table in {self.path} is keyed by {current.key}")

        version = current.number + 1
        upserts = [
            *current.upserts,
            self._write(changes_df, f"v{version}-changes", current.file_format),
        ]
        updated = replace(current, number=version, upserts=upserts, key=list(key))
        self._commit(updated)
        if len(upserts) > MAX_PENDING_UPSERTS:
            merged_folder = self._write(
                self._newest_changes(updated),
                f"v{version + 1}-changes",
                current.file_format,
            )
            self._commit(replace(updated, number=version + 1, upserts=[merged_folder]))
        return self

    def compact(self) -> SavedTable:
        """Merge pending upserts into the base data. This rewrites the whole table, so upserts never trigger it."""
        current = self._current()
        if current and current.upserts:
            self.replace(
                self._rows(current),
                current.file_format,
                batch_id=current.batch_id,
                origin=current.origin,
            )
        return self

    def _manifest_names(self) -> list[str]:
        return [name for name in self._versions.names() if name.endswith(".json")]

    def _manifest(self, name: str) -> _Manifest:
        return _Manifest(**json.loads(self._versions.read_text(name)))

    def _current(self) -> _Manifest | None:
        names = self._manifest_names()
        return self._manifest(names[-1]) if names else None

    def _commit(self, manifest: _Manifest) -> None:
        self._versions.write_text(manifest.file_name, json.dumps(asdict(manifest)))
        _log.info("Saved version %d of %s", manifest.number, self.path)
        retained_manifests = _session_manifests.setdefault(self.path, [])
        retained_manifests.append(manifest)
        while len(retained_manifests) > self._kept_versions:
            oldest = retained_manifests.pop(0)
            self._versions.discard(oldest.file_name)
            for name in oldest.folders - retained_manifests[0].folders:
                self._folder.discard(name)

    def _write(
        self,
        df: DataFrame,
        prefix: str,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> str:
        name = self._folder.new_name(prefix)
        if file_format == "csv":
            write_csv(df, self._folder.child(name), partition_by)
        else:
            df.write.partitionBy(*partition_by).save(
                self._folder.child(name), file_format
            )
        return name

    def _scan(self, name: str, file_format: str, schema: StructType) -> DataFrame:
        if file_format == "csv":
            return read_written_csv(self._spark, self._folder.child(name), schema)
        return self._spark.read.load(self._folder.child(name), file_format, schema)

    def _rows(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        base_df = self._scan(manifest.base, manifest.file_format, schema).select(
            cols(schema.names)
        )
        if not manifest.upserts:
            return base_df
        changed_keys = self._changes(manifest).select(cols(manifest.key))
        unchanged = join_on(
            base_df, changed_keys, manifest.key, "left_anti", match_nulls=True
        )
        return unchanged.unionByName(
            self._newest_changes(manifest)
            .filter(~col(_REMOVED_MARKER))
            .drop(_REMOVED_MARKER)
        )

    def _changes(self, manifest: _Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(_REMOVED_MARKER, "boolean")
        change_dfs = [
            self._scan(name, manifest.file_format, schema).withColumn(
                "_upsert", F.lit(index)
            )
            for index, name in enumerate(manifest.upserts)
        ]
        return reduce(DataFrame.unionByName, change_dfs)

    def _newest_changes(self, manifest: _Manifest) -> DataFrame:
        window = Window.partitionBy(cols(manifest.key)).orderBy(F.desc("_upsert"))
        ranked_df = self._changes(manifest).withColumn(
            "_upsert", F.row_number().over(window)
        )
        return ranked_df.filter(col("_upsert") == 1).drop("_upsert")


def save_tables(
    output_dir: str | None, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Save each table to ``<output_dir>/<name>`` and read it back. Use scratch space if ``output_dir`` is ``None``."""
    spark = next(iter(tables.values())).sparkSession
    output_dir = output_dir or new_scratch_path(spark, "output")

    def save(name: str) -> DataFrame:
        return SavedTable(spark, f"{output_dir}/{name}").replace(tables[name]).read()

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(save), name)
            for name in tables
        }
    return {name: future.result() for name, future in futures.items()}
