"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from itertools import accumulate

import pyarrow as pa
from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.file_tasks import COPY_BUFFER_BYTES, copy_to_offsets

# Object stores implement a rename as a server-side copy, so renames are issued concurrently.
CONCURRENT_RENAMES = 64

# Paths created by the current application run. Only these paths are ever deleted.
_made_in_this_run: set[str] = set()


class HadoopFolder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @classmethod
    def around(cls, spark: SparkSession, path: str) -> HadoopFolder:
        """Return the parent folder of ``path``, which may be the root."""
        return cls(spark, f"{cls(spark, path).uri.rpartition('/')[0]}/.")

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(folder)
        )

    def has(self, name: str) -> bool:
        """Return whether the folder exists and contains the given entry."""
        return self._files.isDirectory(
            self._hadoop_path(self.path)
        ) and self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._entry(name)) or not self._files.rename(
            temp_path, self._entry(name)
        ):
            raise FileExistsError(f"{self.child(name)} was written by someone else")
        _made_in_this_run.add(self.child(name))

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Replace ``old_suffix`` with ``new_suffix`` in entry names, for extensions Spark's writers do not produce."""

        def rename(name: str) -> None:
            if not self._files.rename(
                self._entry(name),
                self._entry(name.removesuffix(old_suffix) + new_suffix),
            ):
                raise OSError(f"Could not rename {self.child(name)}")

        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    rename, [name for name in self.names() if name.endswith(old_suffix)]
                )
            )

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it as created by this run."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        _made_in_this_run.add(self.child(name))
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this run created it; otherwise do nothing."""
        if self.child(name) in _made_in_this_run:
            _made_in_this_run.remove(self.child(name))
            self._files.delete(self._entry(name), True)

    def make_temporary_folder(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits."""
        name = self.new_name(prefix)
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))


def concatenate(spark: SparkSession, parts: Sequence[str], path: str) -> None:
    """Concatenate the part files into a single file at ``path``, overwriting any existing file.

    The parts must share a folder on the target's file system. If this run created that folder, a new target file is
    created atomically. On a mounted file system, tasks copy the parts in parallel. File systems with native concat,
    such as HDFS, build a new file without copying data. All others allow only one writer per file, so the parts are
    streamed through a small buffer.
    """
    hadoop = spark._jvm.org.apache.hadoop
    target = hadoop.fs.Path(str(path))
    sources = [hadoop.fs.Path(part) for part in parts]
    fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    # Avoid creating a local checksum file: Hadoop would reject the output once another tool has edited it.
    if is_instance_of(spark.sparkContext._gateway, fs, hadoop.fs.LocalFileSystem):
        fs = fs if fs.exists(fs.getChecksumFile(target)) else fs.getRaw()

    use_staging = all(
        part.rpartition("/")[0] in _made_in_this_run for part in parts
    ) and not fs.exists(target)
    output_path = sources[0].suffix(".joined") if use_staging else target
    if _is_mounted(spark, fs):
        _copy_in_tasks(spark, fs, sources, output_path)
    elif use_staging and fs.hasPathCapability(target, "fs.capability.paths.concat"):
        _join_blocks(spark, fs, sources, output_path)
    else:
        _stream(spark, fs, sources, output_path)
    if use_staging and not fs.rename(output_path, target):
        raise OSError(f"Could not create {path}")


def _is_mounted(spark: SparkSession, files) -> bool:
    return is_instance_of(
        spark.sparkContext._gateway,
        files,
        spark._jvm.org.apache.hadoop.fs.RawLocalFileSystem,
    )


def _copy_in_tasks(spark: SparkSession, files, sources: Sequence, joined) -> None:
    target, *parts = (
        files.pathToFile(path).getAbsolutePath() for path in [joined, *sources]
    )
    *offsets, total_bytes = accumulate(
        (files.getFileStatus(source).getLen() for source in sources), initial=0
    )
    # Set the final file size up front so that executors never extend the file concurrently.
    with open(target, "wb") as output:
        output.truncate(total_bytes)
    offsets_df = spark.createDataFrame(pa.table({"part": parts, "offset": offsets}))
    [copied_bytes] = (
        offsets_df.mapInArrow(partial(copy_to_offsets, target), "copied bigint")
        .groupBy()
        .sum()
        .first()
    )
    if copied_bytes != total_bytes:
        raise OSError(f"{target} got {copied_bytes} bytes instead of {total_bytes}")


def _join_blocks(spark: SparkSession, files, sources: Sequence, joined) -> None:
    non_empty_sources = [
        source for source in sources if files.getFileStatus(source).getLen()
    ]
    path_array = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(non_empty_sources)
    )
    path_array[:] = non_empty_sources
    files.create(joined, False).close()
    files.concat(joined, path_array)


def _stream(spark: SparkSession, files, sources: Sequence, joined) -> None:
    with closing(files.create(joined, True)) as output:
        for source in sources:
            with closing(files.open(source)) as part:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    part, output, COPY_BUFFER_BYTES
                )


def read_first_bytes(df: DataFrame, count: int) -> bytes:
    """Return the first ``count`` raw bytes of the DataFrame's first input file, without triggering a Spark job."""
    input_files = df._jdf.inputFiles()
    jvm = df.sparkSession._jvm
    if not len(input_files):
        return b""
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(input_files[0]))
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    with closing(path.getFileSystem(hadoop_conf).open(path)) as file:
        return bytes(file.readNBytes(count))


def read_parquet_column_names(df: DataFrame) -> list[str] | None:
    """Return the column names in the first input file's footer, or ``None`` if there are no files. Triggers no job."""
    input_files = df._jdf.inputFiles()
    jvm = df.sparkSession._jvm
    if not len(input_files):
        return None
    hadoop_conf = df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(input_files[0]))
    parquet = jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(path, hadoop_conf)
    )
    try:
        file_schema = reader.getFileMetaData().getSchema()
        return [
            file_schema.getFieldName(index)
            for index in range(file_schema.getFieldCount())
        ]
    finally:
        reader.close()
