"""Executor-side file concatenation for mounted file systems that support concurrent writes to one file."""

from __future__ import annotations

import os
import shutil
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_BUFFER_BYTES = 1024 * 1024


def copy_to_offsets(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each ``part`` file to its ``offset`` in ``target``, and yield the number of bytes ``copied`` after fsync.

    The copy is idempotent: a retried task writes the same bytes at the same offset, overwriting any partial write.
    """
    for batch in batches:
        for part_path, offset in zip(
            batch["part"].to_pylist(), batch["offset"].to_pylist()
        ):
            with open(part_path, "rb") as source, open(target, "r+b") as output:
                output.seek(offset)
                shutil.copyfileobj(source, output, COPY_BUFFER_BYTES)
                output.flush()
                os.fsync(output.fileno())
                yield pa.record_batch({"copied": [output.tell() - offset]})
