"""Track CSV quote state across a range of lines without knowing the range's initial state.

Each line starts and ends either inside or outside a quoted field. Most lines preserve that state, some toggle it, and
some reset it, ending in the same state however they started. The state after any line is therefore that of the last
resetting line, flipped once for each toggling line since, which can be computed as a prefix sum.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote opens a quoted field only as the field's first character. Anywhere else, as in 5" pipe, it is a literal.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]|"")*'
_CLOSED_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}")?(?:[^,"][^,]*)?'
_UNCLOSED_LINE_PATTERN = rf"(?:{_CLOSED_FIELD_PATTERN},)*{_OPEN_QUOTE_PATTERN}$"
# Match lines that end inside quotes: one pattern for starting outside quotes, and one for starting inside.
_ENDS_IN_QUOTES_PATTERNS = (
    f"^{_UNCLOSED_LINE_PATTERN}",
    rf'^(?:[^"]|"")*(?:$|"(?:[^,"][^,]*)?,{_UNCLOSED_LINE_PATTERN})',
)

# A line's parse state for one assumed initial state of its range: whether the line starts and ends inside quotes, and
# how many records have started in the range up to and including it.
PARSE_STATE_SCHEMA = "struct<continued: boolean, unfinished: boolean, records: bigint>"
PARSE_STATE_COLUMNS = ("if_plain", "if_quoted")


def with_readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``PARSE_STATE_COLUMNS`` to each ``line`` of a ``file``, one per possible initial state of its ``range``.

    The last line of each batch also gets the batch's ``overhang``, so those lines are enough to summarize a range.
    """
    current_key, carried_states = None, []
    for batch in _split_by_range(batches):
        if (range_key := (batch["file"][0], batch["range"][0])) != current_key:
            current_key = range_key
            carried_states = [(False, 0), (True, 0)]
        end_states = _ends_in_quotes(batch["line"])
        is_blank = pc.is_in(batch["line"], pa.array([b"", b"\r"])).to_numpy(
            zero_copy_only=False
        )
        for i, name in enumerate(PARSE_STATE_COLUMNS):
            in_quotes, records_before = carried_states[i]
            ends_quoted = _states(*end_states, in_quotes)
            starts_quoted = np.append(in_quotes, ends_quoted[:-1])
            record_counts = records_before + np.cumsum(~starts_quoted & ~is_blank)
            carried_states[i] = ends_quoted[-1], record_counts[-1]
            parse_state = pa.record_batch(
                {
                    "continued": starts_quoted,
                    "unfinished": ends_quoted,
                    "records": record_counts,
                }
            )
            batch = batch.append_column(name, parse_state.to_struct_array())
        yield batch.append_column("overhang", _continuation_bytes(batch))


def _split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "range")
        ]
        boundaries = [
            0,
            *(1 + pc.indices_nonzero(pc.or_(*key_changes)).to_numpy()).tolist(),
            len(batch),
        ]
        yield from (batch[start:stop] for start, stop in pairwise(boundaries))


def _continuation_bytes(batch: pa.RecordBatch) -> pa.Array:
    """Count the bytes that continue an earlier range's record, assuming this range starts inside quotes.

    The count is set on the last line of the batch. All other lines get null.
    """
    continuation_lines = batch["line"].filter(
        pc.equal(batch["if_quoted"].field("records"), 0)
    )
    num_bytes = pc.sum(pc.binary_length(continuation_lines), min_count=0).as_py() + len(
        continuation_lines
    )
    return pa.concat_arrays(
        [pa.nulls(len(batch) - 1, pa.int64()), pa.array([num_bytes], pa.int64())]
    )


def _ends_in_quotes(lines: pa.Array) -> np.ndarray:
    """Return whether each line ends inside quotes. Row 0 assumes it starts outside quotes, and row 1 inside."""
    end_states = np.repeat([[False], [True]], len(lines), axis=1)
    quoted_indices = pc.indices_nonzero(pc.match_substring(lines, '"'))
    for row, pattern in zip(end_states, _ENDS_IN_QUOTES_PATTERNS):
        row[quoted_indices] = pc.match_substring_regex(
            lines.take(quoted_indices), pattern
        ).to_numpy(zero_copy_only=False)
    return end_states


def _states(
    from_unquoted: np.ndarray, from_quoted: np.ndarray, initial_state: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes, given the state before the first line."""
    toggle_counts = np.cumsum(np.concatenate(([False, initial_state], from_unquoted)))
    last_reset = np.maximum.accumulate(
        (from_unquoted == from_quoted) * np.arange(1, len(from_unquoted) + 1)
    )
    return (toggle_counts[2:] - toggle_counts[last_reset]) % 2 == 1
