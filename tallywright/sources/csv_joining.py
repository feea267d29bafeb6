"""Merge lines into CSV records within the task that reads them, for extracts with many multiline records."""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_RECORD_MESSAGE = "has a record that is not UTF-8, is wrongly quoted or has the wrong number of fields"
FRAGMENT_SCHEMA = "part string, split long, line long, bytes binary, begun_in long"


def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the records of each input split, buffering at most one batch and one incomplete record.

    Input lines must be in order and have ``part``, ``split``, ``line``, ``bytes``, ``is_odd`` (odd quote count),
    ``opens`` (opens a quoted value without closing it) and ``begun_in``. If a split starts mid-record, ``begun_in`` is
    the split where that record began. In the output, ``begun_in`` is null for complete records; for a fragment of a
    record that crosses a split boundary, it is the split where the record began.
    """
    for (part, split, begun_in), chunks in groupby(
        _slice_batches_by_split(batches), itemgetter(0)
    ):
        in_quotes, pending = begun_in is not None, []
        for _, chunk in chunks:
            is_odd, opens = (
                chunk[name].to_numpy(zero_copy_only=False)
                for name in ("is_odd", "opens")
            )
            ends_in_quotes = np.logical_xor.accumulate(is_odd) ^ in_quotes
            # Fail fast on a stray quote, which would otherwise merge all following lines into one record.
            if (is_odd & ends_in_quotes & ~opens).any():
                raise ValueError(f"<{part}> {BAD_RECORD_MESSAGE}")
            in_quotes = ends_in_quotes[-1]
            end_offsets = np.flatnonzero(~ends_in_quotes) + 1
            if len(end_offsets):
                complete = pa.concat_batches([*pending, chunk[: end_offsets[-1]]])
                yield _merge_lines_into_records(
                    complete, end_offsets + len(complete) - end_offsets[-1], begun_in
                )
                chunk, begun_in, pending = chunk[end_offsets[-1] :], None, []
            pending.append(chunk)
        if in_quotes:
            trailing = pa.concat_batches(pending)
            yield _merge_lines_into_records(
                trailing,
                np.array([len(trailing)]),
                split if begun_in is None else begun_in,
            )


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Slice batches at split boundaries and yield each slice with its ``(part, split, begun_in)`` key."""
    for batch in batches:
        boundaries = {
            end
            for name in ("part", "split")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise(sorted({0, *boundaries})):
            yield tuple(
                batch[name][start].as_py() for name in ("part", "split", "begun_in")
            ), batch[start:end]


def _merge_lines_into_records(
    lines: pa.RecordBatch, ends: np.ndarray, first_begun_in: int | None
) -> pa.RecordBatch:
    offsets = np.append(0, ends)
    record_bytes = pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines["bytes"]), b"\n"
    )
    begun_in = pc.if_else(
        np.arange(len(ends)) == 0, pa.scalar(first_begun_in, pa.int64()), None
    )
    start_positions = lines.select(["part", "split", "line"]).take(offsets[:-1])
    return start_positions.append_column("bytes", record_bytes).append_column(
        "begun_in", begun_in
    )
