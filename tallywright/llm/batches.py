"""Apply vectorized functions to a text column in size-bounded slices.

Slices never split a text, so task memory scales with the longest text rather than the partition size. Null text is
treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywright.llm.arrays import lengths_to_offsets

SLICE_BYTES = 1 << 18
BYTES_PER_ROW = 16
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as text sent to Python is copied several times off-heap."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def make_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array with no nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each list into one binary value, which Spark can move without per-element serialization."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_lists(packed: pa.Array, dtype: DTypeLike) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array with no nulls into flattened ``dtype`` values and their list offsets."""
    binary = packed.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        pc.list_flatten(lists).to_numpy().reshape(len(lists), -1 if len(lists) else 0)
    )


def split_rows_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split an array with no nulls into contiguous row slices of roughly ``target_bytes`` each."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + BYTES_PER_ROW
    )[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*slice_starts, len(texts)])]


def iter_text_slices(
    column: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield each slice from :func:`split_rows_by_bytes` with its decoded texts."""
    encoded = column.cast(pa.large_binary()).fill_null(b"")
    for row_slice in split_rows_by_bytes(encoded, target_bytes):
        yield row_slice, [
            text.decode(errors="replace") for text in encoded[row_slice].to_pylist()
        ]


def add_text_features(
    df: DataFrame, column: str, fields: str, compute: Callable[[list[str]], Columns]
) -> DataFrame:
    """Add the columns in ``fields``, computed from each row's text, replacing any with the same names.

    Only the text column is serialized to Python, and only the new columns are sent back.
    """
    schema = ddl_to_arrow_schema(fields)

    @arrow_udf(fields)
    def compute_features(texts: pa.Array) -> pa.Array:
        batches = [
            make_record_batch(compute(chunk), schema)
            for _, chunk in iter_text_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    struct_column = f"annotations_{uuid4().hex}"
    features_df = df.withColumn(
        struct_column, compute_features(col(column).cast("string"))
    )
    return features_df.withColumns(
        {name: col(struct_column)[name] for name in schema.names}
    ).drop(struct_column)


def flat_map_texts(
    df: DataFrame,
    column: str,
    fields: str,
    compute: Callable[[list[str], pa.RecordBatch], Columns],
) -> DataFrame:
    """Apply ``compute`` to each slice's texts and record batch, emitting any number of rows with schema ``fields``."""
    schema = ddl_to_arrow_schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch[column]):
                yield make_record_batch(compute(texts, batch[row_slice]), schema)

    return df.withColumn(column, col(column).cast("string")).mapInArrow(
        map_batches, fields
    )


def filter_by_text(
    df: DataFrame, column: str, predicate: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, unmodified."""

    @arrow_udf("boolean")
    def matches_predicate(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([predicate(chunk) for _, chunk in iter_text_slices(texts)])
        )

    return df.where(matches_predicate(col(column).cast("string")))
