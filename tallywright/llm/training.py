"""Label cleaning, bounded sampling and distributed sums for model training."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywright.llm.batches import ddl_to_arrow_schema, make_record_batch
from tallywright.operators.frames import extend, summarize
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize

CELLS_PER_BLOCK = 1 << 19


def uniform(hash_expr: str) -> str:
    """Build a SQL expression that maps a 64-bit hash to the open interval (0, 1)."""
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {2**52})"


def take_bounded_sample(
    df: DataFrame, max_rows: int, stratum: str | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by content hash, so the result is independent of partitioning.

    Each value of the ``stratum`` column gets an equal share. Rows are filtered within their partitions first, so
    only about ``max_rows`` of them are shuffled.
    """
    keyed_df = extend(df, _draw=uniform("xxhash64(*)"))
    if stratum:
        stratum_counts = materialize(
            summarize(df, [stratum], _rows="count(*)"), "strata"
        )
        keyed_df = extend(
            look_up(keyed_df, stratum_counts, [stratum], "inner"),
            _turn=f"_draw * _rows * {stratum_counts.count()}",
        )
    else:
        keyed_df = extend(keyed_df, _turn=f"_draw * {df.count()}")
    return (
        keyed_df.filter(f"_turn < {max_rows}")
        .distinct()
        .orderBy("_turn")
        .limit(max_rows)
        .select(*df.columns)
    )


def clean_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and values other than 0 and 1. Conflicts resolve to 1."""
    valid_df = labels.selectExpr("doc_id", "try_cast(label AS int) AS label").filter(
        "label IN (0, 1)"
    )
    return summarize(
        valid_df.filter("doc_id IS NOT NULL"), ["doc_id"], label="max(label)"
    )


def sum_partial_matrices(
    df: DataFrame,
    partial_sum_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute one float32 matrix per partition, such as a gradient, and return their sum.

    Tasks emit only nonzero rows, which the executors then sum block by block, so the driver receives a single
    matrix regardless of the number of partitions.
    """
    schema_ddl = "block long, places binary, cells binary"
    block_rows = max(CELLS_PER_BLOCK // shape[1], 1)
    schema = ddl_to_arrow_schema(schema_ddl)

    def serialize_block(start_row: int, matrix: np.ndarray) -> pa.RecordBatch:
        row_indices = np.flatnonzero(matrix.any(axis=1)).astype(np.int32)
        return make_record_batch(
            [
                [start_row],
                [row_indices.tobytes()],
                [matrix[row_indices].astype(np.float32).tobytes()],
            ],
            schema,
        )

    def accumulate(total: np.ndarray, block: pa.StructScalar) -> None:
        row_indices, values = (block[name].as_buffer() for name in ("places", "cells"))
        total[np.frombuffer(row_indices, np.int32)] += np.frombuffer(
            values, np.float32
        ).reshape(-1, shape[1])

    def compute_partial_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrix = partial_sum_fn(batches)
        return (
            serialize_block(start, matrix[start : start + block_rows])
            for start in range(0, shape[0], block_rows)
        )

    def sum_blocks(blocks: pa.Table) -> pa.Table:
        total = np.zeros((block_rows, shape[1]))
        for block in blocks.to_struct_array():
            accumulate(total, block)
        return pa.table(serialize_block(blocks["block"][0].as_py(), total))

    result = np.zeros(shape, np.float32)
    blocks_df = (
        df.mapInArrow(compute_partial_blocks, schema_ddl)
        .groupBy("block")
        .applyInArrow(sum_blocks, schema_ddl)
    )
    for block in blocks_df.toArrow().to_struct_array():
        accumulate(result[block["block"].as_py() :], block)
    return result
