"""Connected components and size-aware broadcast joins."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallywright.llm.arrays import contract_to_stars
from tallywright.operators.components import connected_components
from tallywright.operators.frames import project
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize

EDGE_FIELDS = "node long, neighbor long"
EDGES_PER_TASK = 1_000_000
MAX_BROADCAST_ROWS = 500_000


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Map each ``node`` in the edge list (``node``, ``neighbor``) to ``component``, the smallest node connected to it.

    Each task first contracts a bounded chunk of edges locally, so the distributed passes only need to merge components
    that span tasks. The smallest node of each component is omitted from the result.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _rebatch(batches, edges_per_task):
            stars = contract_to_stars(
                chunk["node"].to_numpy(), chunk["neighbor"].to_numpy()
            )
            yield pa.record_batch(list(stars), ["node", "neighbor"])

    materialized_edges = materialize(edges.select("node", "neighbor"), "edges")
    num_partitions = materialized_edges.count() // edges_per_task + 1
    return connected_components(
        materialized_edges.coalesce(num_partitions).mapInArrow(
            contract_edges, EDGE_FIELDS
        )
    )


def with_component(
    rows: DataFrame, found: DataFrame, name: str = "component"
) -> DataFrame:
    """Add the component of each row's ``node``, looked up in ``found``, the result of :func:`components`."""
    joined = look_up(rows, project(found, "node", _component="component"), ["node"])
    return project(
        joined, "* EXCEPT (_component)", **{name: "coalesce(_component, node)"}
    )


def join_materialized(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str] | dict[str, str], how: str
) -> DataFrame:
    """Null-safe join a large or wide DataFrame to a materialized lookup table with a few fixed-width columns.

    Lookup tables of up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling ``rows``. Larger ones use a
    shuffle join.
    """
    can_broadcast = lookup_df.count() <= MAX_BROADCAST_ROWS
    return look_up(
        rows,
        broadcast(lookup_df) if can_broadcast else lookup_df,
        on,
        how,
        match_nulls=True,
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
