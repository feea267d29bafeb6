"""A checksum of each group's ids, for groups too large to hold."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallywright.llm.batches import make_record_batch
from tallywright.operators.frames import project, summarize

IDS_PER_RUN = 1 << 10
MOST_IDS_HELD = 1 << 16
GROUPS_PER_BATCH = 10_000


def compute_id_digests(
    rows: DataFrame, group: str, ids: str, largest_group: int | None = None
) -> DataFrame:
    """For each ``group``: ``sha256``, in hex, of its decimal ``ids`` in ascending order and joined by commas.

    Null ids are skipped, and an id occurs once in a group. All tasks share the sorting and printing, in runs of
    neighbouring ids. SHA-256 cannot be split, so one task then streams a group's runs through it without holding them.
    Where the ``largest_group`` is known to have at most ``MOST_IDS_HELD`` rows, one aggregation gives the same result.
    """
    known = rows.where(f"{ids} IS NOT NULL")
    listed = f"array_join(sort_array(collect_list({ids})), ',')"
    if largest_group is not None and largest_group <= MOST_IDS_HELD:
        return summarize(known, [group], sha256=f"sha2({listed}, 256)")
    runs = summarize(known, [group, f"{ids} DIV {IDS_PER_RUN} AS _run"], _listed=listed)
    ordered = runs.repartition(group).sortWithinPartitions(group, "_run")
    fields = project(rows, group, sha256="''").schema
    schema = to_arrow_schema(fields)

    def listed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                batch[group].to_pylist(), batch["_listed"].to_pylist(), strict=True
            )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, own in groupby(listed_runs(batches), itemgetter(0)):
            digest = sha256(next(own)[1].encode())
            for _, run in own:
                digest.update(f",{run}".encode())
            yield key, digest.hexdigest()

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for finished in batched(digests(batches), GROUPS_PER_BATCH):
            yield make_record_batch(list(zip(*finished, strict=True)), schema)

    return ordered.mapInArrow(digested, fields)
