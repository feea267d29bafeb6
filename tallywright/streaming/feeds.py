"""Helpers for reading streams, detecting previously seen keys and merging micro-batches into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywright.incremental.merged import MergedTable, MergeRule, Transform
from tallywright.operators.frames import project, summarize
from tallywright.sources.schemas import SOURCES
from tallywright.sources.scratch import briefly_stored


def read_feed(
    spark: SparkSession, source_name: str, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table's Parquet files from ``input_dir`` using its declared schema."""
    reader = spark.readStream.schema(SOURCES[source_name].schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def flag_new_keys(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key in each micro-batch, with ``is_new`` true if no earlier batch contained the key.

    Uses an aggregation, which combines duplicates before the shuffle; ``dropDuplicates`` would send them all
    to one task. The state holds each key's first and last batch timestamp. A replayed batch keeps its timestamp.
    """
    timestamped_df = project(stream_df, *key_columns, batch_time="current_timestamp()")
    return summarize(
        timestamped_df, key_columns, is_new="min(batch_time) = max(batch_time)"
    )


def create_checkpointed_writer(
    stream_df: DataFrame, output_dir: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``output_dir``, so the checkpoint and output stay together."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).trigger(**trigger)


def start_merge_stream(
    stream_df: DataFrame,
    rule: MergeRule,
    output_dir: str,
    interval: str | None,
    prepare: Transform | None = None,
) -> StreamingQuery:
    """Apply ``prepare`` to each micro-batch and merge it exactly once into the :class:`MergedTable` in ``output_dir``.

    Each batch is materialized first. This updates the streaming state only once and lets the merge run outside
    the stream's own session, where adaptive query execution, and therefore skew handling, is disabled.
    """
    table = MergedTable(stream_df.sparkSession, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with briefly_stored(
            table.spark, prepare(batch_df) if prepare else batch_df
        ) as materialized_df:
            # Skip a batch that is replayed because the job stopped after merging it but before the checkpoint commit.
            if table.last_delivery() != batch_id:
                table.merge(batch_id, materialized_df, rule)

    return (
        create_checkpointed_writer(stream_df, output_dir, interval)
        .outputMode("update")
        .foreachBatch(merge_batch)
        .start()
    )
