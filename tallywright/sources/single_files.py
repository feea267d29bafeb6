"""Write one sorted CSV file per partition value, for users who open the files manually."""

from collections.abc import Iterator, Sequence
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame

from tallywright.operators.frames import extend
from tallywright.sources.csv_files import WRITE_OPTIONS
from tallywright.sources.files import Folder
from tallywright.sources.scratch import temporary_folder

COPY_BUFFER_BYTES = 8 << 20


class UnreachableStorageError(OSError):
    """Raised when PyArrow cannot open a location, so executors cannot concatenate part files there."""


def _to_arrow_uri(folder: Folder) -> str:
    # Hadoop and PyArrow use different URI schemes for S3.
    uri = folder.uri().replace("s3a://", "s3://")
    try:
        fs.FileSystem.from_uri(uri)
    except (OSError, pa.ArrowException) as error:
        raise UnreachableStorageError(
            f"Single CSV files need a store that PyArrow can open, unlike {uri}: {error}"
        ) from error
    return uri


def write_single_csv_per_partition(
    df: DataFrame,
    partition_col: str,
    order_by: Sequence[Column],
    location: str,
    file_name: str,
) -> None:
    """Write one sorted CSV file to ``<location>/<partition_col>=<value>/<file_name>`` per partition value.

    Partitions can be any size, but the partition column should have low cardinality, such as calendar dates.

    Sorting and formatting are distributed across all tasks, which write range-partitioned part files without headers.
    One task per output file then writes the header and concatenates the parts' bytes using PyArrow. It writes to a
    temporary file and renames it on completion, so a failed task never exposes partial output. Locations that only
    Spark's own connectors can open raise :class:`UnreachableStorageError` before any rows are read.
    """
    spark = df.sparkSession
    header = (
        ",".join(column for column in df.columns if column != partition_col) + "\n"
    ).encode()
    # Use the input partition ID as a tiebreaker, so that even identical rows spread across range partitions.
    repartitioned_df = (
        extend(df, _split="spark_partition_id()")
        .repartitionByRange(partition_col, *order_by, "_split")
        .drop("_split")
    )

    with temporary_folder(spark, "parts") as temp_dir:
        parts_folder = Folder(spark, f"{temp_dir}/sorted")
        output_folder = Folder(spark, location)
        uris = _to_arrow_uri(parts_folder), _to_arrow_uri(output_folder)
        writer = repartitioned_df.sortWithinPartitions(
            partition_col, *order_by
        ).write.partitionBy(partition_col)
        writer.options(**WRITE_OPTIONS, maxRecordsPerFile=0).csv(
            f"{temp_dir}/sorted", header=False
        )
        partitions = parts_folder.names(f"{partition_col}=*")
        output_folder.make()

        def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (source_fs, source_root), (target_fs, target_root) = map(
                fs.FileSystem.from_uri, uris
            )
            for batch in batches:
                for partition in (
                    partitions[index] for index in batch["id"].to_pylist()
                ):
                    files = source_fs.get_file_info(
                        fs.FileSelector(f"{source_root}/{partition}")
                    )
                    parts = {
                        int(file.base_name.split("-")[1]): file.path
                        for file in files
                        if file.extension == "csv"
                    }
                    target_fs.create_dir(partition_dir := f"{target_root}/{partition}")
                    with target_fs.open_output_stream(
                        temp_path := f"{partition_dir}/_draft-{uuid4().hex}"
                    ) as output:
                        output.write(header)
                        for _, path in sorted(parts.items()):
                            with source_fs.open_input_stream(path) as part:
                                copyfileobj(part, output, COPY_BUFFER_BYTES)
                    target_fs.move(temp_path, f"{partition_dir}/{file_name}")
                yield batch

        spark.range(len(partitions), numPartitions=max(len(partitions), 1)).mapInArrow(
            concat_parts, "id long"
        ).collect()
