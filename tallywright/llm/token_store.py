"""Store a tokenized corpus in ORC files, sorted by ascending ``doc_id``.

``<location>/tokens`` has one file per ``doc_id`` range and one row per document. ORC's integer run-length encoding
bit-packs the token ids and delta-encodes the ascending columns. Stripes can be read in parallel, and a filter on
``doc_id`` prunes files, stripes and row groups using their statistics, row index and Bloom filter.

``<location>/shards`` records the start offset of each file in the global token stream. It is written last, so a store
without it is incomplete and cannot be read.
"""

import os
import zlib
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallywright.llm.arrays import lengths_to_offsets
from tallywright.llm.batches import (
    ddl_to_arrow_schema,
    to_list_array,
    from_list_array,
    make_record_batch,
    split_rows_by_bytes,
    limit_arrow_batch_size,
)
from tallywright.llm.tokenizing import ID_TYPE, TextEncoder
from tallywright.operators.frames import ascending, extend, project, summarize
from tallywright.operators.joins import look_up

TOKEN_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
SHARD_SCHEMA = "shard int, shard_start long"

SLICE_BYTES = 2 << 20
GATHERED_BYTES = 48 << 20
SHARD_TEXT_BYTES = 64 << 20
MIN_SHARD_TEXT_BYTES = 2 << 20
ORC_OPTIONS = {
    "compression": "zstd",
    # This file version uses RLE v2, which supports bit packing.
    "orc.write.format": "0.12",
    "orc.stripe.size": str(16 << 20),
    "orc.rows.between.memory.checks": "1000",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_path: str | Path,
    end_id: int,
    shards: int | None = None,
    orc_options: Mapping[str, str] = ORC_OPTIONS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store. Raises if the store already exists.

    ``tokenizer_path`` is read only on the driver. A null or empty text is encoded as just ``end_id``. Rows with a null
    ``doc_id`` sort last. Rows with a duplicate ``doc_id`` are all written, ordered by text hash. Other columns are
    ignored, and empty input produces an empty store. By default each shard holds about ``SHARD_TEXT_BYTES`` of text.
    A 10 MB text is stored as one row and needs about 100 MB of task memory. As a side effect, this sets an Arrow batch
    size limit on the session if it does not already have one.
    """
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    texts = project(
        documents,
        doc_id="bigint(doc_id)",
        text="coalesce(make_valid_utf8(string(text)), '')",
    )
    # The input partition id is the final sort key, so that even identical rows can spread across range partitions.
    sort_keys = ascending("doc_id", "text_hash", "split")
    partitioned = extend(
        texts, text_hash="xxhash64(text)", split="spark_partition_id()"
    )
    partitioned = partitioned.repartitionByRange(
        shards or _choose_shard_count(texts), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sharded = project(partitioned, "doc_id", "text", shard="spark_partition_id()")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _encode_shards(sharded, tokenizer_json, end_id).write.options(**orc_options).orc(
        f"{location}/tokens"
    )

    shard_stats = summarize(
        spark.read.schema(TOKEN_SCHEMA).orc(f"{location}/tokens"),
        ["shard"],
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        n_documents="count(*)",
        n_tokens="sum(n_tokens)",
    )
    extend(
        shard_stats, shard_start="sum(n_tokens) OVER (ORDER BY shard) - n_tokens"
    ).write.orc(f"{location}/shards")


def read_token_store(spark: SparkSession, location: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids``. Filters on ``doc_id`` are pushed down."""
    tokens = spark.read.schema(TOKEN_SCHEMA).orc(f"{location}/tokens")
    shards = spark.read.schema(SHARD_SCHEMA).orc(f"{location}/shards")
    return look_up(tokens, shards, ["shard"], "inner").selectExpr(
        "doc_id", "shard_start + offset AS start", "ids"
    )


def compute_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with their count, ``n_tokens``, and the CRC-32 of their little-endian bytes, ``ids_crc32``."""
    schema_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema = ddl_to_arrow_schema(schema_ddl)

    def checksum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_list_array(batch["ids"])
            ids = ids.astype(ID_TYPE, copy=False)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            yield make_record_batch(
                [batch["doc_id"], batch["start"], np.diff(offsets), checksums], schema
            )

    return tokens.select("doc_id", "start", "ids").mapInArrow(
        checksum_batches, schema_ddl
    )


def _choose_shard_count(texts: DataFrame) -> int:
    """Choose a shard count that bounds the shard size and uses every core, unless the shards would be too small."""
    (total_bytes,) = texts.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + count(*)"
    ).first()
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(
        total_bytes // SHARD_TEXT_BYTES + 1,
        min(n_cores, total_bytes // MIN_SHARD_TEXT_BYTES),
    )


def _encode_shards(sharded: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    schema = ddl_to_arrow_schema(TOKEN_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json)
        shard_offset = 0
        for slices in _buffer_slices(batches):
            texts = [batch_slice["text"].cast(pa.string()) for batch_slice in slices]
            for batch_slice, packed_ids in zip(
                slices, encoder.encode(texts), strict=True
            ):
                lengths = pc.binary_length(packed_ids).to_numpy() // ID_TYPE.itemsize
                terminated_ids = np.insert(
                    np.frombuffer(b"".join(packed_ids.to_pylist()), ID_TYPE),
                    lengths.cumsum(),
                    end_id,
                )
                ids = to_list_array(
                    terminated_ids, offsets := lengths_to_offsets(lengths + 1)
                )
                offsets_and_lengths = [shard_offset + offsets[:-1], np.diff(offsets)]
                yield make_record_batch(
                    [
                        batch_slice["doc_id"],
                        batch_slice["shard"],
                        *offsets_and_lengths,
                        ids,
                    ],
                    schema,
                )
                shard_offset += offsets[-1]

    return sharded.mapInArrow(encode_partition, TOKEN_SCHEMA)


def _buffer_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield slices in groups of about ``GATHERED_BYTES``, because each encoder call rehashes its entire word cache."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer += [
            batch[row_range]
            for row_range in split_rows_by_bytes(batch["text"], SLICE_BYTES)
        ]
        buffered_bytes += batch.nbytes
        if buffered_bytes >= GATHERED_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
