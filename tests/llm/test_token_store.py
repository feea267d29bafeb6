import os
import struct
import zlib
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallywright.llm import queries, token_store, tokenizing
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u3000.,'!$)1\x00\x01éÉÿİΣß😀\u0301",
    "Cat",
    "cat",
    "IT",
    "'s",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def tokenizer_path(filename=queries.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_texts(encoder, texts):
    batches = [pa.array(batch, pa.string()) for batch in (texts[:1], texts[1:])]
    return [ids for batch in encoder.encode(batches) for ids in batch.to_pylist()]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(tokenizer_path()))


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.TextEncoder(tokenizer_path().read_text("utf-8"))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=12),
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    assert encode_texts(encoder, texts) == [
        pack_token_ids(reference_token_ids(tokenizer, text)) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    for text in (prose(Random(seed), 400) for seed in range(3)):
        assert encode_texts(encoder, [text]) == [
            pack_token_ids(reference_token_ids(tokenizer, text))
        ]


def test_case_and_whitespace_sensitive_tokenizer_uses_whole_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  Words,\n\nmore. "
    encoder = tokenizing.TextEncoder(path.read_text("utf-8"))
    assert not encoder.by_word
    assert encode_texts(encoder, [text]) == [
        pack_token_ids(reference_token_ids(Tokenizer.from_file(str(path)), text))
    ]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, tokenizer):
    rng = Random(0)
    rows = [
        (doc_id, prose(rng, 30, "south"), None, None)
        for doc_id in rng.sample(range(-50, 500), 200)
    ]
    rows += EDGE_CASE_DOCUMENTS[:-1]
    edge_case_df = with_conflicting_columns(
        make_documents_df(spark, rows), "shard", "ids", "split"
    )
    token_store.write_token_store(
        edge_case_df, str(tmp_path), tokenizer_path(), 2, shards=5
    )

    rows.sort(key=lambda row: (row[0] is None, row[0]))
    sequences = [[*reference_token_ids(tokenizer, row[1]), 2] for row in rows]
    expected = list(
        zip(
            accumulate(map(len, sequences), initial=0),
            (row[0] for row in rows),
            sequences,
            strict=False,
        )
    )
    assert (
        values(
            token_store.read_token_store(spark, str(tmp_path)), "start", "doc_id", "ids"
        )
        == expected
    )
    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert (
        len(files) == 5
        and [ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()]
        == sequences
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_store.write_token_store(edge_case_df, str(tmp_path), tokenizer_path(), 2)


def test_empty_input_writes_empty_store(spark):
    assert (
        queries.write_and_checksum_tokens(make_documents_df(spark, [])).collect() == []
    )


def test_stripes_are_read_in_parallel_and_skipped_by_index_and_bloom_filter(
    spark, tmp_path, configure
):
    even_ids_df = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    options = {**token_store.ORC_OPTIONS, "orc.stripe.row.count": "4000"}
    token_store.write_token_store(
        even_ids_df, str(tmp_path), tokenizer_path(), 2, shards=1, orc_options=options
    )
    (orc_file,) = map(orc.ORCFile, tmp_path.glob("tokens/*.orc"))
    assert orc_file.nstripes >= 4 and (
        orc_file.file_version,
        orc_file.row_index_stride,
    ) == ("0.12", 1000)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(orc_file.file_length // 8),
            "spark.sql.adaptive.enabled": "false",
        }
    )
    tokens_df = token_store.read_token_store(spark, str(tmp_path))
    assert len(set(values(tokens_df, "spark_partition_id()"))) >= 4

    def count_matched_and_scanned_rows(doc_id):
        lookup_df = tokens_df.filter(f"doc_id = {doc_id}")
        matched_count = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_count, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(10_500) == (1, 1000)
    assert count_matched_and_scanned_rows(10_501) == (0, 0)


def test_checksums_match_reference_tokenizer_on_sample_data(
    spark, data_root, tokenizer
):
    input_dir = str(data_root / "sf0.001")
    rows = sorted(queries.read_table(spark, input_dir, "documents").collect())
    sequences = [[*reference_token_ids(tokenizer, row.text), 2] for row in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for start, ids in zip(offsets, sequences, strict=False)
    ]
    assert (
        values(queries.token_files(spark, input_dir), "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_offsets_and_ids_are_correct_across_batch_and_buffer_boundaries(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(token_store, "GATHERED_BYTES", 400)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    documents_df = spark.range(50).selectExpr(
        "id AS doc_id", "repeat(concat('Word', id, ', '), id % 7) AS text"
    )
    token_store.write_token_store(
        documents_df, str(tmp_path), tokenizer_path(), queries.END_ID, shards=1
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_path()))
    sequences = [
        [*reference_token_ids(tokenizer, f"Word{n}, " * (n % 7)), queries.END_ID]
        for n in range(50)
    ]
    expected = list(
        zip(
            range(50),
            accumulate(map(len, sequences), initial=0),
            sequences,
            strict=False,
        )
    )
    assert (
        values(
            token_store.read_token_store(spark, str(tmp_path)), "doc_id", "start", "ids"
        )
        == expected
    )
