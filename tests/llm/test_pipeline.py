from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from tallywright.llm.token_store import read_token_store
from tallywright.sources.scratch import materialize
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    mutate_text,
    prose,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(Random(0), 30)
BABEL, COPY, NEAR_COPY, LEAK = 101, 102, 103, 104


def make_corpus():
    rng, languages = Random(1), list(SYLLABLES)
    clean_rows = [
        (
            n,
            prose(rng, 100, languages[n % 3]),
            languages[n % 3],
            "books" if n < 10 else "web",
        )
        for n in range(60)
    ]
    injected_texts = {
        BABEL: " ".join(prose(rng, 30, lang) for lang in languages),
        COPY: clean_rows[3][1],
        NEAR_COPY: mutate_text(rng, clean_rows[20][1], 1),
        LEAK: f"{prose(rng, 40)} {BENCHMARK_ITEM} {prose(rng, 40)}",
    }
    return [
        *clean_rows,
        *((doc_id, text, None, "web") for doc_id, text in injected_texts.items()),
    ]


def write_input_tables(tmp_path, rows):
    tables = {
        "documents": (DOCUMENT_SCHEMA, rows),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    return corpora.write_tables(tmp_path / "input", **tables)


def test_each_stage_consumes_previous_output_and_preserves_schema(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, make_corpus() + EDGE_CASE_DOCUMENTS)
    documents_df = input_df = with_conflicting_columns(
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        "score",
        "kept",
        "size",
        "ids",
    )
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_df.dtypes
        documents_df = materialize(stage(spark, documents_df, input_dir), name)
        ids_by_stage.append(values(documents_df, "doc_id"))
    identified, deduplicated, decontaminated, mixed, written = ids_by_stage
    assert identified == [None, *range(60), COPY, NEAR_COPY, LEAK, 9005, 9006, 9006]
    assert deduplicated == [None, *range(60), LEAK, 9005, 9006]
    assert decontaminated == [None, *range(60), 9005, 9006]
    assert [mixed.count(doc_id) for doc_id in range(10)] == [3] * 10 and set(
        mixed
    ) < set(decontaminated)
    assert written == mixed


@pytest.mark.parametrize("rows", [make_corpus(), []], ids=["corpus", "empty"])
def test_run_writes_token_files_to_output_dir(spark, tmp_path, rows):
    report_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows), f"{tmp_path}/output"
    )
    stored_rows = values(
        read_token_store(spark, f"{tmp_path}/output"), "start", "doc_id", "size(ids)"
    )
    assert values(report_df, "start", "doc_id", "n_tokens") == stored_rows and bool(
        stored_rows
    ) == bool(rows)
    assert {doc_id for _, doc_id, _ in stored_rows} <= set(range(60))


def test_processes_10mb_text_and_deletes_previous_stage_checkpoints(
    spark, tmp_path, monkeypatch
):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_by_stage = []
    initial_dirs = set(checkpoint_root.glob("*/*"))

    def track_checkpoints(stage):
        def wrapper(*args):
            new_dirs = set(checkpoint_root.glob("*/*")) - initial_dirs
            checkpoints_by_stage.append(
                [path.name.split("-")[0] for path in new_dirs if any(path.iterdir())]
            )
            return stage(*args)

        return wrapper

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, track_checkpoints(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    rows = [
        (1, LONG_TEXT * 15, "north", "web"),
        (2, "karitus meksol vanpir.", "north", "web"),
    ]
    short_token_count, long_token_count = values(
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, rows), f"{tmp_path}/output"
        ),
        "n_tokens - 1",
    )
    assert long_token_count == 450_000 * short_token_count
    assert (
        checkpoints_by_stage == [[], *([name] for name in stage_names[:-1])]
        and set(checkpoint_root.glob("*/*")) == initial_dirs
    )
