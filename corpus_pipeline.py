"""Preprocess raw documents into token files for model training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the input
table directory. Stage output is checkpointed to shared storage, so losing an executor never recomputes an earlier
stage. Each checkpoint is deleted once the next is written, so at most two copies of the corpus are stored at a time.

All stages except the last preserve the input schema, including any extra columns. Every stage accepts empty input and
returns an empty result. Long texts are never truncated: a 10 MB text costs a task a few seconds and at most about
300 MB of memory.
"""

import argparse
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywright.llm import decontamination, language, minhash, mixing
from tallywright.llm.batches import limit_arrow_batch_size
from tallywright.llm.queries import (
    MIX_RULE,
    build_mix_plan,
    read_table,
    write_and_checksum_tokens,
)
from tallywright.session import get_session
from tallywright.sources.scratch import briefly_distilled


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering at least half of their words.

    The model is trained on rows with a ``lang`` label and applied to both labelled and unlabelled rows.
    """
    limit_arrow_batch_size(spark)
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    limit_arrow_batch_size(spark)
    return minhash.drop_near_duplicates(docs)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    limit_arrow_batch_size(spark)
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null is treated as a separate source. Rows with no words are dropped.
    """
    return mixing.sample_mix(
        docs, build_mix_plan(mixing.compute_document_stats(docs, MIX_RULE)), MIX_RULE
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, location: str | None = None
) -> DataFrame:
    """Write all rows, including repeats, as token ids and return their positions and checksums from the files."""
    return write_and_checksum_tokens(docs, location)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the token files to ``location``.

    If ``location`` is omitted, the files are temporary and only last until the application exits.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with ExitStack() as checkpoint_stack:
        for name, stage in transform_stages:
            with checkpoint_stack.pop_all():
                docs = checkpoint_stack.enter_context(
                    briefly_distilled(spark, name, partial(stage, spark, docs, sf_dir))
                )
        return write_stage(spark, docs, sf_dir, location)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input",
        required=True,
        help="a folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the token files and their checksums",
    )
    args = parser.parse_args()
    run(get_session(), args.input, args.output).write.parquet(
        f"{args.output}/checksums"
    )


if __name__ == "__main__":
    main()
