"""Queries that run the corpus operators with production settings on full tables from a data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallywright.llm import (
    alignment,
    decontamination,
    embeddings,
    extraction,
    language,
    minhash,
    mixing,
    pii,
    prefix_trie,
    quality,
    token_store,
    toxicity,
    vector_search,
)
from tallywright.llm.digests import compute_id_digests
from tallywright.llm.pii_labelers import BASE_KINDS
from tallywright.llm.vocabularies import read_vocabulary
from tallywright.operators.frames import project
from tallywright.operators.joins import look_up
from tallywright.sources.scratch import materialize, scratch_location

# Predicates for the documents held out of training for evaluation. Rows with a null id are in neither split.
LANGUAGE_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
LABELS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
MIX_RULE = mixing.MixConfig(budget=1.0, max_copies=3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
GRID_SCALE = 64
N_NEIGHBOURS = 20
IS_QUERY = "vec_id % 20 = 0"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model trained with 20% of the documents held out."""
    documents = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(documents.filter(f"NOT ({LANGUAGE_HELD_OUT})"))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    return predictions.selectExpr(
        "doc_id", f"({LANGUAGE_HELD_OUT}) IS TRUE AS held_out", "lang_pred", "score"
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, removing menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extraction.extract_main_text(pages, extraction.fit_extractor(pages)).drop(
        "html"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the base spans, plus all spans formatted as kind:start:end."""

    def format_spans_sql(spans_column: str) -> str:
        return f"array_join(transform({spans_column}, span -> concat(span.kind, ':', span.start, ':', span.end)), ',')"

    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    candidates = materialize(pii.with_candidates(documents).drop("text"), "candidates")
    detections = pii.select_spans(candidates, pii.fit_to_candidates(candidates))
    detections = project(
        detections, "doc_id", every="spans", base="filter(spans, span -> span.base)"
    )
    count_exprs = {
        f"n_{kind}": f"bigint(size(filter(base, span -> span.kind = '{kind}')))"
        for kind in BASE_KINDS
    }
    return project(
        detections,
        "doc_id",
        **count_exprs,
        base_sha256=f"sha2({format_spans_sql('base')}, 256)",
        spans=format_spans_sql("every"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return minhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicate links and group of every embedding, using cosine similarity >= 0.95."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset, length and checksum."""
    return write_and_checksum_tokens(read_table(spark, data_dir, "documents"))


def write_and_checksum_tokens(
    documents: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and return its checksums. Without a ``location``, it lasts until the application exits."""
    spark = documents.sparkSession
    location = location or scratch_location(spark, "tokens")
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_token_store(documents, location, tokenizer_path, END_ID)
    return token_store.compute_checksums(token_store.read_token_store(spark, location))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix whose source weights cycle through 5, 2 and 1."""
    document_stats = mixing.compute_document_stats(
        read_table(spark, data_dir, "documents"), MIX_RULE
    )
    allocations = mixing.allocate_copies(document_stats, build_mix_plan(document_stats))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_mix_plan(document_stats: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        document_stats,
        mixing.assign_cyclic_weights(document_stats, SOURCE_WEIGHTS),
        MIX_RULE,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model trained with 25% of the labels held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        documents, _read_training_labels(spark, data_dir, "toxic")
    )
    return _threshold_scores(
        toxicity.score_toxicity(documents, model), TOXICITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or lightly edited, and which one."""
    documents = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, matches)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good prose, using a model trained with 25% of the labels held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    features = materialize(
        quality.with_statistics(documents).drop("text"), "statistics"
    )
    model = quality.fit_quality_model(
        features, _read_training_labels(spark, data_dir, "quality")
    )
    return _threshold_scores(quality.score_quality(features, model), QUALITY_THRESHOLD)


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversation prefix trie, with a checksum of the conversations that end at it."""
    trie = prefix_trie.build_trie(turns, conversations)
    (max_ends,) = trie.nodes.selectExpr("coalesce(max(n_ends), 0)").first()
    # A node with a single conversation already stores its id, so only endings at shared nodes need aggregating.
    shared_endings = look_up(
        trie.endings,
        trie.nodes.filter("n_convs > 1 AND n_ends > 0").select("node"),
        ["node"],
        "semi",
    )
    digests = materialize(
        compute_id_digests(shared_endings, "node", "conv_id", max_ends), "endings"
    )
    report_columns = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    checksum_expr = "coalesce(sha256, sha2(concat_ws('', if(n_ends > 0, string(conv_id), NULL)), 256))"
    return project(
        look_up(trie.nodes, digests, ["node"]),
        *report_columns,
        ends_sha256=checksum_expr,
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by their corpus frequency."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizer_pair = alignment.TokenizerPair.of(
        *(read_vocabulary(directory / name) for name in ALIGNED_TOKENIZER_FILES)
    )
    encoded = materialize(
        alignment.encode_with_both_tokenizers(
            read_table(spark, data_dir, "documents"), tokenizer_pair
        ),
        "encoded",
    )
    scored = alignment.score_alignments(
        encoded, tokenizer_pair, alignment.count_links(encoded, tokenizer_pair)
    )
    return project(
        scored,
        "* EXCEPT (groups)",
        groups_sha256="if(n_groups = 0, '', sha2(groups, 256))",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = vector_search.quantize_vectors(
        read_table(spark, data_dir, "embeddings"), GRID_SCALE
    )
    return vector_search.search_top_k(
        vector_search.build_index(vectors), vectors.filter(IS_QUERY), N_NEIGHBOURS
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    return project(
        read_table(spark, data_dir, "labels").filter(f"NOT ({LABELS_HELD_OUT})"),
        "doc_id",
        label=label_column,
    )


def _threshold_scores(scored: DataFrame, threshold: float) -> DataFrame:
    held_out_expr = f"({LABELS_HELD_OUT}) IS TRUE AS held_out"
    return scored.selectExpr(
        "doc_id", held_out_expr, "score", f"int(score >= {threshold}D) AS predicted"
    )
