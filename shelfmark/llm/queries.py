"""Corpus operators configured with production settings. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from shelfmark.llm.exact_dedup import DigestIndex, find_exact_duplicates
from shelfmark.llm.language import identify_languages, train_dictionaries
from shelfmark.llm.lexical_search import rank_documents
from shelfmark.llm.line_dedup import remove_repeated_lines
from shelfmark.llm.minhash import MinHash
from shelfmark.llm.mixing import schedule_blocks
from shelfmark.llm.near_dedup import find_near_copies
from shelfmark.llm.neighbours import build_graph_index, search_graph_index
from shelfmark.llm.packing import tokenize_and_split, pack_pieces
from shelfmark.llm.pretokens import resolve_tokenizer_path
from shelfmark.llm.quality import evaluate_quality, train_line_model
from shelfmark.llm.substring_dedup import remove_repeated_strings
from shelfmark.llm.token_counts import count_tokens
from shelfmark.llm.url_filter import RULES_SCHEMA, apply_url_rules
from shelfmark.session import new_scratch_folder
from shelfmark.sources.tables import load, load_repartitioned

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
LONG_DOCUMENT_TOKENS = 2048

# Default URL rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def source_mix_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule each document's blocks in a data mix that downweights large sources."""
    return schedule_blocks(load(spark, data_dir, "documents"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each text."""
    return remove_repeated_lines(load_repartitioned(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using a line model trained on the labelled documents."""
    docs = load_repartitioned(spark, data_dir, "documents")
    return evaluate_quality(
        docs, train_line_model(docs, load(spark, data_dir, "labels"))
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's bytes covered by duplicate 200-byte substrings, with a digest of the remaining bytes."""
    return remove_repeated_strings(
        load_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 4096-token sequences, replacing its ids with a checksum."""
    pieces = tokenize_with_defaults(load_repartitioned(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def tokenize_with_defaults(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the default tokenizer and split the ids to fit the sequence length."""
    return tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule that applies to each page's URL. Pages that match no rule are allowed."""
    return apply_url_rules(
        load(spark, data_dir, "pages"), spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than 2048 tokens."""
    counts = count_tokens(
        load_repartitioned(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    )
    return counts.withColumn("over_limit", col("n_tokens") > LONG_DOCUMENT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = load(spark, data_dir, "embeddings")
    return search_graph_index(
        build_graph_index(vectors),
        vectors.filter("vec_id % 100 = 0"),
        exclude_self=True,
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return find_near_copies(
        load_repartitioned(spark, data_dir, "documents"),
        MinHash(shingle_words=3, threshold=0.85),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest to measure accuracy."""
    docs = load_repartitioned(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and select one to keep per group, using a new index loaded in two batches."""
    index = DigestIndex.open(spark, new_scratch_folder(spark, "digest-index"))
    return find_exact_duplicates(
        load_repartitioned(spark, data_dir, "documents"), index, n_deliveries=2
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item, as the likeliest sources of contamination."""
    return rank_documents(
        load_repartitioned(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2
