"""Full-table queries that run each operator with its production settings, as functions of (spark, data_dir).

The data directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding) and `pages` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.llm import packing, quality, secret_scan, toxicity
from cotaste.llm.embedding_dedup import group_near_duplicate_vectors
from cotaste.llm.html_extraction import extract_main_text
from cotaste.llm.jaccard_join import SimilarityConfig, group_near_duplicates
from cotaste.llm.line_dedup import remove_repeated_lines
from cotaste.llm.rows import limit_arrow_batches
from cotaste.llm.sentence_pieces import SentencePieceModel
from cotaste.llm.starter_findings import generate_synthetic_findings
from cotaste.llm.substring_dedup import remove_repeated_substrings
from cotaste.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7
LINE_EDIT_PERCENT = 5


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules certified for its language."""
    quality_df = quality.evaluate_quality(
        _load_table(spark, data_dir, "documents"),
        _load_table(spark, data_dir, "labels"),
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", failed_rules
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token IDs."""
    return build_packing_manifest(
        _load_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) for 2048-token sequences."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    chunks_df = packing.tokenize_and_chunk(
        docs_df, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksums_df = chunks_df.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(checksums_df, SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document counts and a hash of the remaining text."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    return remove_repeated_substrings(
        _load_table(spark, data_dir, "documents").select("doc_id", "text"),
        min_bytes=200,
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels of the `held_out` third from training."""
    docs_df = _load_table(spark, data_dir, "documents")
    labels_df = _load_table(spark, data_dir, "labels")
    model = toxicity.train(docs_df, labels_df.filter(~_is_held_out()))
    scored_df = docs_df.select(
        "doc_id", _is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def redacted_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with credentials redacted, plus its candidate and secret counts."""
    redacted_df = secret_scan.redact_secrets(
        _load_table(spark, data_dir, "documents"),
        secret_scan.train(generate_synthetic_findings(spark)),
    )
    return redacted_df.select("doc_id", "n_candidates", "n_secrets", "text")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9."""
    return group_near_duplicate_vectors(
        _load_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 85% on four-word shingles."""
    return group_near_duplicates(
        _load_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, percent=85),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted_df = extract_main_text(_load_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_subtrees",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that match an earlier line exactly, or within an edit distance of two or 5% of their length."""
    docs_df = _load_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs_df, edit_percent=LINE_EDIT_PERCENT)


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    model = SentencePieceModel.load(
        _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    encoded_df = _load_table(spark, data_dir, "documents").select(
        "doc_id", model.encode("text").alias("encoded")
    )
    return encoded_df.select(
        "doc_id", "encoded.*", F.size("encoded.ids").cast("bigint").alias("n_tokens")
    )


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, data_dir, table_name)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
