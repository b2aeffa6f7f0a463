"""Corpus jobs of (spark, folder of the tables): each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch.llm import (
    alignment, decontamination, divergence, license_scan, near_duplicates, packing, personal_data, piece_encoding,
    quality_rules, repeated_lines, sharding, token_counts, token_files,
)
from pacewatch.session import fresh_path


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Count the tokens of all documents and mark those over a context of 4096 tokens."""
    counts = token_counts.count_tokens(_documents(spark, root), _vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by quality rules learned from the labelled ones."""
    judged = quality_rules.judge(_documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    return judged.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Find the documents that hold benchmark questions, and which."""
    return decontamination.contaminated(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def texts_without_repeated_runs(spark: SparkSession, root: str) -> DataFrame:
    """Cut later copies of line runs of 50 words or more out of all documents."""
    cleaned = repeated_lines.remove_repeated_lines(_documents(spark, root), min_words=50)
    return cleaned.select("doc_id", "text", "removed_lines")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, root), width=4, percent=80)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Label all documents with the licences that their notices name."""
    return license_scan.scan_licenses(_documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Find personal data and secrets in all documents."""
    return personal_data.personal_data(_documents(spark, root))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 24 shards with the corpus's mixture of sources."""
    return sharding.document_shards(_documents(spark, root), shards=24)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens, one row per piece."""
    pieces = packing.token_pieces(_documents(spark, root), _vocabulary("word_bpe_49k.json"), end_id=1, capacity=2048)
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(slim, capacity=2048).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as ORC and describe each document from the files."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, root), path, _vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.token_offsets(spark, path)


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents to pieces, decode them again and give digests of ids and texts."""
    model = _vocabulary("piece_bpe_32k.model")
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(_documents(spark, root), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def vocabulary_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Align the tokens of all documents in two vocabularies and measure how usual their links are."""
    docs, model = _documents(spark, root), _vocabulary("piece_bpe_32k.model")
    aligned = alignment.align_texts(docs, _vocabulary("byte_bpe_50k.json"), model)
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignment.measure_documents(docs, aligned, pieces=32_000).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Compare the sources of each language over all documents by the terms they use."""
    return divergence.source_divergence(_documents(spark, root), min_documents=10, top=10)
