"""Prepares a corpus for training: bad, repeated and leaked text goes, the rest is packed.

Every stage takes (spark, docs, root) and returns a DataFrame; root holds the tables of labels and
benchmark questions.  ``run`` writes each result under spark.checkpoint.dir and starts the next
stage from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacewatch.llm import decontamination, near_duplicates, packing, quality_rules, repeated_lines
from pacewatch.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    judged = quality_rules.judge(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judged.where("kept").select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without later copies of line runs; those left without a word go.

    ``n_chars`` follows the shorter texts.  Documents that lost nothing stay as they are.
    """
    cleaned = repeated_lines.remove_repeated_lines(docs, min_words=50)
    cleaned = cleaned.where(~((F.col("removed_lines") > 0) & ~F.regexp_like("text", F.lit("[^ \\t-\\r]"))))
    if "n_chars" in docs.columns:
        length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs, width=5, percent=80)
    return docs.join(stored(groups.where("NOT kept").select("doc_id").distinct(), "duplicates"), "doc_id", "left_anti")


def without_benchmark_questions(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 2048 token ids, one row per piece of a document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(docs, vocabulary, end_id=1, capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark questions", without_benchmark_questions),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
