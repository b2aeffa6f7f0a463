"""Token ids of documents in ORC files, sorted and indexed by document id."""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacewatch.llm.storage import stored
from pacewatch.llm.tokens import encoder, packed
from pacewatch.session import ship_package


def _encoded(batches, path: str, end: bytes):
    encode = encoder(path).encode
    for batch in batches:
        ids = [encode(text or "") + end for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["doc_id", "ids"])


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write (doc_id, ids) as ORC.

    Rows are dealt by ranges of ``doc_id`` and sorted, so a file holds neighbouring documents,
    its stripes and row groups carry narrow ranges of ids in their indexes, and a Bloom filter
    lets a search for single documents skip the rest.  Ids are stored run-length encoded.
    A missing text counts as empty and yields the end id alone; rows without ``doc_id`` come
    first; repeated rows stay; an empty table gives a folder without rows.
    """
    ship_package(docs.sparkSession)
    (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(partial(_encoded, path=vocabulary, end=packed([end_id])), "doc_id long, ids array<int>")
        .write.option("orc.create.index", "true").option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", str(64 << 20))
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: doc_id and ids."""
    return spark.read.schema("doc_id long, ids array<int>").orc(path)


def _summed(batches):
    for batch in batches:
        lists = batch.column("ids")
        values, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        crcs = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.record_batch(
            [batch.column("file"), batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)), pa.array(crcs, pa.int64())],
            ["file", "doc_id", "n_tokens", "ids_crc32"],
        )


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Each document's start in the whole stream of ids, its length and its checksum.

    Files follow each other by their smallest ``doc_id``, as they were written; a running sum
    within each file is added to the ids of the files before it.
    """
    ship_package(spark)
    sums = stored(
        read_token_files(spark, path).select(F.input_file_name().alias("file"), "doc_id", "ids")
        .mapInArrow(_summed, "file string, doc_id long, n_tokens long, ids_crc32 long"),
        "token-sums",
    )
    files = sums.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("first")) - F.col("n")).alias("before"))
    earlier = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    return sums.join(files, "file").select(
        "doc_id", (F.col("before") + earlier - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
