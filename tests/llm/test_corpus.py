"""Shards and the whole pipeline."""

import collections
import os
import tempfile
import zlib

from frames import documents, words

import corpus_pipeline
from pacewatch.llm import sharding
from pyspark.sql import functions as F


def test_shards_match_the_mixture(spark):
    sources = ["hot"] * 400 + ["b"] * 150 + ["c"] * 49 + [None]
    docs = documents(spark, [f"t{i}" for i in range(600)], sources)
    rows = sharding.assign_shards(docs, shards=7).collect()
    by_shard = collections.defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    assert sorted(by_shard) == list(range(7)) and len({row.doc_id for row in rows}) == 600
    sizes = [len(x) for x in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1
    for shard in by_shard.values():
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        counts = collections.Counter(row.source for row in shard)
        assert abs(counts["hot"] - 400 / 7) <= 2 and abs(counts["b"] - 150 / 7) <= 2


def test_many_small_sources_spread_over_blocks(spark, monkeypatch):
    positions = []
    ranked = sharding.ranked
    monkeypatch.setattr(sharding, "ranked", lambda rows, group, *rest: positions.append(rows) or ranked(rows, group, *rest))
    docs = spark.range(100_000).selectExpr("id AS doc_id", "concat('host', id) AS source")
    shards = sharding.assign_shards(docs, shards=24).groupBy("shard").count().collect()
    assert len(shards) == 24 and max(s["count"] for s in shards) - min(s["count"] for s in shards) <= 1
    largest = positions[1].groupBy(F.floor(F.col("fraction") * 4096)).count().agg(F.max("count")).first()[0]
    assert largest < 100


def test_document_shards_match_plain_counting(spark):
    texts = ["é" * 3, "", None, "a b", "a b", *(f"text {i}" for i in range(95))]
    rows = sharding.document_shards(documents(spark, texts, [f"s{i % 7}" for i in range(100)]), shards=24).collect()
    places = collections.defaultdict(list)
    for row in rows:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
        places[row.shard].append(row.slot)
    assert sorted(row.doc_id for row in rows) == list(range(100)) and sorted(places) == list(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert {len(slots) for slots in places.values()} == {4, 5}


def test_shards_of_few_repeated_and_no_rows(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)]).selectExpr("*", "1 AS shard", "'x' AS block")
    rows = sharding.assign_shards(docs, shards=24).collect()
    assert len(rows) == 3 and {row.slot for row in rows} == {0} and {row.block for row in rows} == {"x"}
    assert sharding.assign_shards(docs.limit(0), shards=24).count() == 0


def test_written_shards_keep_their_order(spark):
    path = os.path.join(tempfile.mkdtemp(), "shards")
    assigned = sharding.assign_shards(documents(spark, [f"t{i}" for i in range(50)]), shards=3)
    sharding.write_shards(assigned, path)
    for shard in range(3):
        slots = [row.slot for row in spark.read.parquet(f"{path}/shard={shard}").collect()]
        assert sorted(slots) == list(range(len(slots)))


def corpus(spark, texts, root):
    documents(spark, texts).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    question = words(900, 20)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return question


def test_pipeline_keeps_clean_documents(spark):
    root = tempfile.mkdtemp()
    repeated = words(500, 60)
    near = words(600, 40).split()
    texts = [
        words(0, 100), f"{words(1, 30)}\n{repeated}", f"{words(2, 30)}\n{repeated}", repeated, "too short", None,
        " ".join(near), " ".join([*near[:-1], "other"]), f"{words(3, 30)} {words(900, 20)} {words(4, 30)}",
    ]
    corpus(spark, texts, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append(sorted(row.doc_id for row in docs.collect()))
    assert left == [[0, 1, 2, 3, 6, 7, 8], [0, 1, 2, 6, 7, 8], [0, 1, 2, 6, 8], [0, 1, 2, 6]]
    kept = {row.doc_id: row for row in docs.collect()}
    assert kept[2].text == words(2, 30) and kept[2].n_chars == len(words(2, 30)) and kept[1].text == texts[1]
    assert {row.doc_id for row in corpus_pipeline.run(spark, root).collect()} == {0, 1, 2, 6}


def test_pipeline_of_an_empty_corpus(spark):
    root = tempfile.mkdtemp()
    corpus(spark, [], root)
    assert corpus_pipeline.run(spark, root).count() == 0
