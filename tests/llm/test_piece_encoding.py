"""Piece ids and decoded texts against the sentencepiece library."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from frames import documents
from pacewatch.llm import piece_encoding, queries
from test_tokens import ODD, random_texts, vocabulary

MODEL = vocabulary("piece_bpe_32k.model")
LONG = ["a" * 5000, "aba" * 2000, " " * 3000, "x" + " " * 49 + "y", "▁ ▁▁ a▁  b", "q7Zx" * 900, "word " * 3000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(library):
    codec = piece_encoding.PieceCodec(MODEL)
    texts = ODD + LONG + random_texts(4000, 5)
    expected = library.encode(texts, num_threads=1)
    lists = piece_encoding.id_lists(codec.encode(texts))
    assert lists.to_pylist() == expected
    assert codec.decode(lists.values.to_numpy(), lists.offsets.to_numpy()) == library.decode(expected)


def test_any_ids_decode_as_the_library_does(library):
    """Also control ids, the unknown id and broken characters."""
    codec = piece_encoding.PieceCodec(MODEL)
    random = np.random.default_rng(7)
    lists = [random.integers(0, 400, n).tolist() for n in random.integers(0, 9, 500)] + [[], [1, 29871], [0]]
    bounds = np.cumsum([0, *map(len, lists)])
    assert codec.decode(np.concatenate(lists).astype(np.int32), bounds) == [library.decode(x) for x in lists]


def test_forgotten_words_are_merged_again(monkeypatch, library):
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 10)
    codec = piece_encoding.PieceCodec(MODEL)
    for text in random_texts(50, 8):
        assert np.frombuffer(codec.encode([text])[0], np.int32).tolist() == library.encode(text)


def test_another_kind_of_model_is_refused(tmp_path):
    with pytest.raises(Exception):
        piece_encoding.PieceCodec(vocabulary("word_bpe_49k.json"))


def test_rows_of_missing_and_repeated_texts(spark, library):
    docs = documents(spark, [(1, None), (2, ""), (3, "é a"), (3, "é a"), (None, "b"), (4, LONG[-1])])
    encoded = piece_encoding.encode_pieces(docs.withColumn("ids", docs.text), MODEL)
    rows = sorted((r.doc_id or 0, r.ids, r.text) for r in piece_encoding.decode_pieces(encoded, MODEL).collect())
    ids = library.encode
    assert rows == [
        (0, ids("b"), "b"), (1, [], ""), (2, [], ""), (3, ids("é a"), "é a"), (3, ids("é a"), "é a"), (4, ids(LONG[-1]), LONG[-1]),
    ]
    assert piece_encoding.decode_pieces(encoded.limit(0), MODEL).count() == 0
    missing = spark.createDataFrame([(1, None), (2, [306])], "doc_id long, ids array<int>")
    assert [r.text for r in piece_encoding.decode_pieces(missing, MODEL).collect()] == ["", library.decode([306])]


def test_digests_of_a_table(spark, library, tmp_path):
    texts = [None, "", "Some words, twice. Some words", "日本 語!! 🙂"]
    documents(spark, texts).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    for r in queries.piece_round_trips(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_large_batches_are_handed_on_in_parts(library):
    """A worker holds the ids and texts of a part only."""
    texts = [f"{i} " + "some words " * 20_000 for i in range(12)] + [None, ""]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    encoded = list(piece_encoding._encoded([batch], MODEL))
    assert len(encoded) > 2
    assert [x for part in encoded for x in part.column("ids").to_pylist()] == library.encode([t or "" for t in texts])
    whole = pa.Table.from_batches(encoded).combine_chunks().to_batches()
    ids = pa.concat_arrays([whole[0].column("ids")] * 4)
    repeated = pa.record_batch([pa.array(range(len(ids))), ids], ["doc_id", "ids"])
    decoded = list(piece_encoding._decoded([repeated], MODEL))
    assert len(decoded) > 1
    assert [x for part in decoded for x in part.column("text").to_pylist()] == [t or "" for t in texts] * 4
