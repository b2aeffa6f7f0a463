"""Token ids, token counts, token files and packing against the tokenizer libraries."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from frames import documents
from pacewatch.llm import packing, token_counts, token_files
from pacewatch.llm.tokens import TextEncoder, packed
from tokenizers import Tokenizer, pre_tokenizers

ODD = [
    "", " ", "  ", "a  b", "a \n b", "\n", "a\n b ", "x<|endoftext|>y  <|endoftext|>", "don't we'll I'M 's", "a\x1cb! \x1c \x85 c",
    "İstanbul ΣΑΣ ς", "ﬁ ½ ²3 Ⅷx", "日本 語!! 🙂🙂 a", "ab" * 300, "foo.\tbar", "\x00 a\x00", "<s> </s> <0x0A>", "é́ a", "!!! ??? ...",
]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(count, seed):
    r = random.Random(seed)
    letters = "ab A.,'\n\t !é1²́ \x1c😀ßİ|<s▁"
    return ["".join(r.choice(letters) for _ in range(r.randint(1, 40))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    encoder = TextEncoder(vocabulary(name))
    library = Tokenizer.from_file(vocabulary(name))
    for text in ODD + random_texts(3000, 1):
        assert encoder.encode(text) == packed(library.encode(text, add_special_tokens=False).ids), repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_whole_documents(name, sf001):
    encoder, library = TextEncoder(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    texts = [r["text"] or "" for r in pq.read_table(f"{sf001}/documents.parquet", columns=["text"]).to_pylist()]
    texts += [t.encode("ascii", "ignore").decode() for t in texts + ODD + random_texts(2000, 9)]
    expected = [packed(ids.ids) for ids in library.encode_batch(texts, add_special_tokens=False)]
    assert list(map(encoder.encode, texts)) == expected


def test_latin_texts_are_encoded_without_remembering_words():
    encoder, library = TextEncoder(vocabulary("word_bpe_49k.json")), Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    r = random.Random(6)
    kinds = [chr(c) for c in [*range(0x180), *range(0x2010, 0x2028)] if c != 0x130]
    texts = [f"a{c}b {c}{c}1 it{c}s {c}'ll {c} " for c in kinds]
    texts += ["".join(r.choice("'''stmdrevlLE0 ,.éÀ²\n\xa0") for _ in range(r.randint(1, 30))) for _ in range(5000)]
    expected = [packed(ids.ids) for ids in library.encode_batch(texts, add_special_tokens=False)]
    assert list(map(encoder.encode, texts)) == expected
    assert not encoder.words and not encoder.runs


def test_other_ways_to_part_texts_are_left_to_the_library(tmp_path):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True, use_regex=False)
    library.save(str(tmp_path / "joined.json"))
    for text in ODD:
        expected = packed(library.encode(text, add_special_tokens=False).ids)
        assert TextEncoder(str(tmp_path / "joined.json")).encode(text) == expected


def test_counts_equal_the_library():
    counter = token_counts.PieceCounter(vocabulary("piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    texts = ODD + random_texts(3000, 2) + ["a" * 5000, "aba" * 2000]
    assert counter.count_texts(texts) == [len(ids) for ids in library.encode(texts, num_threads=1)]


def test_one_merge_a_round_gives_the_same_counts():
    counter = token_counts.PieceCounter(vocabulary("piece_bpe_32k.model"))
    words = ["▁" + w for t in random_texts(2000, 3) for w in t.split() if "▁" not in w]
    assert (counter.count(words) == counter.count(words, one_by_one=True)).all()


def test_count_rows_of_missing_and_repeated_texts(spark):
    docs = documents(spark, [(1, None), (2, ""), (3, "é a"), (3, "é a"), (None, "b")])
    rows = token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model")).collect()
    sizes = sorted((r.doc_id or 0, r.n_bytes) for r in rows)
    assert sizes == [(0, 1), (1, 0), (2, 0), (3, 4), (3, 4)]
    assert all(r.n_tokens == 0 for r in rows if not r.n_bytes)
    assert token_counts.count_tokens(docs.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0


def test_token_files_round_trip(spark):
    texts = ["some words", None, "", "more words here", "x " * 500]
    docs = documents(spark, list(zip([7, 3, 9, 1, 5], texts)))
    path = os.path.join(tempfile.mkdtemp(), "tokens")
    token_files.write_token_files(docs, path, vocabulary("byte_bpe_50k.json"), end_id=2)
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    stored = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    offsets = {r.doc_id: r for r in token_files.token_offsets(spark, path).collect()}
    for doc_id, text in sorted(zip([7, 3, 9, 1, 5], texts)):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert stored[doc_id] == ids
        found = offsets[doc_id]
        assert (found.start, found.n_tokens) == (start, len(ids))
        assert found.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("length", [1, 15, 17, 100, 2047, 2048, 2049, 5000, 1024, 1025])
def test_cuts_fill_their_places(length):
    pieces = packing.cut(length, 2048, 16)
    assert sum(pieces) == length and max(pieces) <= 2048
    for piece in pieces:
        place = 1 << (piece - 1).bit_length()
        assert place - piece <= 16


def test_packed_documents_hold_every_id_once(spark):
    texts = ["w " * n for n in (1, 5, 40, 300, 900, 2047, 2048, 5000)] + [None, ""]
    packed_rows = packing.packed_documents(documents(spark, texts), vocabulary("word_bpe_49k.json"), 1, 2048).collect()
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in packed_rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in sorted(packed_rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    tokens = sum(sequences.values())
    assert len(sequences) <= tokens / 2048 * 1.05 + 1


def test_packing_an_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert packing.packed_documents(docs, vocabulary("word_bpe_49k.json"), 1, 2048).count() == 0
