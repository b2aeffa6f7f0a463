"""Aligned tokens of two vocabularies against a plain loop over the libraries' tokens."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from frames import documents
from pacewatch.llm import alignment, queries
from test_tokens import ODD, random_texts, vocabulary
from tokenizers import Tokenizer

BYTE_LEVEL, PIECES = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def by_hand():
    """A function from a text to its groups: lists of A ids and of B ids that end together."""
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(x): x for x in shown}
    value |= {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        sides = (
            [(i, bytes(value[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
            [(i, piece_bytes(i)) for i in b.encode(text)],
        )
        if any(b"".join(s for _, s in side) != (" " + text).encode() for side in sides):
            return []
        found, left, right, place = [([], [])], 0, 0, [0, 0]
        while place[0] < len(sides[0]) or place[1] < len(sides[1]):
            side = int(left > right)
            i, spelled = sides[side][place[side]]
            place[side] += 1
            found[-1][side].append(i)
            left, right = (left, right + len(spelled)) if side else (left + len(spelled), right)
            if left == right:
                found.append(([], []))
        return found[:-1]

    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


def test_groups_and_links_equal_a_plain_loop(by_hand):
    aligner = alignment.Aligner(BYTE_LEVEL, PIECES)
    texts = ODD + random_texts(1500, 4) + ["aba" * 700, "a▁b", " " * 100 + "x", "<|endoftext|>"]
    n_a, n_b, n_groups, n_links, groups, links, times = (c.to_pylist() for c in aligner.align(texts))
    for k, text in enumerate(texts):
        expected = by_hand(text)
        pairs = Counter(a * 32_000 + b for side_a, side_b in expected for a in side_a for b in side_b)
        assert groups[k] == written(expected), repr(text)
        assert (n_a[k], n_b[k]) == tuple(sum(len(group[side]) for group in expected) for side in (0, 1))
        assert (n_groups[k], n_links[k]) == (len(expected), pairs.total())
        assert dict(zip(links[k], times[k])) == pairs


@pytest.mark.parametrize("sent", [alignment.SENT_LINKS, 0])
def test_measures_of_a_table(spark, by_hand, tmp_path, monkeypatch, sent):
    """With copies, missing, empty and long texts; the counts of links sent to all or shuffled."""
    monkeypatch.setattr(alignment, "SENT_LINKS", sent)
    texts = ["same words here"] * 9 + [None, "", "a▁b", "other words here", "words " * 4000] + random_texts(40, 6)
    rows = [*enumerate(texts), (None, "other words here"), (3, "same words here")]
    docs = documents(spark, rows).withColumnRenamed("source", "links")
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    held, per_row = Counter(), []
    for doc_id, text in rows:
        groups = by_hand(text)
        per_row.append((doc_id, groups, [(a, b) for side_a, side_b in groups for a in side_a for b in side_b]))
        held.update(set(per_row[-1][2]))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    expected = sorted(
        (
            -1 if doc_id is None else doc_id, len(groups), len(links), sum(held[x] == best[x[0]] for x in links),
            sum(held[x] for x in links), hashlib.sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, groups, links in per_row
    )
    found = queries.vocabulary_alignment(spark, str(tmp_path)).collect()
    assert expected == sorted(
        (-1 if r.doc_id is None else r.doc_id, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in found
    )


def test_an_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    aligned = alignment.align_texts(docs, BYTE_LEVEL, PIECES)
    assert alignment.measure_documents(docs, aligned, 32_000).count() == 0
