"""Divergences of sources against a plain loop in whole numbers of any size."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pacewatch.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, term string, n long"


def by_hand(rows, min_documents, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = [
            re.sub("[A-Z]", lambda m: m[0].lower(), w)
            for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        ]
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    result = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        groups = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(groups.values(), Counter())

        def share(count, t):
            return 1 + 10**9 * (count[t] + 2) // (sum(count[x] for x in kept) + 2 * len(kept))

        p = {s: {t: share(c, t) for t in kept} for s, c in groups.items()}
        q = {t: share(whole, t) for t in kept}
        for s in groups:
            pairs = [(sum((a - b) ** 2 // (a + b) for a, b in zip(p[s].values(), p[o].values())), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]), t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                result += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ordered, 1)]
    return sorted(result)


def compared(spark, rows, **options):
    docs = spark.createDataFrame([(k, *r, "x", 1) for k, r in enumerate(rows)], COLUMNS).repartition(3)
    found = divergence.source_divergence(docs, **options).collect()
    assert sorted((r.lang, r.source, r.part, r.item, r.value, r["rank"]) for r in found) == by_hand(
        rows, options["min_documents"], options["top"]
    )
    return found


@pytest.mark.parametrize("cells, sent", [(1_000_000, 3_000_000), (7, 0)])
def test_sources_equal_a_plain_loop(spark, monkeypatch, cells, sent):
    """In large and small blocks; kept terms sent to all or shuffled.  Ties, missing and very long texts."""
    monkeypatch.setattr(divergence, "SENT_TERMS", sent)
    monkeypatch.setattr(divergence, "CELLS", cells)
    r = random.Random(3)
    words = ["the", "The", "É1é", "été", "a-b", "\x00x", "日本", "İ", "tie", "eit"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [
        (" ".join(r.choices(words, k=r.randint(0, 30))), r.choice(["en", "de", None]), r.choice(["a", "b", "ß", None]))
        for _ in range(150)
    ]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), ("the long " * 20_000, "en", "a")] + [rows[0]] * 5
    found = compared(spark, rows, min_documents=4, top=5)
    assert {x.value for x in found if x.lang == "fr"} == {0}


def test_an_empty_table(spark):
    assert compared(spark, [], min_documents=1, top=3) == []


def test_shares_are_exact_beyond_64_bits():
    counts, total = np.array([0, 7, 10**12, 8 * 10**13]), np.int64(8 * 10**13 + 10**12 + 7)
    expected = [1 + 10**9 * (int(c) + 2) // (int(total) + 8) for c in counts]
    assert divergence.shares(counts, total, 4).tolist() == expected


def test_counting_a_large_batch_takes_little_memory():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(10_000)]
    names = {"lang": ["en"] * len(texts), "source": ["web"] * len(texts)}
    batch = pa.record_batch({"text": texts} | names)
    usual = pa.default_memory_pool()
    watched = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(watched)
    try:
        counted = sum(sum(part.column("n").to_pylist()) for part in divergence._counted([batch]))
    finally:
        pa.set_memory_pool(usual)
    assert counted == 300 * len(texts)
    assert watched.max_memory() < 3 * batch.nbytes
