"""How the words of each source differ from its language and from the language's other sources."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pacewatch.llm.storage import stored
from pacewatch.llm.tokens import slices
from pacewatch.session import ship_package

#: What parts terms: all of ASCII but letters.
BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Shares are whole numbers of this unit, so all sums are exact.
UNIT = 1_000_000_000
#: Kept terms up to which they are sent to all executors, about 200 MB; beyond, the join is shuffled.
SENT_TERMS = 3_000_000
#: Bytes of text whose terms are counted together; bounds a worker's memory.
TOGETHER = 8_000_000
#: Cells of a block of terms by sources; bounds a worker's memory.
CELLS = 1_000_000
COUNTS = "lang string, source string, term string, n long, docs long"
SCORES = "lang string, source string, part string, item string, value long"


def _block_counts(block: pa.RecordBatch) -> pa.Table:
    """The counts of a few texts, with coded names."""
    words = pc.split_pattern_regex(pc.ascii_lower(block.column("text")), BETWEEN)
    terms = words.flatten().dictionary_encode()
    of = {name: block.column(name).dictionary_encode() for name in ("lang", "source")}
    found = pa.table({"doc": pc.list_parent_indices(words), "term": terms.indices})
    found = found.filter(pc.not_equal(terms.indices, pc.index(terms.dictionary, "")))
    per_doc = found.group_by(["doc", "term"], use_threads=False).aggregate([([], "count_all")])
    for name in of:
        per_doc = per_doc.append_column(name, of[name].indices.take(per_doc["doc"]))
    sums = per_doc.group_by(["lang", "source", "term"], use_threads=False).aggregate(
        [("count_all", "sum"), ("count_all", "count")]
    )
    coded = [
        pa.DictionaryArray.from_arrays(sums[name].combine_chunks(), codes.dictionary)
        for name, codes in (of | {"term": terms}).items()
    ]
    return pa.table([*coded, sums["count_all_sum"], sums["count_all_count"]], ["lang", "source", "term", "n", "docs"])


def _counted(batches):
    """Occurrences of each term, and documents with it, by language and source."""
    for batch in batches:
        blocks = [_block_counts(b) for b in slices(batch, pc.binary_length(batch.column("text")), TOGETHER)]
        if not blocks:
            continue
        sums = pa.concat_tables(blocks).unify_dictionaries().group_by(["lang", "source", "term"], use_threads=False)
        sums = sums.aggregate([("n", "sum"), ("docs", "sum")]).rename_columns(["lang", "source", "term", "n", "docs"])
        del blocks
        for rows in sums.to_batches(max_chunksize=100_000):
            spelled = [c.dictionary_decode() if pa.types.is_dictionary(c.type) else c for c in rows.columns]
            yield pa.record_batch(spelled, rows.schema.names)


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares of counts in UNIT, exact for totals up to 9e13: 1 + floor(UNIT * (count + 2) / (total + 2 * terms))."""
    # In two steps, as the whole product may not fit into 64 bits.
    high, rest = np.divmod((counts + 2) * 100_000, total + 2 * terms)
    return 1 + high * (UNIT // 100_000) + rest * (UNIT // 100_000) // (total + 2 * terms)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The triangular divergence of single shares, floored."""
    return (p - q) ** 2 // (p + q)


def _scored(batches, groups: dict, top: int):
    """Divergences of the terms in each batch: sums for pairs of sources, and each source's best terms.

    ``groups`` gives of each language its number of kept terms, their occurrences, its sources and theirs.
    """
    for batch in batches:
        scores = []
        langs = batch.column("lang")
        for lang in langs.unique().to_pylist():
            rows = batch.filter(pc.equal(langs, lang))
            terms, total, sources, totals = groups[lang]
            place = {s: k for k, s in enumerate(sources)}
            sums = np.zeros((len(sources), len(sources)), np.int64)
            best = [[] for _ in sources]
            step = max(1, CELLS // len(sources))
            for start in range(0, len(rows), step):
                block = rows.slice(start, step)
                held = block.column("held")
                of = pc.list_parent_indices(held).to_numpy()
                held = held.flatten()
                counts = np.zeros((len(block), len(sources)), np.int64)
                counts[of, [place[s] for s in held.field("source").to_pylist()]] = held.field("n").to_numpy()
                p = shares(counts, np.array(totals, np.int64), terms)
                for k in range(len(sources)):
                    sums[k] += divergence(p[:, k : k + 1], p).sum(axis=0)
                whole = shares(counts.sum(axis=1, keepdims=True), np.int64(total), terms)
                more = np.where((counts > 0) & (p > whole), divergence(p, whole), -1)
                names = block.column("term")
                for k in range(len(sources)):
                    high = more[:, k]
                    if len(high) > top:  # ties with the last one stay
                        high = np.where(high >= np.partition(high, -top)[-top], high, -1)
                    chosen = np.flatnonzero(high >= 0)
                    best[k] += zip(high[chosen].tolist(), names.take(pa.array(chosen)).to_pylist())
            for k, source in enumerate(sources):
                scores += [(lang, source, "pair", s, v) for s, v in zip(sources, sums[k].tolist()) if s != source]
                scores += [(lang, source, "term", t, v) for v, t in best[k]]
        columns = zip(*scores) if scores else [[]] * 5
        kinds = [pa.string()] * 4 + [pa.int64()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the sources of each language by their terms: lang, source, part, item, value, rank.

    Terms are runs of letters and of characters beyond ASCII, A to Z in lower case.  A language
    keeps those in ``min_documents`` of its documents.  Part ``pair`` holds the divergence from
    every other source of the language, summed over all kept terms.  Part ``term`` holds the
    ``top`` terms that a source uses more than its language does.  Ranks count from 1 by falling
    value, equal values by item.  Missing texts, languages and sources count as empty; repeated
    rows all count; a source without terms still has its pairs; an empty table gives no rows.

    The sources of all languages are gathered on the driver.  The result has a row for every two
    of them, so they are few against it.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = stored(docs.mapInArrow(_counted, COUNTS), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    kept = stored(kept.select("lang", "term"), "kept-terms")
    if kept.count() <= SENT_TERMS:
        kept = F.broadcast(kept)
    merged = counts.join(kept, ["lang", "term"]).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    merged = stored(merged, "merged-terms")

    sources = stored(
        docs.select("lang", "source").distinct()
        .join(merged.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").fillna(0, ["n"]),
        "sources",
    )
    sizes = merged.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    listed = sources.groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("held"))
    groups = {
        r.lang: (r.terms, r.total, [s.source for s in r.held], [s.n for s in r.held])
        for r in listed.join(sizes, "lang").collect()
    }
    shards = merged.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    scores = stored(shards.mapInArrow(partial(_scored, groups=groups, top=top), SCORES), "divergences")

    # Languages without kept terms have no shard; their sources don't diverge.
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    pairs = pairs.where("source != item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).alias("value"))
    summed = scores.union(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
