"""Near-duplicate documents: a Hamming join of MinHash signatures, confirmed on full sets."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.components import components
from pacewatch.llm.prefilter import with_likely_partner
from pacewatch.llm.shingles import MIX, Signer, shingle_set
from pacewatch.llm.storage import stored
from pacewatch.session import ship_package

#: The signature has CHUNKS parts of CHUNK components; in one of them at most one may differ.
#: So all pairs are found that differ in under 2 * CHUNKS components, and a pair of sets with a
#: similarity of 0.8 is missed with a probability of 0.18 ** CHUNKS, about one in a million.
CHUNKS, CHUNK = 8, 4
#: Documents of one group, and shingles in them, that are compared in one go; larger groups are split into blocks.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """A hash of each chunk of the signature without each one of its components."""
    keys = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK) * MIX
    parts = signature.astype(np.uint64).reshape(CHUNKS, CHUNK)
    for k in range(1, CHUNK):
        keys = (keys ^ (keys >> np.uint64(29))) * MIX + np.roll(parts, -k, axis=1)
    return ((keys ^ (keys >> np.uint64(32))) * MIX).ravel().view(np.int64)


SIGNED = "doc_id long, n_shingles long, set_id binary, keys array<long>"


def _signed(batches, width: int):
    signer = Signer(CHUNKS * CHUNK)
    for batch in batches:
        sizes, ids, keys = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py() or "", width)
            sizes.append(len(found))
            ids.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            keys.append(chunk_keys(signer.sign(found)) if len(found) else None)
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_id", "keys"],
        )


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among sets that join them into the same components as all links do.

    Each set is compared with all of those larger ones that are not too large to be similar.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    known, members = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        last = i + 1 + np.searchsorted(percent * sizes[i + 1 :], 100 * sizes[i], "right")
        if last == i + 1 or (group[i + 1 : last] == group[i]).all():
            continue
        inside = np.zeros(len(known), bool)
        inside[members[ends[i] : ends[i + 1]]] = True
        both = np.add.reduceat(inside[members[ends[i + 1] : ends[last]]], ends[i + 1 : last] - ends[i + 1], dtype=np.int64)
        for j in i + 1 + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1 : last] - both)):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((int(order[i]), int(order[j])))
    return links


def apart_from(start: int, count: int, links: list[tuple[int, int]]) -> list[int]:
    """Those of ``count`` nodes that no chain of links joins to ``start``."""
    near = [[] for _ in range(count)]
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    reached, ahead = {start}, [start]
    while ahead:
        for node in near[ahead.pop()]:
            if node not in reached:
                reached.add(node)
                ahead.append(node)
    return [node for node in range(count) if node not in reached]


def _linked(batches, width: int, percent: int):
    """Spanning links (a, b) of each group of rows; a group may run over several batches.

    Where a group holds its leader, documents that aren't joined to it follow without b.
    """
    group, nodes, sets = None, [], []

    def links():
        found = spanning_links(sets, percent) if len(sets) > 1 else []
        a, b = ([nodes[pair[side]] for pair in found] for side in (0, 1))
        if group and group[0] in nodes:
            apart = [nodes[i] for i in apart_from(nodes.index(group[0]), len(nodes), found)]
            a, b = a + apart, b + [None] * len(apart)
        return pa.record_batch(
            [pa.array([group and group[0]] * len(a), pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
            ["leader", "a", "b"],
        )

    for batch in batches:
        names = zip(*(batch.column(c).to_pylist() for c in ("leader", "low", "high")))
        for name, node, text in zip(names, batch.column("doc_id").to_pylist(), batch.column("text")):
            if name != group:
                yield links()
                group, nodes, sets = name, [], []
            nodes.append(node)
            sets.append(shingle_set(text.as_py(), width))
    yield links()


def _compared(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """What ``_linked`` finds in groups of documents named by leader, low and high."""
    return (
        with_likely_partner(texts, groups, "doc_id").join(groups, "doc_id").repartition("leader", "low", "high")
        .sortWithinPartitions("leader", "low", "high")
        .mapInArrow(partial(_linked, width=width, percent=percent), "leader long, a long, b long")
    )


def _in_blocks(members: DataFrame, number: str) -> DataFrame:
    """Members of groups with the number of blocks of their group, and the block (``number``) of each."""
    sizes = members.groupBy("leader").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias(f"{number}s")
    )
    return members.join(sizes, "leader").withColumn(number, F.expr(f"cast(pmod(xxhash64(doc_id), {number}s) AS int)"))


def group_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join the documents of each group as all links between them do.

    ``members`` has leader, doc_id and n_shingles.  A large group is split into blocks, each
    compared together with the group's leader.  Documents joined to the leader need no comparison
    across blocks; only the others then meet the whole group.  So a group of near copies is read
    about once, whatever its size.
    """
    every = lambda number: F.explode(F.sequence(F.lit(0), F.col(f"{number}s") - 1)).alias(number)
    members = stored(_in_blocks(members, "high"), "near-blocks")
    own = members.where("doc_id != leader").select("leader", "doc_id", "high").union(
        members.where("doc_id = leader").select("leader", "doc_id", every("high"))
    )
    found = stored(_compared(texts, own.withColumn("low", F.lit(-1)), width, percent), "near-links")
    apart = found.where("b IS NULL").select("leader", F.col("a").alias("doc_id"))
    apart = _in_blocks(members.where("highs > 1").join(apart, ["leader", "doc_id"], "left_semi"), "low")
    parts = apart.select("leader", "lows").distinct()
    across = apart.select("leader", "doc_id", "low", every("high")).union(
        members.join(parts, "leader").select("leader", "doc_id", every("low"), "high")
    ).distinct()
    across = stored(across, "near-rest")
    links = found.where("b IS NOT NULL").select("a", "b")
    return links if across.isEmpty() else links.union(_compared(texts, across, width, percent).where("b IS NOT NULL").select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their intersection has at least ``percent`` hundredths of their
    union.  Documents with the same set form one class.  Classes that share a chunk of their
    signatures but for one component meet in the group of the smallest class with that chunk,
    where their full sets are compared.  ``component_id`` is the smallest doc_id reachable over
    links, and ``kept`` marks that document.

    A missing or empty text has no shingles and is linked with nothing.  A row without doc_id
    stays by itself (component_id is null, it is kept).  Repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(partial(_signed, width=width), SIGNED), "signatures")
    classes = stored(
        signed.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n_shingles")
        ),
        "shingle-classes",
    )
    entries = classes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    leaders = entries.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(entries.join(leaders, "key").select("leader", "doc_id", "n_shingles").distinct(), "near-groups")
    links = group_links(texts, members, width, percent)
    tops = components(links)
    named = classes.select("set_id", F.col("doc_id").alias("node")).join(tops, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component")
    )
    found = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    return found.select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
