"""The 30-minute cooldown on error events.

Per key, in time order, an event is accepted if it is the key's first or if its time
(truncated to seconds) is more than the cooldown after the last *accepted* event;
suppressed events do not extend the cooldown.  This is a recurrence, so it cannot be a
plain window function, and one key may hold a third of all events.

How it scales: at most one event per key and second can be accepted, so only the first
row of each second takes part.  The seconds of each key are cut into UTC-day blocks of at
most 86,400 narrow rows, however hot the key, and the recurrence is solved in three passes:

1. Per block, in parallel: for every event ``i`` the next event more than the cooldown
   later, and the last event accepted if the block's chain starts at ``i``.  Only the
   events in the block's first cooldown period (plus one) can start its chain, so the
   block is summarised by those candidates and their exit times.
2. Per key, over its days in order: the entry state of each block is the previous
   block's exit, which picks the block's actual first accepted event, if it has any.
   This reads one small summary row per (key, day).
3. Per block, in parallel: the chain from that first event is the accepted set.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pacewatch.session import ship_package

DAY_US = 86_400_000_000
#: Start of a block in which nothing is accepted: beyond any place in it.
SUPPRESSED = 1 << 40


def _block_batches(batches, group_cols):
    """Sorted Arrow batches regrouped so that no (key, day) block is split: yields
    (frame, block start offsets), where each frame holds whole blocks only."""
    pending = None
    for pdf in batches:
        if pdf.empty:
            continue
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        keys, prev = pdf[group_cols], pdf[group_cols].shift()
        changed = (keys.ne(prev) & ~(keys.isna() & prev.isna())).any(axis=1).to_numpy()
        changed[0] = True
        starts = np.flatnonzero(changed)
        last = int(starts[-1])
        if last > 0:
            yield pdf.iloc[:last].reset_index(drop=True), starts[:-1]
        pending = pdf.iloc[last:].reset_index(drop=True)
    if pending is not None and not pending.empty:
        yield pending, np.array([0])


def _next_and_exit(t: np.ndarray, cooldown_us: int):
    """next[i]: first event more than the cooldown after i (n if none);
    exit[i]: last accepted event of the chain that starts at i."""
    n = len(t)
    nxt = np.searchsorted(t, t + cooldown_us, side="right")
    ext = np.empty(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        ext[i] = i if nxt[i] >= n else ext[nxt[i]]
    return nxt, ext


def _summarise(group_cols, cooldown_us):
    def run(batches):
        for pdf, starts in _block_batches(batches, group_cols):
            bounds = list(starts) + [len(pdf)]
            t_all = pdf["_tu"].to_numpy(dtype="int64")
            cand_t, cand_exit = [], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                t = t_all[a:b]
                _, ext = _next_and_exit(t, cooldown_us)
                # Possible first accepted events: those within the cooldown after the
                # block's start, and the first one beyond it.
                m = min(int(np.searchsorted(t, t[0] + cooldown_us, side="right")) + 1, len(t))
                cand_t.append(t[:m].tolist())
                cand_exit.append(t[ext[:m]].tolist())
            out = pdf.iloc[starts][group_cols].reset_index(drop=True)
            out["cand_t"] = cand_t
            out["cand_exit"] = cand_exit
            yield out

    return run


def _entries(cooldown_us):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_day")
        last, starts = None, []
        for cand_t, cand_exit in zip(pdf["cand_t"], pdf["cand_exit"]):
            cand_t = np.asarray(cand_t, dtype=np.int64)
            j = 0 if last is None else int(np.searchsorted(cand_t, last + cooldown_us, side="right"))
            if j < len(cand_t):
                last = int(cand_exit[j])
            else:  # the last accepted event suppresses the whole block
                j = SUPPRESSED
            starts.append(j)
        out = pdf.drop(columns=["cand_t", "cand_exit"]).copy()
        out["_start"] = starts
        return out

    return run


def _accept(group_cols, cooldown_us):
    def run(batches):
        for pdf, starts in _block_batches(batches, group_cols):
            bounds = list(starts) + [len(pdf)]
            t_all = pdf["_tu"].to_numpy(dtype="int64")
            first = pdf["_start"].to_numpy(dtype="int64")
            keep = np.zeros(len(pdf), dtype=bool)
            for a, b in zip(bounds[:-1], bounds[1:]):
                t = t_all[a:b]
                nxt = np.searchsorted(t, t + cooldown_us, side="right")
                i = int(first[a])
                while i < len(t):
                    keep[a + i] = True
                    i = int(nxt[i])
            yield pdf[keep]

    return run


def cooldown(
    events: DataFrame,
    keys,
    ts: str = "ts",
    order=("id",),
    cooldown_min: int = 30,
) -> DataFrame:
    """Accepted events, columns unchanged.

    ``order`` breaks ties between events of the same truncated second (ascending, NULL
    first); the accepted event of such a tie is the first in that order.  Rerunning on the
    output returns the output.
    """
    ship_package(events.sparkSession)
    keys = list(keys)
    cooldown_us = cooldown_min * 60_000_000
    group = [*keys, "_day"]
    second = F.unix_micros(F.date_trunc("second", F.col(ts)))
    firsts = (
        events.select(
            *keys, second.alias("_tu"), F.floor(second / F.lit(DAY_US)).cast("long").alias("_day"),
            F.struct("*").alias("_row"), F.struct(*order).alias("_order"),
        )
        .groupBy(*group, "_tu").agg(F.min_by("_row", "_order").alias("_row"))
    )
    times = firsts.select(*group, "_tu")
    key_fields = [f for f in times.schema.fields if f.name != "_tu"]
    summary_schema = T.StructType(
        key_fields
        + [
            T.StructField("cand_t", T.ArrayType(T.LongType())),
            T.StructField("cand_exit", T.ArrayType(T.LongType())),
        ]
    )
    blocks = times.repartition(*group).sortWithinPartitions(*group, "_tu")
    summaries = blocks.mapInPandas(_summarise(group, cooldown_us), summary_schema)

    entry_schema = T.StructType(key_fields + [T.StructField("_start", T.LongType())])
    starts = summaries.groupBy(*keys).applyInPandas(_entries(cooldown_us), entry_schema)

    same = lambda a, b, names: [a[c].eqNullSafe(b[c]) for c in names]
    entered = times.join(starts, same(times, starts, group)).select(*[times[c] for c in times.columns], "_start")
    ordered = entered.repartition(*group).sortWithinPartitions(*group, "_tu")
    accepted = ordered.mapInPandas(_accept(group, cooldown_us), entered.schema)
    return firsts.join(accepted, same(firsts, accepted, [*group, "_tu"]), "left_semi").select("_row.*")
