"""Quality rules for documents, learned as a decision list from labelled ones."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewatch.session import ship_package

SPACES, SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"
CAPITALS, CALLS = bytes(range(65, 91)), b"!?"
#: Words of a window that counts as repeated when it is found twice in a text.
WINDOW = 5
MIX = np.uint64(0x9E3779B97F4A7C15)

STATISTICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_calls",
    "n_echoes",
]
#: What the rules test, all of them free of a text's length.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "calls": ("n_calls", "n_words"),
    "distinct_words": ("n_echoes", "n_words"),
}


def statistics(text: str) -> tuple[int, ...]:
    """The values of STATISTICS for a whole text; words are parted by ASCII white space."""
    data = text.encode("utf-8", "replace")
    count = lambda among: len(data) - len(data.translate(None, among))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words := data.split()), np.uint64, len(words))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated = 0
    if len(words) > WINDOW:
        windows = hashes[: len(words) - WINDOW + 1].copy()
        for k in range(1, WINDOW):
            windows = (windows ^ (windows >> np.uint64(29))) * MIX + hashes[k : len(windows) + k]
        order = np.sort(windows)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(windows, twice))
            inside = np.zeros(len(words) + 1, np.int64)
            inside[starts] += 1
            np.subtract.at(inside, starts + WINDOW, 1)
            repeated = int((np.cumsum(inside[:-1]) > 0).sum())
    return (
        len(words), len(text) - count(SPACES), count(SYMBOLS), len(lines) - len(set(lines)), repeated, len(lines),
        count(CAPITALS), count(CALLS), int((hashes[1:] == hashes[:-1]).sum()),
    )


def _with_statistics(batches):
    for batch in batches:
        rows = [statistics(text.as_py() or "") for text in batch.column("text")]
        columns = zip(*rows) if rows else [[]] * len(STATISTICS)
        yield pa.record_batch(
            [batch.column("row"), *(pa.array(c, pa.int64()) for c in columns)], ["row", *STATISTICS]
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of every whole text beside its row, kept whole in the struct ``row``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_with_statistics, f"row {kind}, " + ", ".join(f"{s} long" for s in STATISTICS))


class Test(NamedTuple):
    """A ratio on one side of a threshold."""

    name: str
    above: bool
    limit: float

    def holds(self, values: dict):
        return values[self.name] >= self.limit if self.above else values[self.name] <= self.limit


def _covered(tests: list[Test], values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for test in tests:
        among = among & test.holds(values)
    return among


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, least: int = 5, longest: int = 4,
    seed: int = 0,
) -> list[list[Test]]:
    """Learn an ordered list of rules, each a conjunction of tests that only bad rows meet.

    Sequential covering: a rule grows test by test on two thirds of the rows by information
    gain, is cut back to the tests that do best on the other third, and takes the rows it covers
    out.  Learning ends when a new rule is right there for less than ``precision`` of at least
    ``least`` rows; few or no labelled rows give no rules.
    """
    held_out = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left = np.ones(len(bad), bool)
    rules: list[list[Test]] = []
    while True:
        grow, check = left & ~held_out, left & held_out
        limits = {
            k: np.unique([np.quantile(v[part], np.linspace(0, 1, 33)) for part in (grow & bad, grow & ~bad) if part.any()])
            for k, v in values.items()
        }
        tests: list[Test] = []
        while len(tests) < longest and (grow & ~bad).any() and (grow & bad).any():
            share = np.log2((grow & bad).sum() / grow.sum())
            best = (0.0, None)
            for name, above, limit in ((k, a, x) for k, xs in limits.items() for x in xs for a in (True, False)):
                test = Test(name, above, float(limit))
                inside = grow & test.holds(values)
                if right := (inside & bad).sum():
                    best = max(best, (right * (np.log2(right / inside.sum()) - share), test), key=lambda x: x[0])
            if best[1] is None:
                break
            tests.append(best[1])
            grow = grow & best[1].holds(values)
        scored = []
        for k in range(1, len(tests) + 1):
            inside = _covered(tests[:k], values, check)
            right = (inside & bad).sum()
            scored.append((right / max(1, inside.sum()), right, -k))
        if not scored or max(scored)[0] < precision or max(scored)[1] < least:
            return rules
        rules.append(tests[: -max(scored)[2]])
        left &= ~_covered(rules[-1], values, left)


def ratios() -> dict[str, Column]:
    """The tested ratios as expressions over the statistics; 0 where a text has no words."""
    return {k: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)) for k, (a, b) in RATIOS.items()}


def verdict(rules: list[list[Test]]) -> Column:
    """The rules as one conditional expression: false from the first rule that a row meets."""
    values, kept = ratios(), F.when(F.lit(False), F.lit(False))
    for tests in rules:
        met = F.lit(True)
        for test in tests:
            met = met & test.holds(values)
        kept = kept.when(met, F.lit(False))
    return kept.otherwise(F.lit(True))


def judge(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> DataFrame:
    """Statistics and verdict of every document: ``row``, the statistics, base_failed and kept.

    Texts of under 10 words, or with over a fifth of their words in repeated windows, always
    fail.  The learned rules judge the others; they are fitted on those of at most
    ``sample`` labelled documents, drawn by a hash of their ids.  ``labels`` has doc_id and quality (0 is bad; other
    rows and missing values don't count).  Without usable labels only the base rules hold.  A
    missing text counts as empty; repeated rows are judged one by one.
    """
    drawn = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = text_statistics(texts).where(~failed).select(F.col("row.quality").alias("quality"), *(v.alias(k) for k, v in ratios().items()))
    known = rows.toPandas()
    rules = learn_rules({k: known[k].to_numpy(float) for k in RATIOS}, known["quality"].to_numpy() == 0)
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
