"""Benchmark questions in documents, also with other numbers, names and units put in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacewatch.llm.storage import stored

#: Words that count as a unit after a number.
UNITS = (
    "mm|cm|km|m|inch|inches|feet|ft|yards|miles|mg|kg|g|pounds|lbs|ounces|oz|tons|ml|l|liters|litres|gallons|"
    "seconds|minutes|hours|days|weeks|months|years|percent|dollars|cents|euros|degrees|kmh|mph|watts|volts"
)
#: A capitalised word inside a sentence, a unit after a number, a mark inside a number, a number.
NAME = "\\p{Lu}(?<=[\\p{Ll},;] .)\\p{Ll}+"
MEASURE = f"([0-9]) ?((?i:{UNITS}))\\b"
MARK = "[.,](?<=[0-9].)(?=[0-9])"
NUMBER = "\\b[0-9]+\\b"
#: Stand for them in a template; letters that no lower-cased word starts with.
SLOTS = {"name": "N", "unit": "U", "number": "0"}


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[^\\p{L}\\p{M}\\p{N}]+"), "")


def template() -> Column:
    """The words of ``text`` in lower case, with names, units and numbers as placeholders."""
    text = F.regexp_replace(F.regexp_replace("text", NAME, "\u0001"), MARK, "")
    text = F.lower(F.regexp_replace(F.regexp_replace(text, MEASURE, "$1 \u0002"), NUMBER, "0"))
    return _words(F.translate(text, "\u0001\u0002", "NU"))


def originals() -> Column:
    """The words of ``text`` one for one with its template, but with the slots' own words."""
    text = F.regexp_replace(F.regexp_replace("text", MARK, ""), MEASURE, "$1 $2")
    return _words(F.lower(text))


def _windows(words: Column | str, width: int, window) -> Column:
    """``window`` of every start in an array of words, as an array."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(1), F.size(words) - (width - 1)))
    return F.transform(starts, window)


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item whose question it holds.

    Numbers, names and units become typed placeholders, and windows of ``width`` words of the
    resulting templates are joined by hash, and so are windows of the plain words, since letter case
    and marks decide what is taken for a name.  For documents with enough matches the slots are
    compared: if a word of the item's slots became different words in matches at one distance, only
    windows with its most frequent change count, and unchanged ones.  A pair counts if such windows
    cover at least ``share`` of the item's words.  Case and punctuation don't count, nor do windows of placeholders alone.

    Returns doc_id, item_id, covered and item_words (long).  Texts of under ``width`` words,
    missing texts and rows without an id match nothing; repeated rows give each pair once.
    """
    items = benchmark.where("item_id IS NOT NULL").select("item_id", template().alias("words"), originals().alias("own"))
    at = lambda i: F.struct(
        i.alias("item_place"), F.slice("words", i, width).alias("pattern"), F.slice("own", i, width).alias("item_own")
    )
    items = stored(
        items.select("item_id", F.size("words").alias("item_words"), F.explode(_windows("words", width, at)).alias("w"))
        .select("item_id", "item_words", "w.*").select("*", F.explode(F.array("pattern", "item_own")).alias("key"))
        .where(F.size(F.array_except("key", F.array(*map(F.lit, SLOTS.values())))) > 0)
        .withColumn("window", F.xxhash64("key")).drop("key").distinct(),
        "benchmark-windows",
    )
    # Spark broadcasts the benchmark's windows if their stored table is small enough, else it shuffles.
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"))
    hashes = lambda words: _windows(words, width, lambda i: F.xxhash64(F.slice(words, i, width)))
    suspects = (
        texts.select("doc_id", template().alias("words"), originals().alias("own"))
        .select("doc_id", F.explode(F.array_union(hashes("words"), hashes("own"))).alias("window"))
        .join(items.select("window", "item_id", "item_words"), "window")
        .groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.any_value("item_words").alias("item_words"))
        .where(F.col("n") * width >= share * F.col("item_words")).select("doc_id").distinct()
    )
    suspects = stored(suspects, "benchmark-suspects")
    near = lambda i: F.struct(
        i.alias("place"), F.slice("own", i, width).alias("own"),
        F.array_distinct(F.array(F.xxhash64(F.slice("words", i, width)), F.xxhash64(F.slice("own", i, width)))).alias("keys"),
    )
    matches = (
        texts.join(suspects, "doc_id", "left_semi")
        .select("doc_id", template().alias("words"), originals().alias("own"))
        .select("doc_id", F.explode(_windows("words", width, near)).alias("w"))
        .select("doc_id", "w.place", "w.own", F.explode("w.keys").alias("window"))
        .join(items, "window")
    )
    slots = F.filter(
        F.arrays_zip(
            F.sequence("item_place", F.col("item_place") + (width - 1)).alias("at"),
            F.col("pattern").alias("slot"), F.col("item_own").alias("a"), F.col("own").alias("b"),
        ),
        lambda word: word["slot"].isin(*SLOTS.values()),
    )
    change = lambda word: F.struct(word["a"].alias("a"), word["b"].alias("b"))
    aligned = matches.groupBy(
        "doc_id", "item_id", "item_words", (F.col("place") - F.col("item_place")).alias("distance")
    ).agg(
        F.collect_set(F.struct(
            "item_place", (F.col("own") == F.col("item_own")).alias("verbatim"), F.transform(slots, change).alias("changes")
        )).alias("windows"),
        F.transform(F.array_distinct(F.flatten(F.collect_set(slots))), change).alias("changes"),
    )
    # Sorted by word and frequency, only the last change of each word is its usual one.
    counted = F.array_sort(F.transform(F.array_distinct("changes"), lambda c: F.struct(
        c["a"].alias("a"), F.size(F.filter("changes", lambda other: other == c)).alias("n"), c["b"].alias("b")
    )))
    aligned = aligned.withColumn("counted", counted)
    odd = F.transform(F.filter("counted", lambda c, i: F.get("counted", i + 1)["a"] == c["a"]), change)
    held = F.filter("windows", lambda w: w["verbatim"] | ~F.arrays_overlap(w["changes"], "odd"))
    covered = F.flatten(F.transform(held, lambda w: F.sequence(w["item_place"], w["item_place"] + (width - 1))))
    return (
        aligned.withColumn("odd", odd).select("doc_id", "item_id", "item_words", F.array_distinct(covered).alias("places"))
        .groupBy("doc_id", "item_id", "item_words")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("covered"))
        .where(F.col("covered") >= share * F.col("item_words"))
        .select("doc_id", "item_id", F.col("covered").cast("long"), F.col("item_words").cast("long"))
    )
