"""Finds benchmark passages in training documents, also with some words replaced.

Spaced seeds: a mask says which words of a window count.  All windows of the benchmark and of the
documents are hashed under each mask, so that windows meet although ignored words differ.  Around each
meeting the words themselves are compared.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.columns import named, numbered, place

# The words of a window that count, as the places of pairs of words. Whichever words of an overlap differ, if no more
# than ``AGREEING`` allows, one of these masks has a window in it without them.
MASKS = ((0, 2, 5), (0, 2, 9), (0, 3, 5), (0, 5, 8))
SPAN = min(map(max, MASKS)) + 2  # words under the shortest mask
OVERLAP = 16  # words in a row that are compared
AGREEING = 0.8
EXACT = 12  # items of fewer words must be there word for word
BEFORE = OVERLAP - SPAN  # words needed before a window to compare all overlaps that it lies in
# Benchmark windows broadcast at a time, of some 300 bytes; a larger benchmark takes more passes over the documents.
WINDOWS_AT_ONCE = 200_000
# Windows made from one row. Each window's row has a copy of the row's words, so rows must be short.
STRETCH = 32


def _words(text: str) -> Column:
    """Hashes of a text's words, which are its lower-case runs of letters and digits."""
    found = F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(found, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(rows: DataFrame, words: Column, lengths: list[int], items: bool = False) -> DataFrame:
    """A row for each window of ``words`` and each mask.

    Adds ``at``, the window's first word, ``seed``, the hash of the words that the mask counts, and ``part``, a
    stretch of the words in which the window's surroundings start at ``place``.  Items of the ``lengths``, which are
    too short for a mask, have a hash of all their words, and so do as many words of a document.
    """
    least = min([SPAN, *lengths])

    def stretches(words: Column) -> Column:
        last = F.size(words["padded"]) - BEFORE - OVERLAP - least
        return F.transform(
            F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(STRETCH))),
            lambda at: F.struct(
                at.alias("start"),
                F.least(last - at + 1, F.lit(STRETCH)).alias("windows"),
                F.slice(words["padded"], at + 1, BEFORE + STRETCH + OVERLAP).alias("part"),
                F.slice(words["pairs"], at + 1, STRETCH + OVERLAP).alias("pairs"),
                last.alias("last"),
            ),
        )

    def seed(number: int) -> Column:
        return F.xxhash64(F.lit(number), *(F.get("pairs", F.col("place") + i) for i in MASKS[number]))

    def whole(length: int) -> Column:
        found = F.xxhash64(F.lit(-length), F.slice("part", F.col("place") + BEFORE + 1, length))
        return F.when(F.col("n_words") == length, found) if items else found

    # What loops use passes through a lambda, which makes it once for each text and not once for each round.
    once = lambda value, use: F.flatten(F.transform(F.array(value), use))
    edge = lambda n: F.array_repeat(F.lit(None).cast("long"), n)
    padded = lambda w: F.concat(edge(BEFORE), w, edge(OVERLAP))
    pairs = lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.xxhash64(a, b))
    both = lambda w: F.struct(padded(w).alias("padded"), pairs(w).alias("pairs"))
    cut = once(words, lambda w: once(both(w), stretches))
    found = rows.select("*", F.inline(cut)).withColumn("n_words", F.col("last") + least)
    found = found.select("*", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("place"))
    hashes = [*map(seed, range(len(MASKS))), *map(whole, lengths)]
    found = found.select("*", F.explode(F.array(*hashes)).alias("seed"))
    return found.select(*rows.columns, "n_words", "seed", "part", "place", (F.col("start") + F.col("place")).alias("at"))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``(doc_id, text_hash, item_id, word, agreeing)`` for each document and item that overlap.

    They overlap if ``OVERLAP`` words in a row (or the whole item if it is shorter) agree in at least
    ``AGREEING`` of their places.  ``word`` is the first word in the document that agrees in such an overlap
    and ``agreeing`` the most places that agree.  Items of fewer than ``EXACT`` words must agree in all places.
    Null texts, and items that are null or have no word, take no part.  Rows that repeat give one result.
    """
    around = F.slice("part", F.col("place") + 1, BEFORE + OVERLAP)
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item")).distinct()
    sizes = items.select(F.size(_words("item")).alias("n")).where(F.col("n").between(1, SPAN - 1)).distinct()
    lengths = sorted(r["n"] for r in sizes.collect())
    seeds = _windows(items, _words("item"), lengths, items=True).where(F.col("seed").isNotNull())
    seeds = seeds.select("seed", "item_id", "n_words", around.alias("item_words"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    windows = _windows(texts, _words("text"), lengths).select("doc_id", "text_hash", "at", "seed", "part", "place")
    blocks = max(1, -(-seeds.count() // WINDOWS_AT_ONCE))
    parts = [seeds] if blocks == 1 else [seeds.where(F.pmod("seed", F.lit(blocks)) == n) for n in range(blocks)]
    hits = reduce(DataFrame.union, (windows.join(F.broadcast(part), "seed") for part in parts))
    same = F.zip_with(around, "item_words", lambda a, b: F.coalesce((a == b).cast("long"), F.lit(0)))
    bits = F.aggregate(same, F.lit(0).cast("long"), lambda found, one: found * 2 + one)  # the first word's is highest
    share = F.when(F.col("n_words") < EXACT, 1.0).otherwise(AGREEING)
    needed = F.ceil(F.least("n_words", F.lit(OVERLAP)) * share)

    def best(bits: Column) -> Column:
        overlaps = [F.shiftright(bits, BEFORE - i).bitwiseAND(F.lit(2**OVERLAP - 1)) for i in range(BEFORE + 1)]
        first = [F.col("at") - BEFORE + i + OVERLAP - F.length(F.bin(o)) for i, o in enumerate(overlaps)]
        enough = [F.when(F.bit_count(o) >= needed, word) for o, word in zip(overlaps, first)]
        return F.struct(F.coalesce(*enough).alias("word"), F.greatest(*map(F.bit_count, overlaps)).alias("agreeing"))

    return (
        hits.select("doc_id", "text_hash", "item_id", F.inline(F.transform(F.array(bits), best)))
        .where(F.col("word").isNotNull())
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(F.min("word").alias("word"), F.max("agreeing").alias("agreeing"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold a passage of ``benchmark``; columns stay as they are, and so do repeated rows."""
    rows, own_id, own_text = numbered(docs), place(docs, doc_id), place(docs, text)
    found = find_passages(rows, benchmark, own_id, own_text).select("doc_id", "text_hash")
    match = F.col(own_id).eqNullSafe(F.col("doc_id")) & (F.xxhash64(own_text) == F.col("text_hash"))
    return named(rows.join(found, match, "left_anti"), docs)
