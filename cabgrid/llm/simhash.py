"""Near-duplicate documents by SimHash, compared around the anchors of a covering code.

The 64 fingerprint bits are cut into three parts of 23, 23 and 18 bits.  Of two fingerprints that
differ in at most 4 bits, some two parts together differ in at most 2.  The binary Golay code puts
an anchor within 3 bits of any 23-bit part.  A fingerprint is therefore copied, for each two parts,
to all pairs of anchors within 3 bits plus that allowance, and fingerprints meet at the pair of
anchors nearest to one of them.  A pair of parts has 2^24 anchor pairs, which keeps the groups small
for billions of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import schema_with, slices, with_column
from cabgrid.llm.columns import named, numbered, place
from cabgrid.llm.components import connected_components
from cabgrid.session import fresh_path

PARTS = ((0, 23), (23, 23), (46, 18))
GOLAY = 0b101011100011  # generator polynomial of the [23, 12] code
RADIUS = 3
HASH_SEED = 42
_AT_ONCE = 1 << 16  # shingles hashed, or pairs of fingerprints compared, at a time


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half their hashes.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text with fewer words than
    a shingle is one shingle; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _AT_ONCE):
        hashes = [digest(data[a:b], HASH_SEED) for a, b in zip(starts[i : i + _AT_ONCE], ends[i : i + _AT_ONCE])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with the 64-bit SimHash of ``text`` in ``fingerprint``, as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [fingerprint(t.as_py(), shingle_words) for t in part.column(text)]
                yield with_column(part, "fingerprint", pa.array(np.array(found, np.uint64).view(np.int64)))

    return docs.mapInArrow(run, schema_with(docs, "fingerprint", T.LongType()))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the generator polynomial."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ GOLAY << bit - 11, rest)
    return rest


@cache
def _steps_to_anchors(extra: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every syndrome, the bit patterns that lead to an anchor within ``RADIUS + extra`` bits.

    Returns the patterns ordered by syndrome, the bits of each beyond the radius, and where each
    syndrome's patterns start.
    """
    sizes = range(RADIUS + extra + 1)
    patterns = np.array([sum(1 << b for b in bits) for k in sizes for bits in combinations(range(23), k)])
    beyond = np.maximum(np.bitwise_count(patterns).astype(int) - RADIUS, 0)
    of = _syndromes(patterns)
    order = np.lexsort((beyond, of))
    return patterns[order], beyond[order], np.searchsorted(of[order], np.arange(2049))


def anchor_rows(prints: np.ndarray, max_bits: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor pairs near each fingerprint: ``(key, row, home)``; home marks the nearest anchors.

    Two fingerprints within ``max_bits`` share a key that is home to either of them.
    """
    extra = 2 * max_bits // 3
    patterns, beyond, first = _steps_to_anchors(extra)
    keys, rows, homes = [], [], []
    parts = [(prints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in PARTS]

    def near(row: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's anchors: index into ``row``, anchor and bits beyond the radius."""
        start = first[syndrome := _syndromes(part[row])]
        count = first[syndrome + 1] - start
        which = np.repeat(np.arange(len(row)), count)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(start, count)
        return which, part[row][which] ^ patterns[step], beyond[step]

    for number, (i, j) in enumerate(combinations(range(3), 2)):
        row, left, used = near(np.arange(len(prints)), parts[i])
        which, right, more = near(row, parts[j])
        keep = used[which] + more <= extra
        which = which[keep]
        keys.append((number << 46) + (left[which] << 23) + right[keep])
        rows.append(row[which])
        homes.append(used[which] + more[keep] == 0)
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(homes)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as ``a``-``b`` do, at most one for each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _links(keys: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links between the fingerprints of each key; ``keys`` is sorted."""
    at = np.flatnonzero(home)
    start, end = np.searchsorted(keys, keys[at]), np.searchsorted(keys, keys[at], "right")
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    bits = prints.view(np.uint64)  # bitwise_count takes a signed number without its sign
    total = np.cumsum(end - start)
    i = 0
    while i < len(at):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + (_AT_ONCE << 4), "right")))
        size = end[i:j] - start[i:j]
        one = np.repeat(at[i:j], size)
        two = np.arange(size.sum()) + np.repeat(start[i:j] - np.cumsum(size) + size, size)
        near = (one != two) & (np.bitwise_count(bits[one] ^ bits[two]) <= max_bits)
        if near.any():
            found = _spanning(np.append(found[0], prints[one[near]]), np.append(found[1], prints[two[near]]))
        i = j
    return found


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``max_bits`` bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4: three parts promise no more")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2000):
                values = part.column(0).to_numpy()
                keys, rows, home = anchor_rows(values.view(np.uint64), max_bits)
                for i in range(0, len(keys), _AT_ONCE):
                    cut = slice(i, i + _AT_ONCE)
                    columns = [pa.array(x[cut]) for x in (keys, values[rows], home)]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "fingerprint", "home"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by anchor; the last anchor's rows wait for the next batch."""
        held: list[tuple[np.ndarray, ...]] = []

        def flush(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            a, b = _links(*(np.concatenate(x) for x in zip(*rows)), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            if cut or held and held[-1][0][-1] != rows[0][0]:
                yield flush([*held, tuple(c[:cut] for c in rows)])
                held = []
            held.append(tuple(c[cut:] for c in rows))
        if held:
            yield flush(held)

    # Few bytes become many rows here, so their partitions must not be merged by size before that.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").distinct().repartition(tasks, "fingerprint")
    spreaded = distinct.mapInArrow(spread, "anchor long, fingerprint long, home boolean")
    dealt = spreaded.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint, component_id, keep)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest id reachable over links.  ``keep`` is true for one row of each component: the first
    by id, nulls last.  Null and empty texts have fingerprint 0 and link like any other.  Rows that
    repeat an id stay; a component in which all ids are null has a null ``component_id``.
    ``text_hash`` tells rows of one id apart.
    """
    spark = docs.sparkSession
    light = numbered(docs).select(F.col(place(docs, doc_id)).alias("doc_id"), F.col(place(docs, text)).alias("text"))
    path = fresh_path(spark, "fingerprints")
    with_fingerprint(light, "text", shingle_words).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    labels = connected_components(fingerprint_links(rows, max_bits))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash")).alias("first")
    groups = (
        rows.groupBy("fingerprint")
        .agg(first)
        .join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    heads = groups.groupBy("component").agg(F.min("first").alias("head"))
    named = groups.join(heads, "component").select("fingerprint", "head")
    return rows.join(named, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        (F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.text_hash") == F.col("text_hash"))).alias("keep"),
    )


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates, all its columns unchanged.

    It is the one that ``near_duplicates`` marks; of rows alike in id and text one stays.
    """
    kept = near_duplicates(docs, doc_id, text, **options).where("keep").select("doc_id", "text_hash").distinct()
    rows = numbered(docs)
    match = F.col(place(docs, doc_id)).eqNullSafe(F.col("doc_id")) & (F.xxhash64(place(docs, text)) == F.col("text_hash"))
    repeats = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    return named(rows.join(kept, match).withColumn("copy", F.row_number().over(repeats)).where("copy = 1"), docs)
