"""Files of token ids, compressed by a grammar that allows reading single documents.

Each file row holds a block of consecutive documents.  Re-Pair replaces frequent pairs of neighbouring
ids by new symbols, round after round until none is left, never across the end of a document.  A block stores the pair
behind each symbol and how many ids it expands to, so a document is decoded from its own symbols and
its length is known without decoding.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabgrid.llm.byte_bpe import slices, word_encoder

BLOCK_IDS = 1_000_000
END_ID = 0
_HEADER = struct.Struct("<4sIIII")  # mark, documents, first new symbol, rules, symbols
_MARK = b"RPR2"
_HASH_BITS = 18
_LEAST = 8  # a pair is replaced if it occurs so often without overlapping itself or another one that is replaced
_MANY = 100_000  # so many pairs are sifted by hash before they are sorted
_FEW = 100  # so many frequent pairs are replaced in one round


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _pair_up(ids: np.ndarray, last: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is left; returns the symbols, which of them end a document, and the rules.

    Pairs are counted by hash first, so that only those whose hash is frequent have to be sorted.
    """
    rules, table = [np.zeros((0, 2), np.int64)], np.zeros(1 << _HASH_BITS, np.int32)
    ids, last = ids.copy(), last.copy()
    at = np.flatnonzero(~last[:-1])  # where a pair may be frequent
    while True:
        pairs = ids[at].astype(np.int64) << 32 | ids[at + 1]
        if many := len(at) > _MANY:
            slots = _slot(pairs)
            often = np.flatnonzero((np.bincount(slots, minlength=1 << _HASH_BITS) >= _LEAST)[slots])
            at, pairs, slots = at[often], pairs[often], slots[often]
        found, counts = np.unique(pairs, return_counts=True)
        found, counts = found[counts >= _LEAST], counts[counts >= _LEAST]
        if not len(found):
            break
        if many:
            table[_slot(found)] = np.arange(len(found))
            rule = np.minimum(table[slots], len(found) - 1)
            other = np.flatnonzero(found[rule] != pairs)  # has the hash of another pair
            rule[other] = np.minimum(np.searchsorted(found, pairs[other]), len(found) - 1)
        else:
            rule = np.minimum(np.searchsorted(found, pairs), len(found) - 1)
        hit = np.flatnonzero(found[rule] == pairs)
        at, rule = at[hit], rule[hit]
        here = at
        if len(found) > _FEW:  # the more frequent half goes first, since pairs that overlap exclude each other
            first = np.flatnonzero((counts >= np.median(counts))[rule])
            here, rule = at[first], rule[first]
        # Of pairs that overlap, every other one is replaced, from the left.
        start = np.maximum.accumulate(np.where(np.diff(here, prepend=-2) != 1, here, 0))
        free = np.flatnonzero((here - start) & 1 == 0)
        here, rule = here[free], rule[free]
        used = np.bincount(rule, minlength=len(found)) >= _LEAST
        if not used.any():
            break
        kept = np.flatnonzero(used[rule])
        here, rule = here[kept], rule[kept]
        again, stay = np.zeros(len(ids), bool), np.ones(len(ids), bool)
        again[at] = again[here] = again[here - 1] = True
        again[here + 1] = again[-1] = stay[here + 1] = False
        ids[here] = base + sum(map(len, rules)) + (np.cumsum(used, dtype=np.int32) - 1)[rule]
        last[here] = last[here + 1]
        at = np.flatnonzero(again)
        at = at[~last[at]]
        at = (np.cumsum(stay, dtype=np.int32) - 1)[at]
        ids, last = ids[stay], last[stay]
        rules.append(np.stack([found[used] >> 32, found[used] & 0xFFFFFFFF], axis=1))
    return ids, last, np.concatenate(rules)


def pack(doc_ids: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> bytes:
    """A block of documents whose ids end at ``ends``; each has at least one id."""
    base = int(ids.max(initial=0)) + 1
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    symbols, last, rules = _pair_up(ids.astype(np.int32), last, base)
    sizes = np.ones(base + len(rules), np.uint32)
    for i, (a, b) in enumerate(rules.tolist(), base):
        sizes[i] = sizes[a] + sizes[b]
    header = _HEADER.pack(_MARK, len(doc_ids), base, len(rules), len(symbols))
    parts = [doc_ids.astype("<i8"), (np.flatnonzero(last) + 1).astype("<u4"), rules.astype("<u4"), sizes[base:].astype("<u4")]
    parts.append((symbols & 0xFFFF).astype("<u2"))
    parts += [np.packbits(symbols >> bit & 1) for bit in _high_bits(base + len(rules))]
    return header + b"".join(p.tobytes() for p in parts)


def _high_bits(symbols: int) -> range:
    """The bits that so many different symbols have beyond the sixteen stored together."""
    return range(16, (symbols - 1).bit_length())


@dataclass
class Block:
    """A packed block, opened; ``ids`` decodes one document or several in a row."""

    doc_ids: np.ndarray
    ends: np.ndarray  # of each document's symbols
    rules: np.ndarray
    base: int
    sizes: np.ndarray  # ids that each rule's symbol expands to
    symbols: np.ndarray

    @classmethod
    def open(cls, data: bytes) -> Block:
        mark, docs, base, rules, symbols = _HEADER.unpack_from(data)
        if mark != _MARK:
            raise ValueError("not a block of token ids")
        at, parts = _HEADER.size, []
        high = _high_bits(base + rules)
        stored = [("<i8", docs), ("<u4", docs), ("<u4", 2 * rules), ("<u4", rules), ("<u2", symbols)]
        for dtype, n in stored + [("u1", -(-symbols // 8))] * len(high):
            parts.append(np.frombuffer(data, dtype, n, at))
            at += parts[-1].nbytes
        found = parts[4].astype(np.int64)
        for bit, bits in zip(high, parts[5:]):
            found |= np.unpackbits(bits, count=symbols).astype(np.int64) << bit
        return cls(parts[0], parts[1].astype(np.int64), parts[2].reshape(-1, 2), base, parts[3], found)

    def lengths(self) -> np.ndarray:
        """Number of ids of each document, from the expansion lengths alone."""
        known = np.append(np.ones(self.base, np.int64), self.sizes)
        return np.diff(np.append(0, np.cumsum(known[self.symbols]))[np.append(0, self.ends)])

    def ids(self, first: int = 0, docs: int = 1) -> np.ndarray:
        """The ids of ``docs`` documents from number ``first``, one after another."""
        symbols = self.symbols[self.ends[first - 1] if first else 0 : self.ends[first + docs - 1]]
        # Each different symbol is expanded once, then copied to its places.
        used = np.zeros(self.base + len(self.rules), bool)
        used[symbols] = True
        used = np.flatnonzero(used)
        known = np.append(np.ones(self.base, np.int64), self.sizes)
        starts = np.zeros(len(known), np.int64)
        starts[used] = np.cumsum(known[used]) - known[used]
        sizes = known[symbols]
        shift = starts[symbols] - (np.cumsum(sizes) - sizes)
        return self._expand(used)[np.repeat(shift, sizes) + np.arange(sizes.sum())]

    def _expand(self, found: np.ndarray) -> np.ndarray:
        while (new := found >= self.base).any():
            at = np.cumsum(1 + new) - 1 - new
            longer = np.empty(len(found) + int(new.sum()), np.int64)
            longer[at[~new]] = found[~new]
            longer[at[new]], longer[at[new] + 1] = self.rules[found[new] - self.base].T
            found = longer
        return found


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` and write all ids to ``path`` in ascending order of ``doc_id``, each with an end id.

    Rows are ``(shard, block, n_tokens, ids)``: ids follow one another over the blocks of a shard, and over
    the shards.  Null texts are written as empty ones, null ids come first, and rows that repeat all stay.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = TaskContext.get().partitionId(), 0
        names: list[np.ndarray] = []
        parts: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            data = pack(np.concatenate(names), ids, np.cumsum(np.concatenate(sizes)))
            columns = [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)]), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["shard", "block", "n_tokens", "ids"])

        with word_encoder(spec.value) as encoder:
            for batch in batches:
                for part in slices(batch, 500):
                    flat, ends = encoder.encode([t or "" for t in part.column("text").to_pylist()])
                    parts.append(np.insert(flat, ends, END_ID))
                    sizes.append(np.diff(ends, prepend=0) + 1)
                    known = part.column("doc_id")
                    names.append(np.where(known.is_null(), NO_ID, known.fill_null(0)).astype(np.int64))
                    if sum(map(len, parts)) >= BLOCK_IDS:
                        yield block()
                        number += 1
                        names, parts, sizes = [], [], []
        if parts:
            yield block()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "shard int, block int, n_tokens long, ids binary").write.parquet(path)


NO_ID = -(2**63)  # stands for a null document id inside a block


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for each document written to ``path``.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers.
    """
    schema = "shard int, block int, n_tokens long, ids binary"
    blocks = spark.read.schema(schema).parquet(path)
    # One number for each shard goes through the driver, which adds up where shards start.
    totals = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    starts = np.append(0, np.cumsum([r["n"] for r in totals], dtype=np.int64)).tolist()
    shards = spark.createDataFrame([(r["shard"], s) for r, s in zip(totals, starts)], "shard int, shard_start long")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("shard", "block", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    places = places.join(shards, "shard").select("shard", "block", (F.col("before") + F.col("shard_start")).alias("block_start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, number, data in zip(*(batch.column(c) for c in ("shard", "block", "ids"))):
                block = Block.open(data.as_py())
                sizes = block.lengths()
                ids, ends = block.ids(0, len(sizes)).astype("<u4"), np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - sizes, ends)]
                same = [pa.array(np.full(len(sizes), x.as_py(), np.int32)) for x in (shard, number)]
                found = [pa.array(block.doc_ids, mask=block.doc_ids == NO_ID), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays([*same, *found], ["shard", "block", "doc_id", "within", "n_tokens", "ids_crc32"])

    docs = blocks.select("shard", "block", "ids").mapInArrow(
        run, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long"
    )
    return docs.join(places, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )
