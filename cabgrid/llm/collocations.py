"""Phrases whose words stand together more often than chance, mined from one word index per shard.

A shard's words are numbered and indexed in both directions by the Burrows-Wheeler transform (a bidirectional
FM-index).  There a phrase is a pair of intervals, and extending all phrases by a word on either side takes a few
passes over arrays.  Spark adds up the shards' counts.  Phrases grow by a word at a time, on the right and on the left in turn,
and only those go on that are frequent over all shards, which a table of bits of a fixed size tells each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabgrid.llm.byte_bpe import slices
from cabgrid.session import fresh_path

SHARD_BYTES = 4 << 20  # of text in one index, which takes some 30 times that while phrases are extended
FILTER_BITS = 26  # 8 MB for each phrase length; a fuller table lets more rare phrases through, which counts then drop
NO_LANGUAGE = "und"
HASH_SEED = 42  # of Spark's xxhash64
_WORD, _BLANK, _BREAK = range(3)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _WORD, np.uint8)
    kinds[list(b" \t")] = _BLANK
    kinds[list(b".,;:!?\n\v\f\r")] = _BREAK
    return kinds


_KINDS = _byte_kinds()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def numbered_words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The words of ``texts`` as numbers from 1, with 0 wherever a phrase must end, and the words by number."""
    data = np.frombuffer("\n".join(texts).encode(), np.uint8)
    kinds = _KINDS[data]
    inside = kinds == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(1, np.int64), pa.array([], pa.string())
    letters = _LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
    piece = np.cumsum(kinds == _BREAK, dtype=np.int32)[starts]
    ends = np.flatnonzero(np.diff(piece)) + 1
    numbers = np.insert(words.indices.to_numpy().astype(np.int64) + 1, np.concatenate([[0], ends, [len(starts)]]), 0)
    return numbers, words.dictionary


class _OneWay:
    """The word before each suffix of ``words``, suffixes being ordered by their first ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        rank, known, n = words, 1, len(words)
        while known < depth:
            pairs = rank * (int(rank.max()) + 1) + np.roll(rank, -known)
            rank, known = np.unique(pairs, return_inverse=True)[1], 2 * known
        self.before = np.roll(words, 1)[np.argsort(rank)]
        self._n = n

    @cached_property
    def _places(self) -> np.ndarray:
        return np.sort(self.before * self._n + np.arange(self._n))

    def start(self, word: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Where the interval of a phrase starts once ``word`` is put before it."""
        return np.searchsorted(self._places, word * self._n + start)


@dataclass
class Phrases:
    """Phrases of one length: their words, their intervals' starts in both directions, and their counts."""

    words: np.ndarray
    left: np.ndarray
    right: np.ndarray
    counts: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.words[kept], self.left[kept], self.right[kept], self.counts[kept])


class WordIndex:
    """A bidirectional FM-index of ``words``, which start and end with 0, for phrases of up to ``depth`` words."""

    def __init__(self, words: np.ndarray, depth: int) -> None:
        self._both, self._depth = words, depth
        counts = np.bincount(words)
        starts = np.cumsum(counts) - counts
        known = np.flatnonzero(counts)
        known = known[known > 0]
        self.words = Phrases(known[:, None], starts[known], starts[known], counts[known])

    @cached_property
    def _left(self) -> _OneWay:
        return _OneWay(self._both, self._depth)

    @cached_property
    def _right(self) -> _OneWay:
        return _OneWay(self._both[::-1], self._depth)

    def extensions(self, phrases: Phrases, right: bool) -> tuple[np.ndarray, ...]:
        """``(phrase, word, count, smaller)`` for each word next to a phrase.

        ``smaller`` counts the phrase's neighbours that sort before the word.
        """
        way, starts = (self._right, phrases.right) if right else (self._left, phrases.left)
        ends = np.cumsum(phrases.counts)
        shift = starts - (ends - phrases.counts)
        rows = np.repeat(shift, phrases.counts) + np.arange(ends[-1] if len(ends) else 0)
        size = len(way.before)
        pairs, counts = np.unique(np.repeat(np.arange(len(ends)), phrases.counts) * size + way.before[rows], return_counts=True)
        phrase, word = np.divmod(pairs, size)
        smaller = np.cumsum(counts) - counts - (ends - phrases.counts)[phrase]
        kept = word > 0
        return phrase[kept], word[kept], counts[kept], smaller[kept]

    def longer(self, phrases: Phrases, right: bool) -> Phrases:
        """All phrases with one more word on the right, or on the left."""
        phrase, word, counts, smaller = self.extensions(phrases, right)
        words, left, right_ = phrases.words[phrase], phrases.left[phrase], phrases.right[phrase]
        if right:
            return Phrases(np.column_stack([words, word]), left + smaller, self._right.start(word, right_), counts)
        return Phrases(np.column_stack([word, words]), self._left.start(word, left), right_ + smaller, counts)


class FrequentPhrases:
    """Says of phrases whether they may be frequent: never no for one that is."""

    def __init__(self, tables: list[np.ndarray]) -> None:
        self._tables = tables

    @staticmethod
    def _shift(place: int) -> int:
        return 7 * place % (64 - FILTER_BITS)

    @classmethod
    def slot(cls, hashes: list[Column]) -> Column:
        """The bit of a phrase, from the hashes of its language and its words."""
        parts = [F.shiftrightunsigned(h, cls._shift(i)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for i, h in enumerate(hashes)]
        return reduce(Column.bitwiseXOR, parts)

    @classmethod
    def table(cls, phrases: DataFrame, length: int) -> np.ndarray:
        """The table of ``phrases`` (``lang, phrase``); at most 2**(FILTER_BITS - 6) numbers reach the driver."""
        words = F.split("phrase", " ")
        slot = cls.slot([F.xxhash64("lang"), *(F.xxhash64(F.get(words, F.lit(i))) for i in range(length))])
        bits = phrases.select(slot.alias("slot")).select(
            F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, int(slot & 63))").alias("bit")
        )
        found = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
        table = np.zeros(1 << FILTER_BITS - 6, np.int64)
        table[found["at"].to_numpy()] = found["bits"].to_numpy()
        return table.view(np.uint64)

    def has(self, hashes: list[np.ndarray]) -> np.ndarray:
        """For the hashes of a language and of as many words as phrases have: whether each may be frequent."""
        mask = np.uint64((1 << FILTER_BITS) - 1)
        slot = reduce(np.bitwise_xor, (h >> np.uint64(self._shift(i)) & mask for i, h in enumerate(hashes)))
        return (self._tables[len(hashes) - 2][slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _per_shard(docs: DataFrame, mine: Callable[[str, list[str]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Runs ``mine`` over the texts of each language in a partition, ``SHARD_BYTES`` at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = {}
        size = 0
        for batch in batches:
            for part in slices(batch):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    held.setdefault(lang, []).append(text)
                    size += len(text)
                if size >= SHARD_BYTES:
                    for lang, texts in held.items():
                        yield from mine(lang, texts)
                    held, size = {}, 0
        for lang, texts in held.items():
            yield from mine(lang, texts)

    return docs.mapInArrow(run, schema)


def _word_counts(lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
    numbers, words = numbered_words(texts)
    counts = np.bincount(numbers, minlength=len(words) + 1)[1:]
    found = pa.record_batch({"lang": pa.repeat(lang, len(words)), "phrase": words, "n": pa.array(counts)})
    yield from slices(found, 100_000)


def _longer_phrases(lang: str, texts: list[str], frequent: FrequentPhrases, length: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases of ``length + 1`` words whose parts may all be frequent over all shards."""
    numbers, words = numbered_words(texts)
    own = np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in words.to_pylist()], np.uint64)
    language = np.full(1, xxhash.xxh64_intdigest(lang, HASH_SEED), np.uint64)
    kept = np.flatnonzero(frequent.has([language, own])) if len(own) else np.zeros(0, np.int64)
    if not len(kept):
        return
    number = np.zeros(len(words) + 1, np.int64)
    number[kept + 1] = np.arange(1, len(kept) + 1)
    numbers, hashes, words = number[numbers], np.append(np.uint64(0), own[kept]), words.take(pa.array(kept))
    numbers = numbers[np.append(True, (numbers[1:] > 0) | (numbers[:-1] > 0))]  # breaks in a row are one
    index = WordIndex(numbers, length)
    phrases = index.words
    known = lambda columns: frequent.has([language, *(hashes[c] for c in columns)])
    for size in range(1, length):
        phrases = index.longer(phrases, right=size % 2 == 1)
        phrases = phrases.where(known(phrases.words.T))
    right = length % 2 == 1
    phrase, word, counts, _ = index.extensions(phrases, right)
    for at in range(0, len(phrase), 100_000):
        part = slice(at, at + 100_000)
        inner = phrases.words[phrase[part]].T
        columns = [*inner, word[part]] if right else [word[part], *inner]
        may_be = np.flatnonzero(known(columns[1:] if right else columns[:-1]))
        found = pc.binary_join_element_wise(*(words.take(pa.array(c[may_be] - 1)) for c in columns), " ")
        yield pa.record_batch({"lang": pa.repeat(lang, len(found)), "phrase": found, "n": pa.array(counts[part][may_be])})


def _counted(phrases: DataFrame) -> DataFrame:
    return phrases.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Words are what blanks and tabs separate, with A-Z lower-cased; phrases don't go beyond ``.,;:!?`` or a line.  A
    phrase of 2 to ``max_words`` words that occurs ``a`` times, at least ``min_count``, is cut where ``a * a / (l * r)``
    is least, ``l`` and ``r`` being the counts of its parts; ``score`` is a million times that, rounded down.  Phrases
    of which ``contained_percent`` stand in one longer phrase are left out.  ``n`` counts the language's words.  Ties go
    to the larger ``a``, then to the phrase that sorts first.  Null texts are empty, a null language is ``und``, and
    repeated rows count each time.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )

    def stored(found: DataFrame) -> DataFrame:
        path = fresh_path(spark, "phrases")
        found.write.parquet(path)
        return spark.read.schema(found.schema).parquet(path)

    schema = "lang string, phrase string, n long"
    words = stored(_counted(_per_shard(rows, _word_counts, schema)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = [words.where(F.col("n") >= min_count)]
    tables: list[np.ndarray] = []
    for length in range(1, max_words):
        tables = [*tables, FrequentPhrases.table(known[-1], length)]
        frequent = spark.sparkContext.broadcast(FrequentPhrases(tables))

        def mine(lang: str, texts: list[str], length: int = length, frequent=frequent) -> Iterator[pa.RecordBatch]:
            return _longer_phrases(lang, texts, frequent.value, length)

        known.append(stored(_counted(_per_shard(rows, mine, schema)).where(F.col("n") >= min_count)))
    return _ranked(known, totals, contained_percent, top)


def _ranked(known: list[DataFrame], totals: DataFrame, contained_percent: int, top: int) -> DataFrame:
    """Scores the phrases counted in ``known``, a table for each length from 1, and keeps the best of each language."""
    counted = reduce(DataFrame.union, known)
    phrases = reduce(DataFrame.union, known[1:]).withColumnRenamed("n", "a")
    if known[2:]:
        # A phrase extends the one without its last word to the right, and the one without its first to the left.
        ends = F.array(F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", ""))
        longer = reduce(DataFrame.union, known[2:]).select("lang", F.explode(ends).alias("phrase"), "n")
        phrases = phrases.join(longer.groupBy("lang", "phrase").agg(F.max("n").alias("inside")), ["lang", "phrase"], "left")
        phrases = phrases.where(F.coalesce(100 * F.col("inside") < contained_percent * F.col("a"), F.lit(True)))
    words = F.split("phrase", " ")
    cuts = F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: F.struct(
            k.alias("k"),
            F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice(words, k + 1, F.size(words)), " ").alias("right"),
        ),
    )
    cut = phrases.select("lang", "phrase", "a", F.inline(cuts))
    for side, name in (("left", "l"), ("right", "r")):
        counts = counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cut = cut.join(counts, ["lang", side])
    a, l, r = (F.col(c).cast("decimal(38,0)") for c in "alr")  # products may pass 64 bits
    cut = cut.withColumn("product", 1_000_000 * a * a).withColumn("by", l * r).withColumn("score", F.expr("product div by"))
    best = F.min(F.struct("score", "k", "l", "r")).alias("best")
    scored = cut.groupBy("lang", "phrase", "a").agg(best).select("lang", "phrase", "a", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
