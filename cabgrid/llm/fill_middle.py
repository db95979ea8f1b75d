"""Fill-in-the-middle examples: a text is cut at two unit boundaries and its middle is moved to the end.

Units are found without splitting the text.  A wavelet matrix over the classes of its characters counts any
class before any place; these counts add up to the number of units that start before a place, and bisection
over places finds where a given unit starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import CHUNK_CHARS
from cabgrid.llm.columns import named, numbered, place

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CLASSES = ("other", "letter", "digit", "blank")
LEVELS = 3  # a symbol is a class and whether the character before is of the same class


@cache
def _class_of() -> np.ndarray:
    """The class of each ASCII character; all characters beyond are ``other``."""
    table = np.zeros(128, np.uint8)
    for number, letters in ((1, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"), (2, b"0123456789"), (3, b" \t\n\v\f\r")):
        table[list(letters)] = number
    return table


class WaveletMatrix:
    """Counts any symbol before any place, from one row of bits for each of a symbol's ``levels`` bits."""

    def __init__(self, symbols: np.ndarray, levels: int = LEVELS) -> None:
        self._levels = levels
        self._ones: list[np.ndarray] = []  # set bits before each place
        for level in reversed(range(levels)):
            bits = (symbols >> level & 1).astype(bool)
            self._ones.append(np.concatenate([np.zeros(1, np.int32), np.cumsum(bits, dtype=np.int32)]))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: int, before: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of the places ``before``."""
        start, end = np.zeros_like(before), before
        for level, ones in zip(reversed(range(self._levels)), self._ones):
            if symbol >> level & 1:
                zeros = len(ones) - 1 - ones[-1]
                start, end = zeros + ones[start], zeros + ones[end]
            else:
                start, end = start - ones[start], end - ones[end]
        return end - start


class Units:
    """Boundaries of the units of several texts.

    A unit is a run of characters of one of the classes ``runs``, or any other single character.
    """

    def __init__(self, texts: list[str], runs: Iterable[str] = ("letter",)) -> None:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        kinds = np.where(points < 128, _class_of()[np.minimum(points, 127)], 0).astype(np.uint8)
        again = np.zeros(len(points), np.uint8)
        again[1:] = kinds[1:] == kinds[:-1]
        again[self.starts[sizes > 0]] = 0
        self._matrix = WaveletMatrix(kinds * 2 + again)
        # Symbols that start a unit: every first of a class, and later ones where the class makes no runs.
        self._openers = [2 * i + later for i, name in enumerate(CLASSES) for later in (0, 1) if not (later and name in runs)]
        self.counts = self.before(self.ends) - self.before(self.starts)

    def before(self, places: np.ndarray) -> np.ndarray:
        """How many units start before each place."""
        return sum(self._matrix.rank(symbol, places) for symbol in self._openers)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """How many characters the first ``units`` units of each text have."""
        low, high = self.starts.copy(), self.ends.copy()
        wanted = self.before(self.starts) + units
        while (open_ := low < high).any():
            middle = (low + high) // 2
            over = self.before(np.minimum(middle + 1, self.ends)) > wanted
            high = np.where(open_ & over, middle, high)
            low = np.where(open_ & ~over, middle + 1, low)
        return low - self.starts


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 for each document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    runs: Iterable[str] = ("letter",),
) -> DataFrame:
    """``docs`` with ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``, replaced where they exist.

    ``n`` counts the text's units.  Both cuts are drawn from the document's id and ``seed``, so a rerun gives the
    same examples.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; so many percent
    of those that are cut) or ``plain``: the text as it is, for so many percent of the documents, for empty and
    null texts, and for texts that hold a marker.  Plain rows have null sizes.  Null ids draw alike; repeated rows stay.
    """
    rows = numbered(docs)
    first, second, plain, order = _draws(place(docs, doc_id), seed)
    whole = F.coalesce(F.col(place(docs, text)), F.lit(""))
    kept = tuple(runs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column("chars").to_numpy())
            at = 0
            while at < batch.num_rows:  # as many texts at a time as have CHUNK_CHARS characters, or a longer one alone
                till = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + CHUNK_CHARS, "right")))
                part = batch.slice(at, till - at)
                units = Units(part.column("whole").to_pylist(), kept)
                draws = [part.column(c).to_numpy() % (units.counts + 1) for c in ("first", "second")]
                low, high = units.cut(np.minimum(*draws)), units.cut(np.maximum(*draws))
                for name, values in (("n", units.counts), ("low", low), ("high", high)):
                    part = part.append_column(name, pa.array(values.astype(np.int64)))
                yield part
                at = till

    given = rows.select("*", whole.alias("whole"), F.length(whole).alias("chars"), first.alias("first"), second.alias("second"))
    added = [T.StructField(name, T.LongType()) for name in ("n", "low", "high")]
    found = given.mapInArrow(run, T.StructType([*given.schema, *added]))
    marked = F.col("whole").contains(PREFIX) | F.col("whole").contains(SUFFIX) | F.col("whole").contains(MIDDLE)
    form = (
        F.when((F.col("whole") == "") | marked | (plain % 100 >= 100 - plain_percent), "plain")
        .when(order % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    found = found.withColumn("form", form)
    low, high = F.col("low").cast("int"), F.col("high").cast("int")
    prefix, middle = F.substring("whole", F.lit(1), low), F.substring("whole", low + 1, high - low)
    suffix = F.substring("whole", high + 1, F.col("chars"))
    output = (
        F.when(F.col("form") == "plain", F.col("whole"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    cut = F.col("form") != "plain"
    return named(
        found,
        docs,
        n=F.col("n"),
        form=F.col("form"),
        prefix_chars=F.when(cut, F.col("low")),
        middle_chars=F.when(cut, F.col("high") - F.col("low")),
        output=output,
    )


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from.

    No text that was cut holds a marker, and none can arise where a piece meets one, so the first of each is it.
    """
    whole = F.col(output)
    psm = F.col(form) == "psm"
    second = F.when(psm, F.locate(SUFFIX, whole)).otherwise(F.locate(PREFIX, whole))
    third = F.locate(MIDDLE, whole)
    one = F.substring(whole, F.lit(len(PREFIX) + 1), second - len(PREFIX) - 1)
    two = F.substring(whole, second + len(PREFIX), third - second - len(PREFIX))
    last = F.substring(whole, third + len(MIDDLE), F.length(whole))
    return F.when(F.col(form) == "plain", whole).when(psm, F.concat(one, last, two)).otherwise(F.concat(two, last, one))
