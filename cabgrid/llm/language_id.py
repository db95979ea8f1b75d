"""Language identification by compression: the language whose sample compresses a text best.

Each language has a zstandard raw-content dictionary, a bounded sample of its texts.  A text is
compressed with every dictionary and gets the language with the smallest result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import schema_with, slices, with_column

UNKNOWN = "und"
# Texts are compressed in pieces of so many bytes, so that a long one gains from the dictionary
# throughout and not only until it can refer to itself.
PIECE_BYTES = 4096
# Matches of three bytes count, which tells short texts apart.
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    3, min_match=3, strategy=zstandard.STRATEGY_BTOPT, write_content_size=False, write_dict_id=False
)
_LETTER = re.compile(r"[^\W\d_]")


def learn_dictionaries(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = 256, sample_chars: int = 512
) -> dict[str, bytes]:
    """A dictionary for each language of ``docs``, most frequent first: pieces of different texts.

    The sample is bounded by ``sample_texts`` times ``sample_chars`` a language.  It takes the texts with the
    smallest hashes, and from each a piece that starts where its hash says, so it doesn't depend on row order.  Rows without text or language
    take no part.  Without any such row there are no languages.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'")
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = rows.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order))
    chosen = chosen.where(F.col("n") <= sample_texts)
    start = F.pmod("hash", F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1).cast("int") + 1
    picked = (
        rows.select("lang", "hash", F.substring("text", start, F.lit(sample_chars)).alias("text"))
        .join(F.broadcast(chosen), ["lang", "hash"])  # sample_texts rows a language
        .groupBy("lang", "n")
        .agg(F.min("text").alias("text"))
    )
    found: dict[str, list[str]] = {}
    for row in picked.orderBy("lang", "n").collect():
        found.setdefault(row["lang"], []).append(row["text"])
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    names = sorted(found, key=lambda name: (-sizes[name], name))
    return {name: "\n".join(found[name]).lower().encode() for name in names}


class Compressors:
    """Guesses the language of texts by the dictionaries it is made with."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self._by_lang = {}
        for name, sample in dictionaries.items():
            content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=PARAMETERS)
            self._by_lang[name] = zstandard.ZstdCompressor(dict_data=content, compression_params=PARAMETERS)

    def guess(self, text: str | None) -> tuple[str, float, float]:
        """Language, score from 0 to 1, and by how much of its size the runner-up's result is larger."""
        if not self._by_lang or not text or not _LETTER.search(text):
            return UNKNOWN, 0.0, 0.0
        data = text.lower().encode()
        pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = {name: sum(len(c.compress(p)) for p in pieces) for name, c in self._by_lang.items()}
        best = min(sizes, key=sizes.__getitem__)
        score = 1 / sum(2.0 ** max(sizes[best] - size, -60) for size in sizes.values())
        rest = [size for name, size in sizes.items() if name != best]
        return best, score, (min(rest) / sizes[best] - 1 if rest else 1.0)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``margin``; columns of these names are replaced.

    ``lang_pred`` is ``und``, with score and margin 0, for a text that is null or has no letter, and
    for all texts if no language was learned.  On a tie the language learned from more texts is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(shared.value)
        for batch in batches:
            for part in slices(batch):
                found = [compressors.guess(t.as_py()) for t in part.column(text)]
                kinds = (pa.string(), pa.float64(), pa.float64())
                for name, values, kind in zip(("lang_pred", "score", "margin"), zip(*found), kinds):
                    part = with_column(part, name, pa.array(values, kind))
                yield part

    schema = schema_with(docs, "lang_pred", T.StringType())
    for name in ("score", "margin"):
        field = T.StructField(name, T.DoubleType())
        schema = T.StructType([field if f.name == name else f for f in schema] + [field] * (name not in schema.names))
    return docs.mapInArrow(run, schema)


def drop_unclear(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", min_margin: float = 0.001) -> DataFrame:
    """``docs`` without those whose language is unknown or won by less than ``min_margin``."""
    ids = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns)]
    plain = docs.select(*ids)  # so that no column of the documents is taken for a result
    judged = identify(plain, dictionaries, f"_{docs.columns.index(text)}")
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("margin") >= min_margin))
    return kept.select(*(F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)))
