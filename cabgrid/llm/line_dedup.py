"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

Batches of documents arrive one after another.  Each adds a run: its line hashes in order, with the
number of documents that hold them.  When a level has ``fanout`` runs they are merged into one of
the next level, so that a hash is rewritten only a few times however many batches come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.llm.columns import named, numbered, place
from cabgrid.session import fresh_path

BLANKS = " \t\n\x0b\x0c\r"
KEY = ["h1", "h2"]  # 128 bits of a line
DOC = ["d1", "d2"]  # 128 bits of a document's id and text


def _two_hashes(names: list[str], *columns: Column) -> list[Column]:
    return [F.xxhash64(F.lit(seed), *columns).alias(name) for seed, name in enumerate(names)]


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, spark: SparkSession, min_docs: int = 10, fanout: int = 4) -> None:
        self._spark, self._min_docs, self._fanout = spark, min_docs, fanout
        self._folder = fresh_path(spark, "line-runs")
        self._levels: list[list[str]] = [[]]
        self._made = 0

    def _write(self, counts: DataFrame, level: int) -> None:
        self._made += 1
        path = f"{self._folder}/{self._made}"
        counts.sortWithinPartitions(*KEY).write.parquet(path)
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add a batch: ``h1, h2, d1, d2``, a row for each line of each document; rows may repeat.

        All lines of a document must come in one batch, or it counts as several.

        Lines that a run already has in ``min_docs`` documents are settled and not added again.
        """
        counts = lines.select(*KEY, *DOC).distinct().groupBy(*KEY).agg(F.count("*").alias("n"))
        if paths := [p for level in self._levels for p in level]:
            settled = self._spark.read.parquet(*paths).where(F.col("n") >= self._min_docs)
            counts = counts.join(settled.select(*KEY), KEY, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self._levels[level]) >= self._fanout:
            merged = self._totals(self._levels[level])
            self._levels[level] = []
            self._write(merged, level + 1)
            level += 1

    def _totals(self, paths: list[str]) -> DataFrame:
        return self._spark.read.parquet(*paths).groupBy(*KEY).agg(F.sum("n").alias("n"))

    def common(self) -> DataFrame:
        """``h1, h2`` of the lines found in at least ``min_docs`` documents."""
        paths = [p for level in self._levels for p in level]
        return self._totals(paths).where(F.col("n") >= self._min_docs).select(*KEY)


def drop_common_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    counts: bool = True,
) -> DataFrame:
    """``docs`` with lines taken out of ``text`` that at least ``min_docs`` documents hold.

    Lines are told apart without white space at their ends and without regard to the case of A-Z;
    those shorter than ``min_chars`` stay.  All copies of a common line go, in every document.  With
    ``counts``, two columns are added, or replaced: ``n_lines`` counts a text's lines before that and
    ``n_dropped`` those taken out.  Null and empty texts have one empty line and stay as they are; a text that
    loses all its lines becomes empty.  Rows alike in id and text are one document, and all stay.
    """
    spark = docs.sparkSession
    rows, own_text = numbered(docs), F.col(place(docs, text))
    lines = F.split(F.coalesce(own_text, F.lit("")), "\n", -1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = fresh_path(spark, "lines")
    doc = _two_hashes(DOC, F.col(place(docs, doc_id)), own_text)
    (
        rows.select(*doc, F.posexplode(lines).alias("at", "line"))
        .select(*DOC, "at", F.btrim("line", F.lit(BLANKS)).alias("line"))
        .where(F.length("line") >= min_chars)
        .select(*DOC, "at", *_two_hashes(KEY, F.translate("line", letters, letters.lower())))
        .withColumn("batch", F.pmod("d1", F.lit(batches)))
        .write.partitionBy("batch")
        .parquet(path)
    )
    schema = "d1 long, d2 long, at int, h1 long, h2 long, batch int"  # an empty table has no files
    found = spark.read.schema(schema).parquet(path)
    runs = LineRuns(spark, min_docs)
    for batch in range(batches):
        runs.add(found.where(F.col("batch") == batch))
    drops = found.join(runs.common(), KEY).groupBy(*DOC).agg(F.collect_set("at").alias("drops"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "drops")
    left = F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    found = rows.select("*", *doc).join(drops, DOC, "left").withColumn("lines", lines)
    results = {text: F.when(F.col("drops").isNull(), own_text).otherwise(left)}
    if counts:
        results["n_lines"] = F.size("lines").cast("long")
        results["n_dropped"] = F.coalesce(F.size("drops"), F.lit(0)).cast("long")
    return named(found, docs, **results)
