"""Turns raw documents into tokenized training text, in stages that each read the last one's output.

``run(spark, folder)`` reads ``documents.parquet`` and ``benchmark.parquet`` in ``folder``.  Every stage
writes Parquet to the shared work folder, so a stopped run loses no finished stage's data to lost executors.
All columns of the documents pass through unchanged, whatever their names are, but for ``text``, which loses
lines, and ``ids`` and ``decoded``, which the last stage adds or replaces.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.llm import byte_bpe, decontaminate, language_id, line_dedup, simhash
from cabgrid.llm.columns import named, numbered, place
from cabgrid.llm.queries import tokenizer_json
from cabgrid.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, null texts included, or that two languages' samples compress alike.

    Rows that repeat are judged alike.
    """
    return language_id.drop_unclear(docs, language_id.learn_dictionaries(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that ten or more documents share; null texts stay null, and rows alike in id and text count once."""
    return line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1, counts=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHashes differ in four bits or fewer.

    Documents without words, null texts included, are one group, and so are rows that repeat.
    """
    return simhash.keep_one_of_each(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; null texts hold none."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's token ids, and in ``decoded`` the text that they stand for; both are empty for a null text."""
    found = byte_bpe.encode(numbered(docs), tokenizer_json(), place(docs, "text"), decoded="decoded")
    return named(found, docs, ids=F.col("ids"), decoded=F.col("decoded"))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("BPE encoding and decoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
