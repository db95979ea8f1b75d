"""Jobs over a folder of corpus tables: each runs one operator of this package on a whole table.

``folder`` holds ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` as Parquet.  The
tokenizer is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabgrid.llm import (
    byte_bpe,
    chat_format,
    collocations,
    decontaminate,
    fill_middle,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    simhash,
    token_files,
    topk_search,
    toxicity,
)
from cabgrid.session import fresh_path


def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Rows set aside for testing, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    vectors = topk_search.quantized(_table(spark, folder, "embeddings"))
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.encode(docs, tokenizer_json(), decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.id_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files; from these, each one's place, length and checksum."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_json(), path)
    return token_files.read_token_files(spark, path)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    found = html_text.extract(pages).select("page_id", "url", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, write segments and examples, and read the turns and the trained text back from there."""
    spark = conversations.sparkSession
    path = fresh_path(spark, "chat")
    chat_format.format_conversations(conversations).write.parquet(f"{path}/segments")
    segments = spark.read.parquet(f"{path}/segments")
    chat_format.examples(segments).write.parquet(f"{path}/examples")
    examples = spark.read.parquet(f"{path}/examples")
    none = F.lit(None).cast("string")
    turns = segments.select("conv_id", "place", "role", chat_format.segment_text().alias("text"), none.alias("reply"), F.length("segment").alias("size"))
    replies = examples.select("conv_id", "place", none, none, chat_format.trained_text(), F.lit(0))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order, so a conversation of any length needs only its running digests."""
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        now = turns = loss = None
        counts = [0, 0, 0]
        done: list[tuple] = []

        def close() -> None:
            if turns:
                done.append((now, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for row in batch.to_pylist():
                if turns is None or row["conv_id"] != now:
                    close()
                    now, turns, loss, counts = row["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                if row["reply"] is not None:
                    loss.update(row["reply"].encode())
                    counts[1] += len(row["reply"])
                else:
                    turns.update(f"{row['role']}\n{row['text']}\n".encode())
                    counts[0], counts[2] = counts[0] + 1, counts[2] + row["size"]
            yield flush()
        close()
        yield flush()

    ordered = turns.union(replies).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.where(~_held_out(4, 2)), labels)
    return toxicity.score(docs, model).select(
        "doc_id",
        _held_out(4, 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, folder, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(~_held_out(5, 0)))
    found = language_id.identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score", "margin")


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    kept = line_dedup.drop_common_lines(docs, min_docs=10, min_chars=1)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it starts."""
    docs, benchmark = (_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontaminate.find_passages(docs, benchmark).select("doc_id", "item_id", "word", "agreeing")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, folder, "documents"), max_words=3, min_count=10, top=2000)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of each document, those worded exactly like the main ones and all others."""
    scanned = license_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    main = [n.phrase for n in license_scan.BASE_NOTICES]
    exact = F.filter("notices", lambda s: (s["errors"] == 0) & s["notice"].isin(main))
    found = scanned.select("doc_id", "n_words", "notices", exact.alias("exact"))
    labels = lambda column: F.array_join(F.sort_array(F.array_distinct(F.transform(column, lambda s: s["label"]))), ",")
    likeness = F.transform("notices", lambda s: 1 - s["errors"] / F.length(s["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"),
        "notices",
    )


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle example: its cuts, and digests of it and of the text restored from it."""
    examples = fill_middle.rearrange(_table(spark, folder, "documents").select("doc_id", "text"), seed=1)
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_middle.restored(), 256).alias("restored_sha256")
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
