"""Byte-level BPE by distinct words: split, encode each distinct word once, join ids back.

Byte-level BPE never merges across the words of its split pattern, so a text's ids are the
ids of its words in order.  Each task splits its documents into words, keeps a table of the distinct
words it has met, encodes only new ones, and puts ids back by word position.
Decoding joins each id to its piece of bytes.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters split at a time, which bounds a task's working memory whatever the batch holds.
CHUNK_CHARS = 2_000_000
# A task's word table starts afresh beyond this many words or bytes of words; a word may then be encoded again.
TABLE_WORDS, TABLE_BYTES = 400_000, 32_000_000

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@cache
def _char_classes() -> np.ndarray:
    """For each code point: white space, letter, number or other, as the split pattern has them."""
    import unicodedata

    table = np.full(0x110000, _OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            table[point] = _LETTER
        elif kind == "N":
            table[point] = _NUMBER
    # Unicode White_Space.
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    table[[*spaces, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    return table


def word_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where words start in ``points``, the code points of texts that start at ``text_starts``.

    Words are those of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = _char_classes()[points]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    first[n] = True
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # A word takes the blank before it; any other last white space before a word stands alone.
    run = np.flatnonzero(start & (kind != _SPACE) & ~first[:n])
    run = run[kind[run - 1] == _SPACE]
    start[run - 1] = True
    start[run[points[run - 1] == 0x20]] = False
    # English endings: an apostrophe that no blank precedes, with s, t, m, d, re, ve or ll.
    mark = np.flatnonzero(start & (points == 0x27))
    mark = mark[~first[mark + 1]]
    if len(mark):
        one = points[mark + 1]
        two = np.where(first[np.minimum(mark + 2, n)], 0, points[np.minimum(mark + 2, n - 1)])
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b))] = 3
        mark, size = mark[size > 0], size[size > 0]
        start[mark + 1] = False
        after = mark + size
        start[after[after < n]] = True
    return np.flatnonzero(start)


# The split pattern that ``word_starts`` follows: the one that a byte-level pre-tokenizer has of itself.
def _check_words(spec: dict) -> None:
    """Raise an error for a tokenizer that splits or changes texts in another way than ``word_starts`` does."""
    step = spec.get("pre_tokenizer") or {}
    if step.get("type") != "ByteLevel" or not step.get("use_regex", True) or step.get("add_prefix_space") or spec.get("normalizer"):
        raise ValueError("only byte-level BPE with its own split pattern, no leading blank and no normalizer is supported")


class WordEncoder:
    """Encodes texts by a table of distinct words, filled as words turn up."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        spec = json.loads(tokenizer_json)
        _check_words(spec)
        self._whole, self._words = (Tokenizer.from_str(tokenizer_json) for _ in range(2))
        for tokenizer in (self._whole, self._words):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self._words.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)  # it gets single words
        self._added = [t["content"] for t in spec.get("added_tokens", [])]
        vocab = spec["model"]["vocab"]
        self._piece_bytes = np.zeros(max(vocab.values()) + 1, np.int64)  # a piece has a letter for each byte
        self._piece_bytes[list(vocab.values())] = [len(piece) for piece in vocab]
        self.clear()

    def clear(self) -> None:
        """Forget all words."""
        self._rows: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)
        self._bytes = 0

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        if len(self._rows) > TABLE_WORDS or self._bytes > TABLE_BYTES:
            self.clear()
        texts = words.to_numpy(zero_copy_only=False).tolist()
        rows = list(map(self._rows.get, texts))
        if missing := [i for i, row in enumerate(rows) if row is None]:
            new = [texts[i] for i in missing]
            first = len(self._rows)
            for i, row in zip(missing, range(first, first + len(new))):
                rows[i] = row
            self._rows.update(zip(new, range(first, first + len(new))))
            blocks = [new[i : i + 100] for i in range(0, len(new), 100)]
            found = self._words.encode_batch_fast(blocks, is_pretokenized=True, add_special_tokens=False)
            ids = np.concatenate([np.array(x.ids, np.int32) for x in found])
            # A word's pieces have as many bytes as the word, which tells where its ids end.
            sizes = pc.binary_length(words.take(pa.array(missing))).to_numpy()
            ends = np.searchsorted(np.cumsum(self._piece_bytes[ids]), np.cumsum(sizes)) + 1
            self._ends = np.append(self._ends, ends + self._ends[-1])
            self._ids = np.append(self._ids, ids)
            self._bytes += int(sizes.sum())
        return np.array(rows, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and where each text's ids end."""
        parts, sizes, todo, chars = [], [], [], 0
        for text in texts:
            if any(t in text for t in self._added):  # an added token cuts a text before words do
                parts.append(self._encode_words(todo, sizes))
                ids = self._whole.encode(text, add_special_tokens=False).ids
                parts.append(np.array(ids, np.int32))
                sizes.append(np.array([len(ids)], np.int64))
                todo, chars = [], 0
                continue
            todo.append(text)
            chars += len(text)
            if chars >= CHUNK_CHARS:
                parts.append(self._encode_words(todo, sizes))
                todo, chars = [], 0
        parts.append(self._encode_words(todo, sizes))
        return np.concatenate(parts), np.cumsum(np.concatenate(sizes))

    def _encode_words(self, texts: list[str], sizes: list[np.ndarray]) -> np.ndarray:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        text_ends = np.cumsum(lengths)
        joined = "".join(texts)
        if not joined:
            sizes.append(np.zeros(len(texts), np.int64))
            return np.zeros(0, np.int32)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_starts = (text_ends - lengths)[lengths > 0]
        starts = word_starts(points, text_starts)
        data = joined.encode()
        if len(data) == len(joined):
            at = starts
        else:  # bytes that start a character are all but 0b10xxxxxx
            at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts]
        offsets = np.append(at, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
        coded = words.dictionary_encode()
        row = self._rows_of(coded.dictionary)[coded.indices.to_numpy()]
        begin, size = self._ends[row], self._ends[row + 1] - self._ends[row]
        word_ends = np.append(0, np.cumsum(size))
        ids = self._ids[np.repeat(begin - word_ends[:-1], size) + np.arange(word_ends[-1])]
        text_token_ends = word_ends[np.searchsorted(starts, text_ends)]
        sizes.append(np.diff(text_token_ends, prepend=0))
        return ids


_encoder_of = lru_cache(maxsize=1)(WordEncoder)


@contextmanager
def word_encoder(tokenizer_json: str) -> Iterator[WordEncoder]:
    """This process's encoder, which forgets its words at the end, since workers are kept for other tasks."""
    encoder = _encoder_of(tokenizer_json)
    try:
        yield encoder
    finally:
        encoder.clear()
        pa.default_memory_pool().release_unused()


@cache
def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and that byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_table(tokenizer_json: str) -> pa.Array:
    """The bytes of each id; ids the vocabulary lacks have none."""
    spec, letters = json.loads(tokenizer_json), _byte_letters()
    pieces = {i: bytes(letters[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())


def decode_ids(pieces: pa.Array, ids: np.ndarray, ends: np.ndarray) -> list[str]:
    """The texts whose ids end at ``ends``; bytes that are no UTF-8 become U+FFFD."""
    found = pieces.take(pa.array(ids))
    at = np.frombuffer(found.buffers()[1], np.int64, len(ids) + 1, found.offset * 8) if len(ids) else np.zeros(1, np.int64)
    data = memoryview(found.buffers()[2] or b"")
    cuts = at[np.append(0, ends)].tolist()
    return [str(data[a:b], "utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``name`` set to ``values``, in place where it is there already."""
    if (at := batch.schema.get_field_index(name)) >= 0:
        return batch.set_column(at, name, values)
    return batch.append_column(name, values)


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return _schema_with(df.schema, name, kind)


def _schema_with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    fields = [T.StructField(f.name, kind) if f.name == name else f for f in schema]
    return T.StructType(fields if name in schema.names else [*fields, T.StructField(name, kind)])


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``rows`` rows, to bound what a step holds at once."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _encoded(batches: Iterable[pa.RecordBatch], spec: str, text: str, ids: str) -> Iterator[pa.RecordBatch]:
    with word_encoder(spec) as encoder:
        for batch in batches:
            for part in slices(batch):
                flat, ends = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                offsets = np.append(0, ends).astype(np.int32)
                yield with_column(part, ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))


def _decoded(batches: Iterable[pa.RecordBatch], spec: str, ids: str, text: str) -> Iterator[pa.RecordBatch]:
    pieces = piece_table(spec)
    for batch in batches:
        for part in slices(batch):
            lists = part.column(ids)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            yield with_column(part, text, pa.array(decode_ids(pieces, flat, ends), pa.string()))


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``ids``.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers library; one with another split
    pattern is refused.  Null and empty texts have no ids.  With ``decoded``, a column of that name gets the text that
    the ids stand for, without a second pass.  All other columns pass unchanged; columns of these names are replaced.
    Repeated rows are encoded alike and all stay.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = schema_with(docs, ids, T.ArrayType(T.IntegerType()))
    if decoded:
        schema = _schema_with(schema, decoded, T.StringType())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _encoded(batches, spec.value, text, ids)
        return _decoded(found, spec.value, ids, decoded) if decoded else found

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``docs`` with the text of the ids in column ``ids`` in ``text``; null ids give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoded(batches, spec.value, ids, text)

    return docs.mapInArrow(run, schema_with(docs, text, T.StringType()))


def id_digest(ids: str) -> F.Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
