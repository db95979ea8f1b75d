"""Finds short license notices in texts, also with typing errors.

A notice with at most k errors still has one of any k + 1 pieces of it unchanged, so the pieces are searched for
as they are.  Around each one found, the regex library looks for the whole notice with at most k errors and
says where it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import slices
from cabgrid.llm.columns import named, numbered, place

# A notice may have an error for so many letters, but no more than this: longer searches would cost too much.
LETTERS_PER_ERROR, MOST_ERRORS = 10, 3
ADDED = "n_words long, notices array<struct<label:string,notice:string,word:bigint,found:string,errors:int>>"


@dataclass(frozen=True)
class Notice:
    """Words that name a license.  ``keeps`` are those that tell it from others and may have no error."""

    label: str
    phrase: str
    keeps: frozenset[str] = frozenset()

    @cached_property
    def errors(self) -> int:
        return min(len(self.phrase) // LETTERS_PER_ERROR, MOST_ERRORS)

    @cached_property
    def pieces(self) -> list[tuple[int, str]]:
        """Pieces of the notice and where they start in it, one more than it may have errors."""
        cuts = [i * len(self.phrase) // (self.errors + 1) for i in range(self.errors + 2)]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(rf"(?b)(?<= )(?:{regex.escape(self.phrase, literal_spaces=True)}){{e<={self.errors}}}(?= )")


def _notice(label: str, phrase: str, keeps: str = "") -> Notice:
    return Notice(label, phrase, frozenset(keeps.split()))


# The notices that a corpus is always scanned for, and others worth knowing.
BASE_NOTICES = (
    _notice("mit", "under the mit license", "mit"),
    _notice("apache-2", "apache license version 2", "2"),
    _notice("cc-by-nc", "cc by nc", "cc by nc"),
)
NOTICES = (
    *BASE_NOTICES,
    _notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    _notice("apache-2", "apache 2 0 license", "2 0"),
    _notice("gpl", "gnu general public license", "gnu general"),
    _notice("lgpl", "gnu lesser general public license", "gnu lesser"),
    _notice("agpl", "gnu affero general public license", "gnu affero"),
    _notice("mpl-2", "mozilla public license version 2", "2"),
    _notice("bsd-2", "bsd 2 clause license", "bsd 2"),
    _notice("bsd-3", "bsd 3 clause license", "bsd 3"),
    _notice("cc-by-sa", "cc by sa", "cc by sa"),
    _notice("cc-by-nd", "cc by nd", "cc by nd"),
)

# Upper case to lower case, and what is no letter or digit of ASCII to a blank; bytes of other characters stay.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def plain_words(text: str | None) -> str:
    """The text's words with one blank before, between and after them."""
    return f" {b' '.join((text or '').encode().translate(_PLAIN).split()).decode()} "


def places(notice: Notice, words: str) -> list[tuple[int, int, int]]:
    """``(start, end, errors)`` of each place of ``notice`` in ``words``, which ``plain_words`` made.

    Places without errors are all reported; one with errors is not if it overlaps one with as few or fewer.
    """
    exact, size, found = f" {notice.phrase} ", len(notice.phrase), {}
    for offset, piece in notice.pieces:
        at = words.find(piece)
        while at >= 0:
            start = at - offset
            if start > 0 and words.startswith(exact, start - 1):
                found[start, start + size] = 0
            elif notice.errors:
                match = notice.pattern.search(words, max(0, start - notice.errors - 1), start + size + notice.errors + 1)
                if match and notice.keeps.issubset(match.group().split()):
                    found[match.span()] = sum(match.fuzzy_counts)
            at = words.find(piece, at + 1)
    kept: list[tuple[int, int, int]] = []
    for (start, end), errors in sorted(found.items()):
        while errors < (kept[-1][2] if kept and kept[-1][1] > start else 0):
            kept.pop()
        if not errors or not kept or kept[-1][1] <= start:
            kept.append((start, end, errors))
    return kept


def spans(words: str, notices: Iterable[Notice]) -> list[dict]:
    """The notices in ``words``, in order; ``word`` is the number of the first word, from 0."""
    found = sorted((start, end, errors, n.label, n.phrase) for n in notices for start, end, errors in places(n, words))
    rows, at, word = [], 1, 0
    for start, end, errors, label, phrase in found:
        word += words.count(" ", at, start)
        at = start
        rows.append({"label": label, "notice": phrase, "word": word, "found": words[start:end], "errors": errors})
    return rows


def scan(docs: DataFrame, text: str = "text", notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """``docs`` with the number of words of ``text`` in ``n_words`` and the notices found in ``notices``.

    Words are runs of letters and digits, with A-Z lower-cased, and of any characters beyond ASCII.  Each notice has
    its ``label``, its own wording, its first ``word``, the wording ``found`` and its ``errors``: letters changed, added
    or left out.  Null and empty texts have no words.  Columns that have these names are replaced; repeated rows stay.
    """
    rows, wanted = numbered(docs), tuple(notices)
    given = rows.select("*", F.col(place(docs, text)).alias("whole"))
    kind = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("word", pa.int64()), ("found", pa.string()), ("errors", pa.int32())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = [plain_words(t.as_py()) for t in part.column("whole")]
                counts = [w.count(" ") - 1 if len(w) > 2 else 0 for w in words]
                part = part.drop_columns(["whole"]).append_column("n_words", pa.array(counts, pa.int64()))
                yield part.append_column("notices", pa.array([spans(w, wanted) for w in words], kind))

    found = given.mapInArrow(run, T.StructType([*rows.schema, *T.StructType.fromDDL(ADDED)]))
    return named(found, docs, n_words=F.col("n_words"), notices=F.col("notices"))
