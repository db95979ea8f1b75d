"""Operators on texts against plain versions of them, with odd rows and clashing column names."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from cabgrid.llm import chat_format, collocations, decontaminate, fill_middle, license_scan, line_dedup, simhash
from cabgrid.llm.queries import chat_digests

SCHEMA = "doc_id long, text string, lang string, `notices.n` string, N string"  # the last two are like results
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Random texts of few words, and null, empty, blank, repeated, very long and non-ASCII ones."""
    chance = random.Random(4)
    parts = ["under", "the", "MIT", "license", "ab", "é", "漢字", ".", ", ", "\n", "\t", "  ", "x1", "cc", "by", "nc", "-", " "]
    texts = [" ".join(chance.choices(parts, k=chance.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "\n.", "a", "aB9 <P> c", "word two, " * 20_000, texts[0], texts[0]]
    made = [(i, t, ("en", "fr", None)[i % 3], "x", "y") for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[4], "en", None, None)]


def plain_collocations(rows: list[tuple], least: int, longest: int, percent: int, top: int) -> set[tuple]:
    counts, totals, found = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        scored = []
        for p, a in phrases.items():
            if not any(100 * n >= percent * a and inside(p, q) for q, n in phrases.items()):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_a_plain_count(spark, rows, monkeypatch, longest):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = collocations.collocations(table, max_words=longest, min_count=4, top=40)
    expected = plain_collocations(rows, 4, longest, 50, 40)
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 40
    assert collocations.collocations(table.limit(0)).count() == 0


def test_word_index_counts_neighbours_on_both_sides():
    words = np.array([0, 1, 2, 1, 2, 3, 0, 2, 1, 2, 0])
    index = collocations.WordIndex(words, 3)
    text = words.tolist()
    for first_right in (True, False):
        phrases = index.longer(index.words, first_right)
        pairs = Counter((a, b) for a, b in zip(text, text[1:]) if a and b)
        assert {tuple(p): n for p, n in zip(phrases.words.tolist(), phrases.counts)} == pairs
        for right in (True, False):
            longer = index.longer(phrases, right)
            trios = Counter(t for t in zip(text, text[1:], text[2:]) if all(t))
            assert {tuple(p): n for p, n in zip(longer.words.tolist(), longer.counts)} == trios


def test_license_notices_equal_a_plain_search_and_allow_errors(spark, rows):
    made = [
        (900, "Released UNDER the mit-License; under the MIT license", "en", None, None),
        (901, "under te mit licence, under the mpl license and under hte mitt licence", "en", None, None),
        (902, "Apache Licence, Version 2.0 but apache license version 1.1", "en", None, None),
        (903, "cc-by nc cc by nc; cc by nd", "en", None, None),
    ]
    found = license_scan.scan(spark.createDataFrame([*rows, *made], SCHEMA))
    assert found.columns == ["doc_id", "text", "lang", "notices.n", "N", "n_words", "notices"]
    got = found.select("doc_id", "text", "n_words", "notices").collect()
    assert len(got) == len(rows) + len(made)
    for row in got:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").translate(LOWER))
        assert row["n_words"] == len(words)
        for notice in license_scan.NOTICES:
            phrase = notice.phrase.split()
            places = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            assert [s["word"] for s in row["notices"] if s["notice"] == notice.phrase and not s["errors"]] == places
    spans = {r["doc_id"]: [(s["label"], s["word"], s["found"], s["errors"]) for s in r["notices"]] for r in got}
    assert spans[901] == [("mit", 0, "under te mit licence", 2)]
    assert spans[902] == [("apache-2", 0, "apache licence version 2", 1)]
    assert [s[:2] for s in spans[903]] == [("cc-by-nc", 0), ("cc-by-nc", 3), ("cc-by-nd", 6)]


def test_fill_in_middle_equals_a_plain_split_and_restores(spark, rows):
    found = fill_middle.rearrange(spark.createDataFrame(rows, SCHEMA).repartition(2))
    assert found.columns == ["doc_id", "text", "lang", "notices.n", "n", "form", "prefix_chars", "middle_chars", "output"]
    forms = Counter()
    for r in found.withColumn("again", fill_middle.restored()).collect():
        text = r["text"] or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
        if not text or "<P>" in text or h[2] % 100 >= 90:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == (len(units), *expected)
        assert r["again"] == text
        forms[r["form"]] += 1
    assert min(forms["plain"], forms["psm"], forms["spm"]) > 3
    assert fill_middle.rearrange(found.limit(0)).count() == 0


def test_runs_of_other_classes_can_be_units():
    units = fill_middle.Units(["ab 12  c", "", "9a9"], runs=("letter", "digit", "blank"))
    assert units.counts.tolist() == [5, 0, 3]
    assert units.cut(np.array([3, 0, 1])).tolist() == [5, 0, 1]


def test_chat_digests_equal_plain_ones(spark):
    # Made up for the test: turns with control strings, repeated turns and a null text.
    turns = [(c, t, ("user", "assistant")[t % 2], f"<|end|> {c} </s> {t}" if t % 5 else None) for c in (1, 2, 7) for t in range(c * 2)]
    table = spark.createDataFrame([*turns, turns[0]], "conv_id long, turn long, role string, text string").repartition(3)
    got = {r["conv_id"]: r for r in chat_digests(table).collect()}
    for conv in (1, 2, 7):
        own = sorted((t, role, text or "") for c, t, role, text in [*turns, turns[0]] if c == conv)
        replies = "".join(text for _, role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), digest(whole))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(replies), digest(replies))
    assert chat_format.examples(chat_format.format_conversations(table)).count() == 10


def test_fingerprint_equals_a_plain_one():
    import xxhash

    for text in ("", None, "One", "a b c", "A b  c\td e\n f a b c d", "é É x y z"):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        plain = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == plain


def test_common_lines_equal_a_plain_count(spark):
    chance = random.Random(9)
    lines = ["", " a", "A\t", "b", "é", "É", "\x0bb ", "c d", "long line"]
    texts = ["\n".join(chance.choices(lines, k=chance.randint(1, 4))) for _ in range(40)]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = Counter(k for t in texts for k in {key(line) for line in t.split("\n")} if k)
    got = line_dedup.drop_common_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), min_docs=12)
    for row in got.collect():
        own = texts[row["doc_id"]].split("\n")
        kept = [line for line in own if not key(line) or holders[key(line)] < 12]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(own), len(own) - len(kept))


def test_columns_of_any_name_pass_unchanged(spark):
    names = ["doc_id", "text", "_id", "_hash", "a.b", "_lines", "n_lines", "_1", "h1"]
    texts = [f"text number {i} of some few words that differ {i * 7} {i * 13}" for i in range(6)]
    docs = spark.createDataFrame([(i, t, "i", "h", "d", "l", "n", "1", "h1") for i, t in enumerate(texts)]).toDF(*names)
    benchmark = spark.createDataFrame([(1, "quite another text")], "item_id long, text string")
    expected = sorted(map(tuple, docs.collect()))
    for kept in (
        simhash.keep_one_of_each(docs, max_bits=0),
        decontaminate.drop_contaminated(docs, benchmark),
        corpus_pipeline.drop_common_lines(spark, docs, ""),
    ):
        assert kept.columns == names and sorted(map(tuple, kept.collect())) == expected
    encoded = corpus_pipeline.encode_texts(spark, docs, "")
    assert encoded.columns == [*names, "ids", "decoded"] and sorted(tuple(r)[: len(names)] for r in encoded.collect()) == expected
