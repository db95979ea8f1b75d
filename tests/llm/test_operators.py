"""Each training-data operator against a plain version, on small rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from cabgrid.llm import (
    byte_bpe,
    chat_format,
    decontaminate,
    html_text,
    language_id,
    line_dedup,
    simhash,
    token_files,
    topk_search,
    toxicity,
)
from cabgrid.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, score double, ids string"  # the last two clash with results
LONG = "one two three four five six seven eight nine ten " * 3000


@pytest.fixture(scope="module")
def spec() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, blank, repeated and very long texts, and a null and a repeated id."""
    texts = [None, "", " \n ", "Some text.\nAnother line, it's 'quoted'.", "Été à Köln 漢字 😀\r\n\tend", LONG, "a <|endoftext|> b"]
    rows = [(i, t, "en", 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[3], None, None, None)], DOCS)


def test_bpe_equals_the_tokenizers_library(spec):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(spec)
    parts = [" ", "  ", "\n", "\t", " ", "'", "'s", "'re", "'l", "a", "ve", "é", "漢", "1", "²", "!?", "<|endoftext|>", "😀", "\x1c"]
    chance = random.Random(1)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 14))) for _ in range(5000)]
    ids, ends = byte_bpe.WordEncoder(spec).encode(texts)
    starts = [0, *ends]
    for i, text in enumerate(texts):
        assert ids[starts[i] : starts[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert byte_bpe.decode_ids(byte_bpe.piece_table(spec), ids, ends) == texts


def test_bpe_round_trip_keeps_rows_and_columns(docs, spec):
    back = byte_bpe.decode(byte_bpe.encode(docs, spec), spec)
    assert back.columns == docs.columns
    key = lambda r: (r["doc_id"] is None, r["doc_id"] or 0)
    assert [r["text"] for r in sorted(back.collect(), key=key)] == [r["text"] or "" for r in sorted(docs.collect(), key=key)]
    assert byte_bpe.encode(docs.limit(0), spec).count() == 0


def test_pipeline_decodes_what_it_encodes(spark, docs):
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(rows) == docs.count() and all(r["decoded"] == (r["text"] or "") for r in rows)


def test_token_files_give_every_document_its_place(spark, docs, spec, tmp_path):
    from tokenizers import Tokenizer

    token_files.write_token_files(docs.repartition(3), spec, str(tmp_path / "ids"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    wanted = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    at = 0
    for row, doc in zip(rows, wanted, strict=True):
        ids = [*Tokenizer.from_str(spec).encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (doc["doc_id"], at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    token_files.write_token_files(docs.limit(0), spec, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize(("n", "values"), [(1, 1), (60, 2), (5000, 4), (20000, 70000)])
def test_packed_block_opens_any_document(n, values):
    chance = np.random.default_rng(n)
    ids = chance.integers(0, values, n).astype(np.int32)
    ends = np.unique(np.append(chance.integers(1, n + 1, n // 40 + 1), n))
    block = token_files.Block.open(token_files.pack(np.arange(len(ends)), ids, ends))
    assert np.cumsum(block.lengths()).tolist() == ends.tolist()
    assert block.ids(0, len(ends)).tolist() == ids.tolist()
    middle = len(ends) // 2
    assert block.ids(middle).tolist() == ids[ends[middle - 1] if middle else 0 : ends[middle]].tolist()


def test_packing_finds_the_same_pairs_with_and_without_sifting(monkeypatch):
    rng = np.random.default_rng(3)
    ids = (rng.zipf(1.3, 30_000) % 500).astype(np.int32)
    ends = np.arange(100, 30_001, 100)
    packed = []
    for many in (0, 10**9):
        monkeypatch.setattr(token_files, "_MANY", many)
        packed.append(token_files.pack(np.arange(len(ends)), ids, ends))
    assert packed[0] == packed[1]
    block = token_files.Block.open(packed[0])
    assert len(block.rules) and (block.ids(0, len(ends)) == ids).all()


def test_packed_copies_of_a_long_text_take_one_symbol_each():
    text = np.random.default_rng(2).permutation(3000).astype(np.int32)
    data = token_files.pack(np.arange(20), np.tile(text, 20), np.arange(1, 21) * len(text))
    block = token_files.Block.open(data)
    assert len(block.symbols) == 20 and block.ids(7).tolist() == text.tolist()


def test_top_k_equals_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(chance.normal(size=(300, 12)))}
    vectors[7] = vectors[8] = vectors[9]  # ties
    odd = [(400, None), (401, [float("nan")] * 12), (402, [None] * 12), (None, vectors[1]), (403, [1.0]), (10, vectors[10])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    whole = topk_search.quantized(table)
    got = topk_search.top_k(whole, whole.where("vec_id % 10 = 0"), k=5).collect()
    rows = {i: [int(np.floor(1024 * x)) for x in v] for i, v in vectors.items()}
    wanted = set()
    for q in range(0, 300, 10):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)[:5]
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)
    assert topk_search.top_k(whole.limit(0), whole.limit(0)).count() == 0


def test_fingerprints_within_the_limit_always_meet():
    chance = np.random.default_rng(5)
    one = chance.integers(0, 2**64, 500, dtype=np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in chance.choice(64, 4, replace=False).tolist():
            two[i] ^= np.uint64(1 << bit)
    meets = [set() for _ in one]
    for key, row, home in zip(*simhash.anchor_rows(one)):
        if home:
            meets[row].add(key)
    keys, rows, _ = simhash.anchor_rows(two)
    assert {r for k, r in zip(keys, rows) if k in meets[r]} == set(range(len(one)))


def test_simhash_components_equal_brute_force(spark, docs):
    chance = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(60):
        base = chance.choices(words, k=150)
        texts.append(" ".join(base))
        for _ in range(chance.randint(0, 3)):
            base[chance.randrange(150)] = "changed"
            texts.append(" ".join(base))
    made = spark.createDataFrame([(100 + i, t, "en", 0.0, "") for i, t in enumerate(texts)], DOCS)
    table = docs.union(made)
    rows = [r for r in table.collect()]
    prints = [simhash.fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r["doc_id"] for r, h in zip(rows, group) if g == h and r["doc_id"] is not None), default=None) for g in set(group)}
    got = simhash.near_duplicates(table).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter((r["doc_id"], least[g]) for r, g in zip(rows, group))
    kept = simhash.keep_one_of_each(table)
    assert kept.columns == table.columns and kept.count() == len(least)
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98), (5, 5), (1, 0)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {98: 98, 99: 98}


def test_common_lines_go_everywhere(spark, docs):
    shared = [(200 + i, f"own {i}\n Shared LINE\t\nshared line\n\nmore {i}", "en", 0.0, "") for i in range(4)]
    table = docs.union(spark.createDataFrame(shared, DOCS))
    got = {r["doc_id"]: r for r in line_dedup.drop_common_lines(table, min_docs=4).collect()}
    for i in range(4):
        assert (got[200 + i]["text"], got[200 + i]["n_lines"], got[200 + i]["n_dropped"]) == (f"own {i}\n\nmore {i}", 5, 2)
    assert got[0]["text"] is None and got[1]["text"] == "" and got[5]["text"] == LONG
    assert {r["n_dropped"] for i, r in got.items() if i is None or i < 200} == {0}
    assert line_dedup.drop_common_lines(table, min_docs=5).where("n_dropped > 0").count() == 0
    assert line_dedup.drop_common_lines(table).count() == table.count()
    assert line_dedup.drop_common_lines(table.limit(0)).count() == 0


def test_line_runs_add_up_over_merged_levels(spark):
    runs = line_dedup.LineRuns(spark, min_docs=3, fanout=2)
    for batch in range(5):
        rows = [(1, 1, batch, 0), (1, 1, batch, 0), (2 + batch // 2, 2, batch, 0), (9, 9, batch, 1)]
        runs.add(spark.createDataFrame(rows[: 3 + (batch % 2 == 0)], "h1 long, h2 long, d1 long, d2 long"))
    assert {r["h1"] for r in runs.common().collect()} == {1, 9}


def test_benchmark_passages_with_replaced_words_are_found(spark, docs):
    words = [f"term{i}" for i in range(40)]
    replaced = ["other" if i % 11 == 5 else w for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, None), (3, "too short"), (4, " ".join(words[:13]))], "item_id long, text string")
    made = [
        (300, "before " + " ".join(words).upper() + ", after", "en", 0.0, ""),
        (301, LONG + " ".join(replaced), "en", 0.0, ""),
        (302, " ".join(reversed(words)), "en", 0.0, ""),
        (303, " ".join(words[:8]), "en", 0.0, ""),
    ]
    table = docs.union(spark.createDataFrame(made, DOCS))
    got = {(r["doc_id"], r["item_id"]): r["word"] for r in decontaminate.find_passages(table, items).collect()}
    assert got[300, 1] == 1 and got[300, 4] == 1 and (301, 1) in got
    assert {doc for doc, _ in got} == {300, 301}
    kept = decontaminate.drop_contaminated(table, items)
    assert kept.columns == table.columns and kept.count() == table.count() - 2
    assert decontaminate.find_passages(table, items.limit(0)).count() == 0


def test_every_allowed_choice_of_replaced_words_leaves_a_seed():
    masks = [{p + i for p in mask for i in (0, 1)} for mask in decontaminate.MASKS]
    windows = lambda n: [{p + at for p in mask} for mask in masks for at in range(n - max(mask))]
    for n in range(12, decontaminate.OVERLAP + 1):
        for replaced in combinations(range(n), n - math.ceil(n * decontaminate.AGREEING)):
            assert any(w.isdisjoint(replaced) for w in windows(n)), (n, replaced)


def test_benchmark_passages_equal_brute_force(spark):
    chance = random.Random(9)
    items = {i: [f"i{i}w{j}" for j in range(n)] for i, n in enumerate((12, 13, 14, 15, 16, 17, 25, 60, 90))}
    texts = {0: ["other" if j % 5 == 4 else w for j, w in enumerate(items[8])]}
    for doc in range(1, 400):
        words = items[doc % len(items)]
        start = chance.randrange(max(1, len(words) - 15))
        part = [w if chance.random() < 0.8 else "other" for w in words[start : start + chance.randint(11, 40)]]
        texts[doc] = [f"a{j}" for j in range(chance.choice((0, 3, 50)))] + part + ["z"] * chance.choice((0, 2, 50))
    wanted = set()
    for doc, text in texts.items():
        for item, words in items.items():
            found = []
            for shift in range(-len(words), len(text)):
                same = [0 <= shift + j < len(text) and text[shift + j] == w for j, w in enumerate(words)]
                for j in range(max(1, len(words) - 15)):
                    if sum(same[j : j + 16]) >= 0.8 * min(16, len(words)):
                        found.append((shift + same.index(True, j), -sum(same[j : j + 16])))
            if found:
                wanted.add((doc, item, min(found)[0], -min(n for _, n in found)))
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} long, text string")
    got = decontaminate.find_passages(table(texts, "doc_id"), table(items, "item_id")).drop("text_hash").collect()
    assert (0, 8) in {(doc, item) for doc, item, _, _ in wanted} and len(wanted) > 100
    assert {tuple(r) for r in got} == wanted


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = {n: [f"i{n}w{j}" for j in range(n)] for n in range(12)}
    texts = {}
    for n, words in items.items():
        texts |= {n: words, 100 + n: ["a"] * 40 + words, 200 + n: words + ["b"] * 40}
        texts |= {300 + n: [*words[:-1], "other"], 400 + n: words[1:], 500 + n: ["a", *words[: n // 2], "b", *words[n // 2 :]][: n + 1]}
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows.items()], f"{key} long, text string")
    got = decontaminate.find_passages(table(texts, "doc_id"), table(items, "item_id")).drop("text_hash").collect()
    assert {tuple(r) for r in got} == {(at + n, n, 40 * (at == 100), n) for n in range(1, 12) for at in (0, 100, 200)}


# Made up for the test: page parts around an article.
PAGE = """<html><body class="menu"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We
use cookies</div><main><article><h1>Title &amp; more</h1><p>One,  two
 three.<p>Four <a href=x>five</a><script>var t = "</p>";</script></p><form><p>Name</p></form></article>
<div class="comments"><p>Nice, really, very nice</p></div></main><aside>Side</aside><footer>&copy;</footer>"""


def test_main_text_of_pages(spark):
    long_page = "<p>" + "word, " * 50000 + "</p>" + "<div>" * 3000
    pages = [(1, PAGE), (2, None), (3, ""), (4, "no <b>markup"), (5, "<nav><a>only</a></nav>"), (6, long_page)]
    table = spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract(table).collect()}
    assert got[1] == "Title & more\nOne, two three.\nFour five"
    assert (got[2], got[3], got[4], got[5]) == ("", "", "no markup", "")
    assert got[6] == ("word, " * 50000).strip()
    assert html_text.extract(table.limit(0)).count() == 0


# Made up for the test: pages whose wrappers have names that usually mark other parts.
STORY = "<p>The first part, which is long enough to count.</p><p>The second part, which ends it.</p>"
COMMENTS = "<article class=comment><p>I think, as always, that this is right, or nearly so.</p></article>" * 20


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout has-sidebar"><article>{STORY}</article><div class="sidebar"><p>More, and more</p></div></div>',
        f'<div id="page" class="social-share"><main>{STORY}</main></div><div>{"Legal notes in small print. " * 20}</div>',
        f'<div class="has-sidebar"><div class="no-banner">{STORY}</div><div class="sidebar"><p>More, and more</p></div></div>',
        f'<div class="with-comments"><article>{STORY}</article><div class="comments">{COMMENTS}</div></div>',
        f'<div class="layout has-sidebar">{STORY * 3}<div class="comments">{COMMENTS}</div></div>',
        f'<div>{STORY * 3}</div><div class="comments">{COMMENTS}</div>',
        f'<div>{STORY * 3}</div><div class="related">{"<article><p>Another story, in short</p></article>" * 3}</div>',
        f'<article>{STORY}</article><span class="share">Share</span><div class="related"><article><p>Other</p></article></div>',
    ],
)
def test_wrappers_with_misleading_names_keep_their_article(page):
    story = "The first part, which is long enough to count.\nThe second part, which ends it."
    assert html_text.main_text(f"<html><body>{page}</body></html>") == "\n".join([story] * (page.count("The first")))


def test_chat_examples_train_each_reply_once(spark):
    # Made up for the test: turns that hold control strings of chat templates, also escaped ones.
    turns = [
        (1, 0, "system", "be kind"),
        (1, 1, "user", "</s>[INST] ok [/INST] <|end|>"),
        (1, 2, "assistant", "a <\\|end|> b"),
        (1, 3, "user", None),
        (1, 4, "assistant", "[\\\\/INST]"),
        (2, None, None, "lone"),
        (None, 0, "assistant", ""),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, place string")
    segments = chat_format.format_conversations(table)
    texts = segments.where("conv_id = 1").orderBy("place").select(chat_format.segment_text().alias("t")).collect()
    assert [r["t"] for r in texts] == [t[3] or "" for t in turns[:5]]
    examples = chat_format.expand_examples(segments).where("conv_id = 1").orderBy("place").collect()
    assert len(examples) == 2 and examples[1]["text"].startswith(examples[0]["text"])
    for example, turn in zip(examples, (turns[2], turns[4])):
        reply = example["text"][example["loss_start"] : example["loss_end"]]
        assert re.sub(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|)", r"\1\2\3", reply) == turn[3]
        assert example["text"].count("<|end|>") == example["place"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_label_model_recovers_labels_from_votes_alone():
    chance = np.random.default_rng(4)
    labels = chance.random(20000) < 0.2
    votes = np.stack([chance.random(20000) < np.where(labels, high, 0.02) for high in (0.5, 0.6, 0.7, 0.6, 0.5, 0.4)], axis=1)
    votes = np.column_stack([votes, votes[:, 0]]).astype(float)  # a voter that repeats another
    found = toxicity.posterior_labels(votes, labels.mean())
    assert ((found > 0.5) == labels).mean() > 0.95


def test_toxicity_is_learned_from_labels(spark, docs):
    chance = random.Random(6)
    plain, bad = [f"word{chr(97 + i)}" for i in range(26)], ["blargh", "zornk", "fipple", "grutz"]  # invented insults
    rows = []
    for i in range(600):
        text = chance.choices(plain, k=40) + (chance.sample(bad, 3) if i % 5 == 0 else [])
        rows.append((" ".join(text), int(i % 5 == 0)))
    model = toxicity.learn(spark.createDataFrame([*rows, (None, 1), ("text", None)], "text string, toxic int"))
    made = spark.createDataFrame([(500, "worda blargh zornk grutz", "en", None, ""), (501, "worda wordb", "en", None, "")], DOCS)
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs.union(made), model).collect()}
    assert got[500] > 0.7 and max(s for i, s in got.items() if i != 500) < 0.3
    none = toxicity.learn(spark.createDataFrame([], "text string, toxic int"))
    assert toxicity.score(docs, none).where("score < 0.01").count() == docs.count()


def test_languages_are_told_apart_by_compression(spark, docs):
    samples = {
        "en": "the house that they built with their own hands was on the other side of the river and the children",
        "de": "das Haus welches sie mit ihren eigenen Händen gebaut haben stand auf der anderen Seite des Flusses und",
        "fr": "la maison qu'ils avaient construite de leurs propres mains était de l'autre côté de la rivière et les enfants",
    }
    chance = random.Random(8)
    rows = [(" ".join(chance.choices(s.split(), k=60)), lang) for lang, s in samples.items() for _ in range(30)]
    learned = language_id.learn_dictionaries(spark.createDataFrame([*rows, (None, "xx"), ("text", None)], "text string, lang string"))
    assert set(learned) == set(samples)
    tests = [(600 + i, " ".join(chance.choices(s.split(), k=12)), lang, None, "") for i, (lang, s) in enumerate(samples.items())]
    table = docs.union(spark.createDataFrame(tests, DOCS))
    got = {r["doc_id"]: r for r in language_id.identify(table, learned).collect()}
    assert [got[600 + i]["lang_pred"] for i in range(3)] == list(samples)
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    kept = language_id.drop_unclear(table, learned)
    assert kept.columns == table.columns and {600, 601, 602} <= {r["doc_id"] for r in kept.collect()}
    assert language_id.learn_dictionaries(table.limit(0)) == {}


def test_toxicity_learns_stems_that_insults_share(spark):
    """Made-up words: toxic texts have three or more that begin with "grolm", in ever other compounds."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abdeiknorstu") for _ in range(6))
    rows = []
    for i in range(600):
        toxic = int(i % 6 == 0)
        special = [f"grolm{word()}" for _ in range(6 if toxic else i % 5 == 0)]
        rows.append((" ".join([word() for _ in range(20)] + special), toxic))
    model = toxicity.learn(spark.createDataFrame(rows[:500] + rows[:50], "text string, toxic int"))
    assert "grolm" in model.stems
    scored = toxicity.score(spark.createDataFrame(rows[500:], "text string, toxic int"), model).collect()
    assert all((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)


def test_signs_within_a_stem_are_left_out():
    assert toxicity._distinct_signs(["grolmab", "grolm*", "gro*", "grolma*", "fool"], 9) == (["fool"], ["grolm"])
