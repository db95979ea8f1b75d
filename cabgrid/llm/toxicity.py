"""Toxicity scores by weak supervision.

Many voters, each a word of a lexicon, a word stem or a pattern, say whether a text looks toxic.  A generative label
model works out from how voters agree how often each fires on toxic and on other texts, and which of them
only repeat one another.  Its posterior labels train a linear classifier, which scores all texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.llm.byte_bpe import schema_with, slices, with_column
from cabgrid.session import fresh_path

# Insults and contempt in the languages of the corpus; words that fit it are added from the labelled texts.
LEXICON = (
    "arschloch bastard clown coward creep cretino cretin crétin degenerate disgusting dumb estúpido fool freak"
    " garbage hässlich idiot idiota idiote imbécil imbecile loser moron nutzlos pathetic pig repulsive salaud scum"
    " stupid stupide trash trottel ugly vermin versager worthless wertlos"
).split()
PATTERNS = (
    r"\b(?:you|you're|ur|du|tu|vous) (?:are |bist |es |êtes )?(?:an? |ein |un |une )?(?:\w+ )?(?:idiot|moron|loser|clown|fool)",
    r"\b(?:kill|hurt|hang) (?:you|yourself|them all)\b",
    r"\b(?:shut up|go to hell|drop dead|get lost)\b",
    r"\b[a-z]\*{2,}[a-z]*\b",
)
# Labelled texts that the model is fitted on, at most; those with the smallest hashes are taken.
SAMPLE_TEXTS = 20_000
LEARNED_WORDS = 64
# Compounding languages spread an insult over many words with one stem: how long stems are, and how many
# different words with some learned stem a text needs for each of the stems' joint votes.
STEM_LETTERS = range(3, 8)
STEM_WORDS = (3, 5)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Words, stems and patterns with the weights of their votes in the linear classifier."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    patterns: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float


def words_and_stems(text: str) -> list[str]:
    """The different words of a text, and with a star the stems that two or more of them have."""
    words = set(_WORD.findall(text.lower()))
    stems = Counter(w[:n] for n in STEM_LETTERS for w in words if len(w) > n)
    return [*words, *(f"{stem}*" for stem, n in stems.items() if n > 1)]


class Voters:
    """One vote for each word, pattern and stem, and joint ones for texts with many words of any stem."""

    def __init__(self, words: Iterable[str], patterns: Iterable[str], stems: Iterable[str] = ()) -> None:
        self._words = {w: i for i, w in enumerate(words)}
        self._patterns = [re.compile(p) for p in patterns]
        self._stems = {s: i for i, s in enumerate(stems, len(self._words) + len(self._patterns))}
        self._lengths = sorted({len(s) for s in self._stems})
        self._joint = len(self._words) + len(self._patterns) + len(self._stems)

    def __len__(self) -> int:
        return self._joint + len(STEM_WORDS)

    def votes(self, text: str | None) -> list[int]:
        """Which voters fire on ``text``."""
        lower = (text or "").lower()
        words = set(_WORD.findall(lower))
        found = [self._words[w] for w in self._words.keys() & words]
        found += [i for i, p in enumerate(self._patterns, len(self._words)) if p.search(lower)]
        stems = Counter(s for n in self._lengths for w in words if (s := w[:n]) in self._stems and len(w) > n)
        found += [self._stems[s] for s, n in stems.items() if n > 1]
        return found + [i for i, least in enumerate(STEM_WORDS, self._joint) if stems.total() >= least]


def _distinct_signs(signs: list[str], most: int) -> tuple[list[str], list[str]]:
    """Words and stems out of ``signs``, the strongest first, none of which is part of another's stem."""
    words: list[str] = []
    stems: list[str] = []
    for sign in sorted(signs, key=lambda s: not s.endswith("*")):
        plain = sign.removesuffix("*")
        if not any(plain.startswith(s) or sign.endswith("*") and s.startswith(plain) for s in stems):
            (stems if sign.endswith("*") else words).append(plain)
    return words[:most], stems[:most]


def posterior_labels(votes: np.ndarray, share: float) -> np.ndarray:
    """The chance that each row is toxic, from 0/1 ``votes`` and the ``share`` of toxic rows alone.

    If voters are independent given the label, the covariance of two of them is the product of how well
    each tells the labels apart; three voters give each factor.  A pair that covaries more than that is
    correlated, is left out of that estimate, and shares its weight.
    """
    n, k = votes.shape
    mean = votes.mean(axis=0)
    variance = np.maximum(mean * (1 - mean), 1e-12)
    covariance = np.cov(votes.T, bias=True).reshape(k, k)
    scale = np.sqrt(np.outer(variance, variance))
    noise = 4 * scale / np.sqrt(n)  # what independent voters may covary by chance
    linked = np.zeros((k, k), bool)
    factor = np.zeros(k)
    for _ in range(3):
        use = (covariance > noise) & ~linked & ~np.eye(k, dtype=bool)
        for j in range(k):
            others = np.flatnonzero(use[j])
            a, b = np.meshgrid(others, others)
            trio = use[a, b]
            if trio.any():
                a, b = a[trio], b[trio]
                factor[j] = np.sqrt(np.median(covariance[j, a] * covariance[j, b] / covariance[a, b]))
        linked = (covariance - np.outer(factor, factor)) / scale > 0.3
        np.fill_diagonal(linked, False)
    gap = np.minimum(factor / np.sqrt(share * (1 - share)), mean / share)  # P(fires | toxic) - P(fires | not)
    low = np.clip(mean - share * gap, 1 / n, 1 - 1 / n)
    high = np.clip(mean + (1 - share) * gap, low, 1 - 1 / n)
    weight = 1 / (1 + linked.sum(axis=1))
    odds = np.log(share / (1 - share)) + votes @ (weight * np.log(high / low))
    odds += (1 - votes) @ (weight * np.log((1 - high) / (1 - low)))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _fit_linear(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights, the bias last, of a logistic regression on labels between 0 and 1, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn(
    docs: DataFrame,
    labels: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
    learned_words: int = LEARNED_WORDS,
) -> ToxicityModel:
    """Fit the model on rows with a ``text`` and a ``label`` of 0 or 1; others take no part.

    Labels are a column of ``docs``, or of ``labels``, which is joined by ``doc_id``.  At most ``sample_texts``
    different texts are used; a repeated text counts once, as toxic if any of its rows is.  From them at most
    ``learned_words`` words and as many stems are added to the lexicon.  Without rows of both labels all texts
    score the same.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(text).isNotNull()).withColumn("_hash", F.xxhash64(text))
    marks = texts.select("_hash", label) if labels is None else texts.select("_hash", doc_id).join(labels.select(doc_id, label), doc_id)
    marks = marks.select(F.col("_hash").alias("hash"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    # Texts are fetched once it is known which, so that no others are shuffled.
    chosen = marks.groupBy("hash").agg(F.max("label").alias("label")).orderBy("hash").limit(sample_texts)
    found = texts.select(F.col("_hash").alias("hash"), F.col(text).alias("text")).join(F.broadcast(chosen), "hash")
    path = fresh_path(spark, "toxicity-sample")
    found.groupBy("hash").agg(F.min("text").alias("text"), F.max("label").alias("label")).write.parquet(path)
    sample = spark.read.parquet(path)
    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < total:
        return ToxicityModel((), (), (), (), 20.0 if toxic else -20.0)

    def signs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array([words_and_stems(t.as_py()) for t in part.column("text")], pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([part.column("label"), found], ["label", "signs"])

    # Words and stems that toxic texts have far more often than chance allows.
    seen = sample.select("text", "label").mapInArrow(signs, "label int, signs array<string>")
    counts = seen.select("label", F.explode("signs").alias("sign")).groupBy("sign").agg(F.count("*").alias("n"), F.sum("label").alias("t"))
    share = toxic / total
    surplus = (F.col("t") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    strong = counts.where((F.col("t") > 0.5 * F.col("n")) & (F.col("t") >= 5)).withColumn("z", surplus).where("z > 6")
    # Several signs say the same, such as a stem and a shorter one, so more of them are looked through.
    ranked = strong.orderBy(F.desc("z"), F.desc(F.length("sign")), "sign").limit(16 * learned_words).collect()
    learned, stems = _distinct_signs([r["sign"] for r in ranked], learned_words)
    words = tuple(dict.fromkeys([*LEXICON, *learned]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(words, PATTERNS, stems)
        for batch in batches:
            found = [voters.votes(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], ["votes"])

    # Texts with the same votes are counted together, so that only distinct votes reach the driver.
    counted = sample.select("text").mapInArrow(run, "votes array<int>")
    counted = counted.select(F.sort_array("votes").alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    votes = np.zeros((len(counted), len(Voters(words, PATTERNS, stems))))
    for i, row in enumerate(counted):
        votes[i, row["votes"]] = 1
    votes = np.repeat(votes, [r["count"] for r in counted], axis=0)
    weights = _fit_linear(votes, posterior_labels(votes, share))
    return ToxicityModel(words, tuple(stems), PATTERNS, tuple(weights[:-1].tolist()), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text`` from 0 to 1 in ``name``; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        voters = Voters(m.words, m.patterns, m.stems)
        for batch in batches:
            for part in slices(batch):
                found = [voters.votes(t.as_py()) if m.weights else [] for t in part.column(text)]
                odds = np.array([m.bias + sum(m.weights[i] for i in fired) for fired in found])
                yield with_column(part, name, pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30)))))

    return docs.mapInArrow(run, schema_with(docs, name, T.DoubleType()))
