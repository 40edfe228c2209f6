"""Score texts for toxicity by the terms of a lexicon, misspelled ones included.

The lexicon is learned from labelled texts: words, and beginnings of words, that toxic
texts have far more often than others. It is kept as a trie. Each distinct word runs
through the trie together with its Levenshtein automaton, which follows only branches
that are still within one edit. A hit is then weighed by the words around it. Quotation
marks and verbs of reporting point to a quotation, a second person or another hit nearby
to abuse. A logistic model turns a text's summed hits into a score from 0 to 1.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready, read_table

_WORD = re.compile(r"[^\W\d_]+")
_QUOTES = "\"“”„«»‘"
#: Words near a hit that point to a quotation, and such that point to abuse.
REPORTING = frozenset("said says quoted wrote called term word dijo sagte schrieb dit écrit".split())
ADDRESSED = frozenset("you your youre du dich dein tu toi vous ton eres usted".split())
WINDOW = 5  # words on either side of a hit
MAX_WORDS = 1_000_000  # the memory of words is emptied beyond it
_STEM = (4, 6)  # lengths of learned beginnings; a hit needs one more letter


class Trie:
    """Lexicon terms by letter. ``ends``: 1 where a word ends, 2 where a beginning does."""

    def __init__(self, words: list[str], stems: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.ends = [0]
        for kind, terms in ((1, words), (2, stems)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        self.ends.append(0)
                    node = self.next[node][letter]
                self.ends[node] |= kind

    def distance(self, word: str) -> int:
        """Edits (0 or 1) from ``word`` to the nearest term, or 2 if none is so near.

        The automaton's state is two sets of bits: how many letters of ``word`` may have
        been matched without an edit, and with one. Beginnings, and words of under 5
        letters, must match without an edit.
        """
        masks: dict[str, int] = {}
        for i, letter in enumerate(word):
            masks[letter] = masks.get(letter, 0) | 2 << i
        end, best, stack = 1 << len(word), 2, [(0, 1, 3 if len(word) >= 5 else 0)]
        while stack:
            node, exact, edited = stack.pop()
            ends = self.ends[node]
            if ends & 2 and exact or ends & 1 and exact & end:
                return 0
            if ends & 1 and edited & end:
                best = 1
            for letter, after in self.next[node].items():
                mask = masks.get(letter, 0)
                kept = exact << 1 & mask
                changed = edited and (edited << 1 & mask | exact | (exact | kept) << 1)
                if kept or changed:
                    stack.append((after, kept, changed))
        return best


@dataclass
class ToxicityModel:
    trie: Trie
    weight: np.ndarray
    bias: float
    known: dict[str, int] | None = None

    def features(self, text: str) -> np.ndarray:
        """Hits in the text, as logarithms: exact, misspelled, quoted and abusive ones."""
        self.known = known = {} if self.known is None or len(self.known) > MAX_WORDS else self.known
        found = _WORD.findall(text.lower())
        for word in set(found):
            if word not in known:
                known[word] = self.trie.distance(word)
        hits = [i for i, word in enumerate(found) if known[word] < 2]
        sums = np.zeros(4)
        if hits:
            places = [m.span() for m in _WORD.finditer(text.lower())]
            near_hits = set(hits)
            for i in hits:
                around = range(max(0, i - WINDOW), min(len(found), i + WINDOW + 1))
                start = places[i][0]
                quoted = text[max(0, start - 1):start] in _QUOTES and start > 0 or \
                    any(found[j] in REPORTING for j in around)
                abusive = any(found[j] in ADDRESSED or j != i and j in near_hits for j in around)
                sums += (known[found[i]] == 0, known[found[i]] == 1, quoted and not abusive, abusive)
        return np.log1p(sums)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.features(text or "") @ self.weight + self.bias))))


def learn_lexicon(texts: list[str], toxic: list[int], part: float = 0.002, odds: float = 15.0) -> Trie:
    """Words and beginnings of words that are at least ``odds`` times as frequent in toxic
    texts as in others.

    Lines are counted, not texts, and each distinct line once: copies prove nothing. A
    term must occur in 4 lines and in ``part`` of those of toxic texts.
    """
    lines = {(line, label) for text, label in zip(texts, toxic) for line in text.lower().split("\n")}
    counts, size = (Counter(), Counter()), [1, 1]
    for line, label in lines:
        words = set(_WORD.findall(line))
        size[label] += 1
        counts[label].update(words)
        counts[label].update({f"{w[:n]}*" for w in words for n in range(_STEM[0], min(_STEM[1], len(w) - 1) + 1)})
    least = max(4, part * size[1])
    sure = lambda t: (counts[1][t] / size[1]) / ((counts[0][t] + 0.5) / size[0]) >= odds
    terms = [t for t, n in counts[1].items() if n >= least and len(t) >= 3 and sure(t)]
    stems: set[str] = set()
    for stem in sorted((t[:-1] for t in terms if t[-1] == "*"), key=lambda t: (len(t), t)):
        # A beginning covers all longer ones.
        if not any(stem[:n] in stems for n in range(_STEM[0], len(stem))):
            stems.add(stem)
    return Trie(sorted(t for t in terms if t[-1] != "*"), sorted(stems))


#: What the weights and the bias are thought to be before any text is seen.
_PRIOR = np.array([3.0, 1.0, -1.0, 1.0, -3.0])


def train(texts: list[str], toxic: list[int], steps: int = 40) -> ToxicityModel:
    """Learn the lexicon from two thirds of the texts and the weights from the others."""
    cut = 2 * len(texts) // 3
    model = ToxicityModel(learn_lexicon(texts[:cut], toxic[:cut]), _PRIOR[:4], _PRIOR[4])
    if not texts:
        return model
    x = np.array([[*model.features(t), 1.0] for t in texts[cut:]])
    y, w = np.array(toxic[cut:], float), _PRIOR.copy()
    for _ in range(steps):  # Newton's method, drawn to the prior
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (p - y) + 0.5 * (w - _PRIOR)
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(5), slope)
    w[[0, 1, 3]] = np.maximum(w[[0, 1, 3]], 0)  # a hit never speaks for a text
    return ToxicityModel(model.trie, w[:4], float(w[4]))


def fit(documents: DataFrame, labels: DataFrame, key: str, text: str = "text",
        toxic: str = "toxic", per_label: int = 4000, max_chars: int = 50_000) -> ToxicityModel:
    """Train on about ``per_label`` texts of each label (0 or 1), chosen by a hash of ``key``.

    Labels other than 0 and 1, null texts and texts of over ``max_chars`` characters are
    left out. Without any labelled text, every text gets the same low score.
    """
    known = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    share = F.when(F.col("toxic") == 1, per_label / counts.get(1, 1)).otherwise(per_label / counts.get(0, 1))
    chosen = known.where(place < share).limit(4 * per_label)
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where(
        F.length("text") <= max_chars)
    sample = texts.join(F.broadcast(chosen), "key").collect()  # 4 * per_label rows at most
    sample.sort(key=lambda r: (zlib.crc32(str(r.key).encode()), r.text, r.toxic))
    return train([r.text for r in sample], [r.toxic for r in sample])


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text",
                   into: str = "score") -> DataFrame:
    """Add the score of column ``text`` as double column ``into``, replacing one of that
    name. Null and empty texts get the score of a text without hits."""
    shared = python_ready(df.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = shared.value
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype="float64")

    return df.withColumn(into, scored(F.col(text)))


def held_out(key: str = "doc_id") -> F.Column:
    """A quarter of the documents, by a checksum of their id: never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document, beside whether it was held out of training."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return score_toxicity(documents, fit(documents, labels, "doc_id")).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
