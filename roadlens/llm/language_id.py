"""Identify the language of texts.

A text is the average of hashed subword embeddings (character groups within words), and
a linear softmax over that average gives the language. Both layers are trained together
by stochastic gradient descent in numpy, on a bounded sample of labelled rows. Held-back
sample rows set a temperature, so that a score of 0.9 means right nine times in ten. A
text is rejected if it has no letters, or if by its score it is likelier wrong than right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready, read_table, unused_name

UNKNOWN = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_BUCKETS, _SIZE = 1 << 16, 16
_SPACE = 32


def subwords(text: str) -> np.ndarray:
    """Hashed groups of 1 to 4 neighbouring letters, word ends included; empty if the
    text has no letters."""
    plain = _NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, plain)):  # some signs, such as ½, count as word characters
        return np.zeros(0, np.uint32)
    code = np.frombuffer(f" {plain} ".encode("utf-32-le", "replace"), np.uint32)
    space = code == _SPACE
    one = code * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> 15)) * np.uint32(31) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> 13)) * np.uint32(33) + one[2:]
    four = (three[:-1] ^ (three[:-1] >> 14)) * np.uint32(37) + one[3:]
    found = np.concatenate([one[~space], two, three[~space[1:-1]],
                            four[~(space[1:-2] | space[2:-1])]])
    return (found ^ (found >> 16)) & np.uint32(_BUCKETS - 1)


@dataclass
class LanguageModel:
    """``weight`` holds, for each bucket, its embedding times the output layer."""

    languages: list[str]
    weight: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        found = subwords(text or "")
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        p = softmax((self.weight[found].mean(axis=0) + self.bias) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5,
          seed: int = 7) -> LanguageModel:
    """Fit on whole texts and on a few words of each, so that short texts do well too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = []
    for i, (text, label) in enumerate(zip(texts, labels)):
        words = text.split()
        at, n = int(rng.integers(0, max(1, len(words) - 3))), int(rng.integers(1, 30))
        for part in (text, " ".join(words[at:at + n])):
            if len(found := subwords(part)):
                buckets, times = np.unique(found, return_counts=True)
                rows.append((buckets, (times / len(found)).astype(np.float32),
                             languages.index(label), i % 5 == 0))
    embed = rng.normal(0, 0.1, (_BUCKETS, _SIZE)).astype(np.float32)
    out = np.zeros((_SIZE, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    learn, held = [r for r in rows if not r[3]] or rows, [r for r in rows if r[3]]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(learn)):
            buckets, share, label, _ = learn[k]
            mean = share @ embed[buckets]
            error = softmax(mean @ out + bias)
            error[label] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            bias -= step * 0.1 * error
            embed[buckets] -= step * 20 * share[:, None] * back
    model = LanguageModel(languages, embed @ out, bias)
    if held:
        scores = np.array([s @ model.weight[b] + bias for b, s, _, _ in held])
        right = np.array([r[2] for r in held])
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), right] + 1e-9).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return model


def fit(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang",
        per_language: int = 1000, max_chars: int = 20_000, max_rows: int = 50_000) -> LanguageModel:
    """Train on about ``per_language`` rows of each language, chosen by a hash of ``key``.

    All languages are learned. If they have more than ``max_rows`` rows together, each gets
    an equal, smaller number. Rows without text or language, and texts of over ``max_chars`` characters, are not
    sampled. Without any labelled row, the model knows no language.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"),
                             F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = usable.groupBy("lang").count().collect()  # the model's outputs
    rows = min(per_language, max(max_rows // max(len(counts), 1), 1))
    shares = labelled.sparkSession.createDataFrame([(r.lang, rows / r["count"]) for r in counts], "lang string, share double")
    part = F.pmod(F.xxhash64(F.col("key").cast("string")), F.lit(1 << 20)) / float(1 << 20)
    sample = (usable.where(F.length("text") <= max_chars).join(F.broadcast(shares), "lang")
              .where(part < F.col("share"))
              .select("key", "text", "lang").collect())
    sample.sort(key=lambda r: (str(r.key), r.text))
    return train([r.text for r in sample], [r.lang for r in sample])


def identify(df: DataFrame, model: LanguageModel, text: str = "text",
             reject_below: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A null text or one without letters gives ``und``, 0 and true. Existing columns of
    these names are replaced; equal texts get equal results.
    """
    shared = python_ready(df.sparkSession).sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts],
                               columns=["lang", "score"])

    both = unused_name(df, "language")
    lang, score = F.col(f"{both}.lang"), F.col(f"{both}.score")
    return df.withColumn(both, predicted(F.col(text))).withColumns({
        "lang_pred": lang, "score": score, "rejected": (lang == UNKNOWN) | (score < reject_below)}).drop(both)


def held_out(key: str = "doc_id") -> F.Column:
    """A third of the documents, by a checksum of their id: never used for training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def fit_on_documents(documents: DataFrame) -> LanguageModel:
    """Train on the labelled documents that are not held out."""
    return fit(documents.where(~held_out()), "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, beside whether it was held out of training."""
    documents = read_table(spark, folder, "documents")
    return identify(documents, fit_on_documents(documents)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
