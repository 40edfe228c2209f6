"""Encode texts to BPE token ids and decode them again.

The vocabulary marks word ends; words are lower-cased and white space is dropped. In a
word, a segment tree holds the rank of each adjacent pair. Its root gives the leftmost
pair of the lowest rank. Merging that pair changes at most two others, each in
logarithmic time, and the word is done when no pair with a rank is left. Words repeat,
so each Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import byte_alphabet, python_ready, read_table, unused_name

MAX_WORDS = 1_000_000  # the memory of words is emptied beyond it
_NONE = 1 << 62  # no merge of this pair


class PairTree:
    """Segment tree over one number for each pair of neighbours; the root is the least."""

    def __init__(self, leaves: list[int]):
        self.size = size = 1 << (len(leaves) - 1).bit_length()
        self.node = node = [_NONE] * size + leaves + [_NONE] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            a, b = node[2 * i], node[2 * i + 1]
            node[i] = a if a < b else b

    def put(self, place: int, value: int) -> None:
        node, i = self.node, place + self.size
        node[i] = value
        while i > 1:
            other = node[i ^ 1]
            i >>= 1
            value = value if value < other else other
            if node[i] == value:
                return
            node[i] = value


class WordCodec:
    """Token ids of whole texts, and the text of ids."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.merges: dict[int, int] = {}  # rank of a pair of ids
        self.merged: list[int] = []  # what it becomes, by rank
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.vocab[a] << 32 | self.vocab[b]] = rank
            self.merged.append(self.vocab[a + b])
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                     if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")" if self.special else r"(?!)()")
        self.letters = byte_alphabet()
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        letters = [self.letters[b] for b in word.encode("utf-8", "replace")]
        letters[-1] += self.end
        ids = [self.vocab[x] for x in letters]
        n = len(ids)
        if n == 1:
            return ids
        # A pair's number is rank * n + place: of equal ranks, the leftmost is the least.
        merges, merged = self.merges, self.merged
        tree = PairTree([merges.get(a << 32 | b, _NONE) * n + i
                         for i, (a, b) in enumerate(zip(ids, ids[1:]))])
        node, put = tree.node, tree.put
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while node[1] < _NONE:
            rank, i = divmod(node[1], n)
            gone = after[i]
            ids[i], ids[gone] = merged[rank], -1
            after[i] = k = after[gone]
            if k < n:
                put(gone, _NONE)
                before[k] = i
                put(i, merges.get(ids[i] << 32 | ids[k], _NONE) * n + i)
            else:
                put(i, _NONE)
            if (k := before[i]) >= 0:
                put(k, merges.get(ids[k] << 32 | ids[i], _NONE) * n + k)
        return [x for x in ids if x >= 0]

    def _packed(self, word: str) -> bytes:
        ids = self.merge(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        if len(word) < 100:
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, 4 bytes each, little-endian."""
        out = []
        for part in self.marks.split(text):
            if part in self.special:
                out.append(struct.pack("<I", self.special[part]))
            elif part:
                # Each character for itself: no final form of sigma at a word's end.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                known = self.known
                out += [known.get(w) or self._packed(w) for w in self.words.findall(plain)]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with a space between them."""
        return " ".join([self.tokens[i] for i in memoryview(ids).cast("I")])


_CODECS: dict[str, WordCodec] = {}  # of this Python worker, by the file's digest


def encode_and_decode(df: DataFrame, vocabulary: str, text: str = "text",
                      ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of column ``text`` and the text decoded from them.

    ``vocabulary`` is the path of a BPE file of the ``tokenizers`` library with word
    ends, read on the driver. Column ``ids`` is binary, with 4 little-endian bytes an
    id. Special tokens written out in a text become their ids; none are added. A null
    or empty text gives no ids and an empty ``decoded``. Existing columns of these names
    are replaced; repeated rows are encoded each.
    """
    spark = python_ready(df.sparkSession)
    source = Path(vocabulary).read_text(encoding="utf-8")
    digest = hashlib.sha256(source.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(source)

    @F.pandas_udf("ids binary, decoded string")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if digest not in _CODECS:
            _CODECS[digest] = WordCodec(json.loads(shared.value))
        codec = _CODECS[digest]
        for texts in batches:
            found = [codec.encode(t) for t in texts.fillna("")]
            yield pd.DataFrame({"ids": found, "decoded": [codec.decode(x) for x in found]})

    both = unused_name(df, "coded")
    return df.withColumn(both, coded(F.col(text))).withColumns(
        {ids: F.col(f"{both}.ids"), decoded: F.col(f"{both}.decoded")}).drop(both)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encoding_digests(spark: SparkSession, folder: str,
                              vocabulary: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of its decoded text.

    ``vocabulary`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(documents, vocabulary or default_vocabulary())
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
