"""Group near-duplicate texts whose SimHash fingerprints differ in few bits.

Fingerprints are joined with themselves in binary tries. Two nodes of a trie are visited
together with the number of bits in which their paths differ, and the pair is dropped as
soon as that number exceeds the limit. Leaves hold a few fingerprints that are compared
directly.

One trie over all fingerprints would not fit in a task. Of ``max_bits + 1`` blocks of
bits, two near fingerprints share at least one. So there is a trie for each value of
each block. A block value that very many fingerprints share is dealt out again by the
blocks of its other bits. Equal texts are one fingerprint from the start, and a trie
hands on a tree of links for each group it finds, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready, read_table, unused_name
from roadlens.operators.components import connected_components
from roadlens.session import materialize

MAX_TRIE = 50_000  # fingerprints that share a block value before they are dealt out again
_LEAF = 64


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of the shingles of ``words`` words, as a signed integer."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    first = [0, *(ends[:-1] + 1).tolist()]
    last = ends[words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


class LinkedSet:
    """Union-find over places 0 to n - 1; the smallest place stands for a group."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)


def trie_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """A tree of links (places in ``prints``) for each group of near fingerprints.

    ``prints`` are distinct, ascending unsigned numbers; a trie node is a range of them.
    """
    groups = LinkedSet(len(prints))

    def halves(lo: int, hi: int, bit: int) -> list[tuple[int, int]]:
        mark = np.uint64(1 << bit)
        middle = lo + int(np.searchsorted(prints[lo:hi] & mark, mark))
        return [(lo, middle), (middle, hi)]

    stack = [((0, len(prints)), (0, len(prints)), 63, 0)]
    while stack:
        a, b, bit, differing = stack.pop()
        if max(a[1] - a[0], b[1] - b[0]) <= _LEAF or bit < 0:
            near = np.bitwise_count(prints[a[0]:a[1], None] ^ prints[None, b[0]:b[1]]) <= max_bits
            if a == b:
                near = np.triu(near, 1)
            if near.any() and len({groups.root(i) for i in (*range(*a), *range(*b))}) > 1:
                for i, j in zip(*np.nonzero(near)):
                    groups.link(a[0] + int(i), b[0] + int(j))
            continue
        (a0, a1), (b0, b1) = halves(*a, bit), halves(*b, bit)
        pairs = [(a0, b0, 0), (a1, b1, 0), (a0, b1, 1)] + [(a1, b0, 1)] * (a != b)
        stack += [(x, y, bit - 1, differing + more) for x, y, more in pairs
                  if x[0] < x[1] and y[0] < y[1] and differing + more <= max_bits]
    return ((i, r) for i in range(len(prints)) if (r := groups.root(i)) != i)


def _deal(prints: DataFrame, bits: F.Column, width: int, blocks: int, key: list) -> DataFrame:
    """A row for each of ``blocks`` blocks of the lower ``width`` bits of ``bits``: its
    number, and a trie key made of ``key``, the number and the block's value."""
    edges = [width * i // blocks for i in range(blocks + 1)]
    values = [F.struct(F.lit(b).alias("end"), F.xxhash64(*key, F.lit(b), F.shiftrightunsigned(
        bits, a).bitwiseAND(F.lit((1 << (b - a)) - 1))).alias("trie")) for a, b in zip(edges, edges[1:])]
    return prints.select("fp", F.inline(F.array(*values)))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints ``fp`` within ``max_bits``."""
    python_ready(prints.sparkSession)
    blocks = max_bits + 1
    dealt = _deal(prints, F.col("fp"), 64, blocks, [])
    crowded = materialize(dealt.groupBy("trie").count().where(F.col("count") > MAX_TRIE).select("trie"))
    if not crowded.isEmpty():
        # Turned so that the shared block is on top, the other bits are the lower ones.
        turned = F.expr("shiftrightunsigned(fp, end % 64) | shiftleft(fp, (64 - end) % 64)")
        again = dealt.join(crowded, "trie", "left_semi")
        dealt = dealt.join(crowded, "trie", "left_anti").unionByName(
            _deal(again, turned, 64 - -(-64 // blocks), blocks, [F.col("trie")]))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 20_000:
                rows = pd.concat(held)
                open_trie = rows["trie"].to_numpy() == rows["trie"].iloc[-1]
                yield _links(rows[~open_trie], max_bits)
                held = [rows[open_trie]]
        if held:
            yield _links(pd.concat(held), max_bits)

    return (dealt.select("trie", "fp").repartition("trie").sortWithinPartitions("trie")
            .mapInPandas(linked, "a long, b long"))


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    trie, prints = rows["trie"].to_numpy(), rows["fp"].to_numpy()
    cuts = [0, *(np.flatnonzero(trie[1:] != trie[:-1]) + 1).tolist(), len(trie)]
    found = []
    for lo, hi in zip(cuts, cuts[1:]):
        if hi - lo > 1:
            own = np.unique(prints[lo:hi].view(np.uint64))
            signed = own.view(np.int64)
            found += [(signed[i], signed[j]) for i, j in trie_links(own, max_bits)]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = 4, max_bits: int = 4) -> DataFrame:
    """Add ``fingerprint`` (a long) and ``component_id``, the smallest key of the row's group.

    Rows are in one group if a chain of fingerprints connects them, each at most
    ``max_bits`` bits from the next. ASCII letters count as lower case. Texts of fewer
    than ``words`` words have one shingle. Null and blank texts have fingerprint 0 and
    are linked like others. Rows that share a key get its smallest fingerprint and group.
    Existing columns of these names are replaced.
    """
    python_ready(df.sparkSession)

    @F.pandas_udf("long")
    def printed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    known = materialize(df.select(F.col(key).alias("_key"), printed(F.col(text)).alias("fp")))
    prints = known.groupBy("fp").agg(F.min("_key").alias("first"))
    groups = connected_components(near_links(prints.select("fp"), max_bits))
    member = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    heads = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(member.join(heads, "component").select("fp", "component_id"), "fp")
    own = unused_name(df, "own")
    named = named.groupBy(F.col("_key").alias(own)).agg(F.min("fp").alias("fingerprint"),
                                                        F.min("component_id").alias("component_id"))
    return df.drop("fingerprint", "component_id").join(named, df[key].eqNullSafe(named[own])).drop(own)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal, and the group it belongs to."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
