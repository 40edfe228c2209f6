"""Exact search for the largest inner products.

Vectors are grouped into buckets of similar length, the longest first. A query starts
with a threshold: its k-th best product with the longest vectors of all. In a bucket
that threshold, divided by both lengths, is the least cosine a vector must have. Above 1
the whole bucket is skipped; queries are not even sent to buckets that are too short for
all queries of their block. For a high cosine, the query's largest coordinates bound
what a vector's coordinates may be, and only vectors within the bounds are looked at.
For a low one, only the vectors' lengths are compared. What is left is verified by its
exact product, so the result is that of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.vector_blocks import (best, materialize, pack, query_blocks, same_width,
                                        top_rows, unpack, usable_vectors)

BUCKET, SEEDS = 4096, 2048
COORDINATE_COSINE = 0.6  # from this cosine on, coordinates prune more than lengths
_FOCUS = 4  # coordinates of a query that are compared
_SLACK = 1e-9


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles aren't; held in the
    range of longs."""
    largest = np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query)
    if largest < 2.0 ** 53:
        return (rows @ query).astype(np.int64)
    exact = (sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows)
    return np.array([max(-(1 << 63), min(x, (1 << 63) - 1)) for x in exact], np.int64)


class Bucket:
    """Vectors of similar length, longest first, with their directions in order."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        length = np.linalg.norm(rows, axis=1)
        order = np.argsort(-length, kind="stable")
        self.ids, self.rows, self.length = ids[order], rows[order], length[order]
        self.unit = self.rows / np.maximum(self.length, 1e-300)[:, None]
        self.sorted: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _column(self, c: int) -> tuple[np.ndarray, np.ndarray]:
        if c not in self.sorted:
            order = np.argsort(self.unit[:, c])
            self.sorted[c] = order, self.unit[order, c]
        return self.sorted[c]

    def candidates(self, query: np.ndarray, length: float, floor: float) -> np.ndarray | slice:
        """Places of the vectors whose product with ``query`` may reach ``floor``."""
        if floor <= 0 or not length:
            return slice(None)
        cosine = floor / (length * self.length[0]) if self.length[0] else 2.0
        if cosine > 1 + _SLACK:
            return slice(0, 0)
        if cosine < COORDINATE_COSINE:
            return slice(0, int(np.searchsorted(-self.length, -floor / length * (1 - _SLACK), "right")))
        unit, least = query / length, None
        for c in np.argsort(-np.abs(unit))[:_FOCUS]:
            spread = np.sqrt(max(0.0, (1 - unit[c] ** 2) * (1 - min(cosine, 1.0) ** 2))) + _SLACK
            order, values = self._column(int(c))
            lo = np.searchsorted(values, unit[c] * cosine - spread if unit[c] >= 0 else unit[c] - 1)
            hi = len(values)
            if unit[c] < 0:
                lo, hi = 0, np.searchsorted(values, unit[c] * cosine + spread, "right")
            if least is None or hi - lo < len(least):
                least = order[lo:hi]
        return least


def _search(k: int):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, bucket = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.ids != at:
                    ids, rows = unpack(row.ids, row.vectors, row.width)
                    at, bucket = row.ids, Bucket(ids, rows)
                asked, queries = unpack(row.q_ids, row.q_vectors, row.q_width)
                if queries.shape[1] != bucket.rows.shape[1]:
                    rows, queries = same_width(bucket.rows, queries)
                    bucket = Bucket(bucket.ids, rows)
                found = []
                for key, query, floor in zip(asked, queries, np.frombuffer(row.q_floors, "f8")):
                    near = bucket.candidates(query, float(np.linalg.norm(query)), floor)
                    scores, own = products(bucket.rows[near], query), bucket.ids[near]
                    keep = (own != key) & (scores >= floor)
                    scores, own = scores[keep], own[keep]
                    top = top_rows(scores, own, k)
                    found.append(pd.DataFrame({"query_id": key, "vec_id": own[top], "score": scores[top]}))
                yield pd.concat(found)
    return searched


def with_longest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each block the length of its longest vector."""
    for batch in batches:
        yield batch.assign(longest=[float(np.linalg.norm(unpack(r.ids, r.vectors, r.width)[1], axis=1).max())
                                    for r in batch.itertuples()])


def meet_promising(blocks: DataFrame, queries: DataFrame, steps: int = 1000) -> DataFrame:
    """Every block beside the query blocks that may find something in it, whose columns
    get the prefix ``q_``.

    A query block needs vectors of length ``reach``. Blocks are classed by ``longest``, in
    at most ``steps`` classes, and numbered from the longest class on. A query block is
    repeated for each number down to the class of its ``reach``.
    """
    shares = [i / steps for i in range(steps)]
    bounds = sorted(set(blocks.agg(F.percentile_approx("longest", shares)).first()[0] or [0.0]))
    kind = lambda length: F.greatest(
        F.size(F.filter(F.lit(bounds), lambda x: x <= F.col(length))), F.lit(1)).alias("kind")
    sizes = dict(blocks.groupBy(kind("longest")).count().collect())
    counts = [sizes.get(i + 1, 0) for i in range(len(bounds))]
    ends = [sum(counts[i:]) for i in range(len(bounds))]
    of_kind = lambda values, length: F.element_at(F.lit(values), kind(length)).cast("long")
    dealt = blocks.withColumn("slot", of_kind(ends, "longest") - 1 - F.pmod(
        F.xxhash64("ids"), of_kind(counts, "longest")))
    asked = queries.where(of_kind(ends, "reach") > 0).select(
        *(F.col(c).alias(f"q_{c}") for c in queries.columns),
        F.explode(F.sequence(F.lit(0).cast("long"), of_kind(ends, "reach") - 1)).alias("slot"))
    return dealt.join(asked, "slot").drop("slot")


def largest_products(df: DataFrame, key: str, vector: str, every: int, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query vector with the other vectors.

    Queries are the rows whose ``key`` is divisible by ``every``. Vectors must hold whole
    numbers. Null and empty vectors, and those that hold nulls or no finite number, take
    no part; a shorter vector counts as filled up with zeros. Ties go to the smaller key,
    and equal vectors are partners like any others. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (a long).
    """
    vectors = usable_vectors(df, key, vector).withColumn(
        "length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))
    seeds = vectors.orderBy(F.desc("length"), "id").limit(SEEDS).collect()
    width = max((len(s.v) for s in seeds), default=1)
    seed_ids = np.array([s.id for s in seeds], np.int64)
    seed_rows = np.array([s.v + [0.0] * (width - len(s.v)) for s in seeds]).reshape(-1, width)

    def floors(ids: bytes, packed: bytes, q_width: int) -> tuple[bytes, float]:
        """The threshold of each query, and the least length that a partner of any has."""
        asked, queries = unpack(ids, packed, q_width)
        rows, queries = same_width(seed_rows, queries)
        out = np.full(len(asked), -np.inf)
        for i, query in enumerate(queries):
            scores = products(rows, query)[seed_ids != asked[i]]
            if len(scores) >= k:
                out[i] = np.partition(scores, -k)[-k]
        length = np.linalg.norm(queries, axis=1)
        reach = np.where((out > 0) & (length > 0), out / np.maximum(length, 1e-300), 0.0)
        return out.tobytes(), float(reach.min()) * (1 - _SLACK)

    def with_floors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [floors(r.ids, r.vectors, r.width) for r in batch.itertuples()]
            yield batch.assign(floors=[f for f, _ in found], reach=[r for _, r in found])

    queries = query_blocks(vectors, every).mapInPandas(
        with_floors, "ids binary, vectors binary, width int, floors binary, reach double")
    by_length = vectors.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(
        F.desc("length"), "id")
    buckets = pack(by_length, BUCKET).mapInPandas(
        with_longest, "ids binary, vectors binary, width int, longest double")
    pairs = meet_promising(materialize(buckets), materialize(queries))
    found = pairs.mapInPandas(_search(k), "query_id long, vec_id long, score long")
    return best(found, k)


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest products of every 50th embedding, in steps of 1/256, with all others."""
    # Rounding turns NaN and infinite numbers into finite ones, so they go before it.
    usable = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    scaled = usable.select("id", F.transform("v", lambda x: F.floor(x * 256).cast("double")).alias("steps"))
    return largest_products(scaled, "id", "steps", every=50, k=5)
