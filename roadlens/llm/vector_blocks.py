"""Vectors in blocks: rows that each hold some thousand vectors, for search in numpy.

Searches compare a stated set of queries with all vectors. Both sides are packed into
blocks of bounded size, so that Spark moves and spreads whole blocks, and a task holds
one block of either side at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready
from roadlens.session import materialize

_PACKED = "ids binary, vectors binary, width int"


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """Columns ``id`` and ``v`` (doubles) of the rows whose vector is not null or empty
    and holds neither nulls nor NaN or infinite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return df.select(F.col(key).cast("long").alias("id"),
                     F.col(vector).cast("array<double>").alias("v")).where(
        F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of at most ``rows`` neighbouring vectors of a partition, in their order.
    Shorter vectors of a block are filled up with zeros."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at:at + rows]
                if n + len(part) > rows:
                    yield _block(pd.concat(held))
                    held, n = [], 0
                held.append(part)
                n += len(part)
        if held:
            yield _block(pd.concat(held))

    python_ready(vectors.sparkSession)
    return vectors.select("id", "v").mapInPandas(packed, _PACKED)


def _block(part: pd.DataFrame) -> pd.DataFrame:
    width = int(part["v"].map(len).max())
    matrix = np.zeros((len(part), width))
    for row, v in zip(matrix, part["v"]):
        row[:len(v)] = v
    return pd.DataFrame([(part["id"].to_numpy("i8").tobytes(), matrix.tobytes(), width)],
                        columns=["ids", "vectors", "width"])


def unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(ids, "i8"), np.frombuffer(vectors, "f8").reshape(-1, width)


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices, the narrower one filled up with zero columns."""
    n = max(a.shape[1], b.shape[1])
    return tuple(x if x.shape[1] == n else np.pad(x, ((0, 0), (0, n - x.shape[1]))) for x in (a, b))


def meet(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Every block beside every query block, whose columns get the prefix ``q_``.

    Query blocks, the smaller side, are repeated once for each slot; a slot holds about
    one block. Both inputs should be materialized.
    """
    slots = max(1, blocks.count())
    dealt = blocks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = queries.select(*(F.col(c).alias(f"q_{c}") for c in queries.columns),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"))
    return dealt.join(asked, "slot").drop("slot")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        keep = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def query_blocks(vectors: DataFrame, every: int, rows: int = 1024) -> DataFrame:
    """Blocks of the vectors whose id is divisible by ``every``."""
    return pack(vectors.where(F.col("id") % every == 0), rows)


__all__ = ["best", "materialize", "meet", "pack", "query_blocks", "same_width", "top_rows",
           "unpack", "usable_vectors"]
