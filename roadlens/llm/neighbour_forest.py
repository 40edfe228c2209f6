"""Approximate nearest neighbours by cosine, with forests of random-projection trees.

Vectors are dealt at random into blocks of bounded size, and each block gets a forest.
A tree halves its vectors again and again at the median of a random direction, drawn
between two of them. A search keeps one priority queue for all trees of a forest: it
always opens the branch that the query is deepest in, or else closest to, until enough
leaf vectors are gathered. These are ranked by their exact cosine.

Equal vectors of a block are one entry with its smallest ids, so a vector that fills
much of the table costs no more than any other and ties are exact within a block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.llm.vector_blocks import (best, materialize, meet, pack, query_blocks, same_width,
                                        top_rows, unpack, usable_vectors)

BLOCK = 16_384
TREES, LEAF = 24, 64


@dataclass
class Forest:
    """Trees of one block as heaps: node i has the children 2i + 1 and 2i + 2."""

    direction: np.ndarray  # tree, node, coordinate
    middle: np.ndarray  # tree, node
    leaves: list[list[np.ndarray]]  # by tree, places of the vectors

    @staticmethod
    def grow(unit: np.ndarray, seed: int = 11) -> "Forest":
        rng = np.random.default_rng(seed)
        depth = max(0, int(np.ceil(np.log2(max(1, len(unit)) / LEAF))))
        inner = (1 << depth) - 1
        direction = np.zeros((TREES, inner, unit.shape[1]))
        middle, leaves = np.zeros((TREES, inner)), []
        for t in range(TREES):
            nodes = [np.arange(len(unit))]
            for i in range(inner):
                own = nodes[i]
                a, b = rng.choice(own, 2, replace=False) if len(own) > 1 else (0, 0)
                direction[t, i] = unit[a] - unit[b]
                side = unit[own] @ direction[t, i]
                order, half = np.argsort(side, kind="stable"), len(own) // 2
                middle[t, i] = side[order[half]] if len(own) else 0
                nodes += [own[order[:half]], own[order[half:]]]
            leaves.append(nodes[inner:])
        return Forest(direction, middle, leaves)

    def search(self, sides: np.ndarray, enough: int) -> np.ndarray:
        """Places of at least ``enough`` vectors from the most promising leaves.
        ``sides`` has how far the query lies beyond each node's middle."""
        inner = self.middle.shape[1]
        heap, found, n = [(-np.inf, t, 0) for t in range(len(self.leaves))], [], 0
        while heap and n < enough:
            margin, tree, node = heapq.heappop(heap)
            while node < inner:
                side = sides[tree, node]
                heapq.heappush(heap, (max(margin, abs(side)), tree, 2 * node + (side < 0) + 1))
                node = 2 * node + (side >= 0) + 1
            found.append(self.leaves[tree][node - inner])
            n += len(found[-1])
        return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _search(k: int, share: float):
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = None
        for batch in batches:
            for row in batch.itertuples():
                asked, queries = unpack(row.q_ids, row.q_vectors, row.q_width)
                if (row.ids, row.q_width) != at:
                    ids, rows = unpack(row.ids, row.vectors, row.width)
                    rows, _ = same_width(rows, queries)
                    order = np.argsort(ids, kind="stable")
                    rows, group = np.unique(rows[order], axis=0, return_inverse=True)
                    group = group.reshape(-1)
                    by_group = np.argsort(group, kind="stable")
                    first = np.searchsorted(group[by_group], np.arange(len(rows) + 1))
                    copies = [ids[order[by_group[a:min(b, a + k + 1)]]] for a, b in zip(first, first[1:])]
                    length = np.sqrt((rows * rows).sum(axis=1))
                    forest = Forest.grow(rows / length[:, None])
                    at = row.ids, row.q_width
                _, queries = same_width(rows, queries)
                enough, found = max(TREES * LEAF * 4, int(share * len(rows))), []
                for key, query in zip(asked, queries):
                    size = np.sqrt((query * query).sum())
                    near = forest.search(forest.direction @ (query / size) - forest.middle, enough)
                    score = (rows[near] * query).sum(axis=1) / (length[near] * size)
                    top = top_rows(score, near, k + 1)
                    own = np.concatenate([copies[i] for i in near[top]])
                    score = np.repeat(score[top], [len(copies[i]) for i in near[top]])
                    own, score = own[own != key], score[own != key]
                    top = top_rows(score, own, k)
                    found.append(pd.DataFrame({"query_id": key, "vec_id": own[top], "score": score[top]}))
                yield pd.concat(found)
    return searched


def nearest(df: DataFrame, key: str, vector: str, every: int, k: int, share: float = 0.6) -> DataFrame:
    """The ``k`` nearest found vectors of each query vector, by cosine.

    Queries are the rows whose ``key`` is divisible by ``every``; all other rows are their
    candidates. A search gathers leaves of ``share`` times the size of a block, repeats
    included. Null,
    empty and zero vectors, and those that hold nulls or no finite number, take no part;
    a shorter vector counts as filled up with zeros. Ties go to the smaller key. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors = usable_vectors(df, key, vector).where(F.exists("v", lambda x: x != 0))
    blocks = max(1, -(-vectors.count() // BLOCK))
    dealt = vectors.repartition(blocks, F.xxhash64("id"))
    pairs = meet(materialize(pack(dealt, BLOCK)), materialize(query_blocks(vectors, every)))
    return best(pairs.mapInPandas(_search(k, share), "query_id long, vec_id long, score double"), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest found neighbours of every 50th embedding."""
    return nearest(read_table(spark, folder, "embeddings"), "vec_id", "embedding", every=50, k=5)
