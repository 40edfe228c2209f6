"""Mix documents of several sources to target weights, dealt out over shards.

A source's documents are hashed into blocks of about equal size. Its target becomes an
exact quota of blocks, with as many passes over all blocks as it has to be repeated. A
splitting tree deals the quotas out: at each node, half of the shards get a multivariate
hypergeometric draw of the blocks that are left, so every shard holds the sources in
proportion, as if all drawn blocks had been shuffled together. Each source then hands
its blocks out in a random order, and every shard is shuffled by itself.

Only totals by source and by block pass through the driver. A source has at most
``MAX_BLOCKS`` blocks, however many documents it has. A block that exceeds what is left of
the target is passed over. At the end, the smallest of these is hashed once more into as
many pieces, which are taken as long as they fit. Shards of more
than ``SHARD_WORDS`` words are dealt out at random into smaller ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table, unused_name
from roadlens.session import materialize

MAX_BLOCKS, BLOCK_WORDS, SHARD_BLOCKS, SHARD_WORDS = 4096, 2048, 256, 20_000_000
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and what is
    above goes to the others by weight again."""
    share, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while free:
        level = rest / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * level > most * sizes[i]}
        for i in full or free:
            share[i] = most * sizes[i] if full else weights[i] * level
            rest -= share[i] if full else 0
        free = free - full if full else set()
    return share


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (blocks by source) out over ``shards``; a row for each shard."""
    if shards == 1:
        return quotas[None]
    left = shards // 2
    half = rng.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * left / shards),
                                           method="marginals")
    return np.concatenate([split_quotas(half, left, rng), split_quotas(quotas - half, shards - left, rng)])


@dataclass
class Source:
    """What the driver knows of a source: its size, target and blocks."""

    name: str | None
    size: int
    target: float
    blocks: int
    words: dict[int, int] = field(default_factory=dict)

    def draws(self, rng: np.random.Generator) -> tuple[list[tuple[int, int]], int, float]:
        """The drawn (pass, block) pairs, the block that is taken in part (-1: none) and
        how many of its words."""
        passes = int(self.target // self.size) if self.size else 0
        drawn = [(p, b) for p in range(passes) for b in self.words]
        rest = self.target - passes * self.size
        beyond = []
        for b in rng.permutation(sorted(self.words)).tolist() if rest > 0 else []:
            if self.words[b] > rest:
                beyond.append(b)
            else:
                drawn.append((passes, b))
                rest -= self.words[b]
        if rest > 0 and beyond:
            part = min(beyond, key=lambda b: self.words[b])
            return [*drawn, (passes, part)], part, rest
        return drawn, -1, 0.0


def plan_mix(df: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
             source: str = "source", most: float = 3.0, seed: int = 5) -> DataFrame:
    """How often, and for which shards, the mix takes each document.

    Sources in order of their names, null last, get ``weights`` in turn, again and again.
    They share the words of all documents; a source is repeated at most ``most`` times.
    Returns a row for each key and source: ``_key``, ``_source``, ``size`` (words),
    ``source_size``, ``target`` (its source's) and ``shards``, which has one entry for
    each time that the document is taken. Null and blank texts have size 0, and rows that
    share key and source are drawn together. The same rows give the same mix.
    """
    spark = df.sparkSession
    rng = np.random.default_rng(seed)
    sized = df.select(F.col(key).alias("_key"), F.col(source).alias("_source"),
                      F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = materialize(sized.groupBy("_key", "_source").agg(F.sum("size").alias("size")))
    totals = sorted(sized.groupBy("_source").agg(F.sum("size").alias("size")).collect(),
                    key=lambda r: (r["_source"] is None, (r["_source"] or "").encode()))
    sizes = [int(r["size"]) for r in totals]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(sizes))], sum(sizes), most)
    words = max(BLOCK_WORDS, max(sizes, default=0) / MAX_BLOCKS)
    sources = [Source(r["_source"], n, t, max(1, int(n // words)))
               for r, n, t in zip(totals, sizes, targets)]
    known = spark.createDataFrame([(i, s.name, s.size, s.target, s.blocks) for i, s in enumerate(sources)],
                                  "no int, _name string, source_size long, target double, blocks long")
    order = F.xxhash64(F.col("_key").cast("string"), F.lit(seed))
    placed = sized.join(known, F.col("_source").eqNullSafe(F.col("_name")), "left").select(
        "_key", "_source", "size", "source_size", "target", "no", order.alias("order"),
        F.pmod(order, F.col("blocks")).alias("block"))
    for r in placed.groupBy("no", "block").agg(F.sum("size").alias("size")).collect():
        sources[r["no"]].words[int(r["block"])] = int(r["size"])

    drawn = [s.draws(rng) for s in sources]
    cut = spark.createDataFrame([(no, part) for no, (_, part, _) in enumerate(drawn) if part >= 0],
                                "no int, block long")
    placed = placed.withColumn("piece", F.pmod(F.xxhash64("order"), F.lit(MAX_BLOCKS)).cast("int"))
    pieces = placed.join(cut, ["no", "block"]).groupBy("no", "piece").agg(F.sum("size").alias("size")).collect()
    free = [rest for _, _, rest in drawn]
    fitting: list[list[int]] = [[] for _ in drawn]
    for r in sorted(pieces, key=lambda r: (-r["size"], r["piece"])):
        if r["size"] <= free[r["no"]]:
            free[r["no"]] -= r["size"]
            fitting[r["no"]].append(r["piece"])

    quotas = np.array([len(d) for d, _, _ in drawn], np.int64)
    shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))
    parts = int(sum(targets) / shards // SHARD_WORDS) + 1
    dealt = split_quotas(quotas, shards, rng) if len(quotas) else quotas
    rows = []
    for no, (pairs, part, _) in enumerate(drawn):
        taken: dict[int, list[tuple[int, int]]] = {}
        homes = np.repeat(np.arange(shards), dealt[:, no]).tolist()
        for (turn, block), home in zip((pairs[i] for i in rng.permutation(len(pairs))), homes):
            taken.setdefault(block, []).append((turn, home))
        rows += [(no, b, [h for _, h in sorted(t)], fitting[no] if b == part else None)
                 for b, t in taken.items()]
    blocks = spark.createDataFrame(rows, "no int, block long, homes array<int>, fitting array<int>")
    # The last pass over a block taken in part has only the pieces that fit.
    beyond = F.col("fitting").isNotNull() & ~F.array_contains("fitting", F.col("piece"))
    homes = F.when(F.col("homes").isNull(), F.array().cast("array<int>")).when(
        beyond, F.slice("homes", F.lit(1), F.size("homes") - 1)).otherwise(F.col("homes"))
    return placed.join(blocks, ["no", "block"], "left").select(
        "_key", "_source", "size", "source_size", "target",
        F.transform(homes, lambda h, turn: h * parts + F.pmod(F.xxhash64("order", turn), F.lit(parts)).cast("int"))
        .alias("shards"))


def mix(df: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text",
        source: str = "source", most: float = 3.0, seed: int = 5) -> DataFrame:
    """The mixed rows with all columns of ``df``: each row as often as it is taken, in its
    shards, and every shard in random order. See ``plan_mix`` for odd rows."""
    plan = plan_mix(df, weights, key, text, source, most, seed).where(F.size("shards") > 0).select(
        "_key", "_source", "shards")
    taken = df.join(plan, df[key].eqNullSafe(plan["_key"]) & df[source].eqNullSafe(plan["_source"]))
    turn, shard, order = (unused_name(df, name) for name in ("turn", "shard", "order"))
    placed = taken.select(*(df[c] for c in df.columns), F.posexplode(plan["shards"]).alias(turn, shard))
    drawn = F.xxhash64(F.col(key).cast("string"), F.col(turn), F.lit(seed + 1))
    return (placed.withColumn(order, drawn).repartition(shard)
            .sortWithinPartitions(shard, order).select(*df.columns))


SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all documents takes from each of them."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(F.col("_key").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.size("shards")).alias("taken"), "shards")
