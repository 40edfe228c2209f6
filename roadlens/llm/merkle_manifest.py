"""A manifest that proves, row by row, that a dataset is still the one that was signed off.

Each row has a leaf hash. The leaves of a group (a source, say) are hashed three at a time
into a tree, and the tops of the groups into one root. With its proof, which is the hashes
that stand beside its path to the root, any row can be checked without the others.

Hashes are worked out in blocks of neighbouring nodes. Going up, each block gives one node
to the level above. Going down, each block's nodes meet the path above their block, cogrouped
by block, so no task holds more than one block, however large a group is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready
from roadlens.session import materialize

ARITY = 3
LEVELS = 8  # levels of the tree in one block, which holds ARITY ** LEVELS nodes at most
BLOCK = ARITY ** LEVELS

_NODE = "tree string, position long, size long, digest string"
_PATH = "tree string, position long, path array<string>, subroot string, root string"


def leaf_hash(columns: list[str]) -> Column:
    """Hash of a row: of each column in turn, ``-`` if null, else the value's size in UTF-8
    bytes, a colon and the value as text."""
    parts = []
    for c in columns:
        text = F.col(f"`{c}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int, block: int) -> list[list[str]]:
    """The nodes of one block, level by level, up to the one node it becomes. ``size`` is the
    node count of the whole tree: its last block rises as high as the full ones."""
    levels, width = [digests], 1
    while width < min(size, block):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + ARITY])) for i in range(0, len(below), ARITY)])
        width *= ARITY
    return levels


def _siblings(levels: list[list[str]], place: int) -> list[str]:
    """For each level below the top, the hashes left and right of the path of node ``place``."""
    path = []
    for level in levels[:-1]:
        start = place - place % ARITY
        path += ["".join(level[start:place]), "".join(level[place + 1:start + ARITY])]
        place //= ARITY
    return path


def _fold(digest: str, path: list[str]) -> str:
    for left, right in zip(path[::2], path[1::2]):
        digest = _hash(left + digest + right)
    return digest


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's ``size``.

    Rows are sorted over all tasks by tree and ``order``, and each task's runs of a tree are
    numbered from the counts of the runs before them. Equal rows are spread over the tasks.
    """
    spread = rows.withColumn("_row", F.monotonically_increasing_id())
    keys = ["tree", *order, "_row"]
    placed = materialize(spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row"))
    placed = placed.withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_task", F.shiftright("_at", 33))
    runs = placed.groupBy("tree", "_task").agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task")) - F.col("_rows")
    runs = runs.select("tree", "_task", (F.col("_start") - before).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return placed.join(runs, ["tree", "_task"]).withColumn("position", F.col("_at") - F.col("_shift")).drop(
        "_at", "_task", "_shift")


def _outer_paths(nodes: DataFrame, top: Callable[[DataFrame], DataFrame], block: int) -> DataFrame:
    """For each block of ``nodes``, the path from its topmost node to the root.

    ``top`` gives the paths of the nodes that are alone in their tree.
    """
    def reduce(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        found, size = found.sort_values("position"), int(found["size"].iloc[0])
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size // block)],
                             "digest": [_levels(list(found.digest), size, block)[-1][0]]})

    keyed = nodes.select("tree", "position", "size", "digest", F.floor(F.col("position") / block).alias("block"))
    blocks = materialize(keyed.groupBy("tree", "block").applyInPandas(reduce, _NODE))
    if not blocks.where("size > 1").isEmpty():
        return _with_paths(blocks, _outer_paths(blocks, top, block), block)
    return top(blocks)


def _with_paths(nodes: DataFrame, outer: DataFrame, block: int) -> DataFrame:
    """The path of every node to the root: its path inside its block, then the block's."""
    def join(found: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        found, upper = found.sort_values("position"), above.iloc[0]
        levels = _levels(list(found.digest), int(found["size"].iloc[0]), block)
        return pd.DataFrame({"tree": found.tree, "position": found.position,
                             "path": [_siblings(levels, i) + list(upper.path) for i in range(len(found))],
                             "subroot": upper.subroot, "root": upper.root})

    return _by_block(nodes, block).cogroup(outer.groupBy("tree", "position")).applyInPandas(join, _PATH)


def _by_block(nodes: DataFrame, block: int):
    return nodes.withColumn("block", F.floor(F.col("position") / block)).groupBy("tree", "block")


def prove(leaves: DataFrame, key: str, group: str, leaf: str = "leaf", received: str = "received",
          levels: int = LEVELS) -> DataFrame:
    """Build the tree over the hashes in ``leaf`` and check those in ``received`` against it.

    In a group, leaves stand by ascending ``key`` (null first; equal keys by hash), and every
    three become one node until one is left: the group's subroot, or its only leaf. Subroots
    stand by group (as text by its bytes, null first) and become the root likewise. Returns a
    row for each leaf: ``key``, ``group``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``
    (of all hashes beside its path, from the leaf up and left to right), ``folded_root`` (what
    ``received`` gives with that proof) and ``verified`` (it is the root). Repeated rows have a
    leaf each; an empty table gives no rows. Neither hash may be null.
    """
    python_ready(leaves.sparkSession)
    block = ARITY ** levels
    named = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit("-"))
    narrow = materialize(leaves.select(
        named.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{group}`").alias("group"),
        F.col(f"`{leaf}`").alias("digest"), F.col(f"`{received}`").alias("received")))
    nodes = materialize(_numbered(narrow, ["key", "digest"]))

    def root(top: DataFrame) -> DataFrame:
        return top.select("tree", "position", F.array().cast("array<string>").alias("path"),
                          F.lit("").alias("subroot"), F.col("digest").alias("root"))

    def subroots(tops: DataFrame) -> DataFrame:
        named = tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        ordered = materialize(_numbered(named, ["group"]))
        paths = _with_paths(ordered, _outer_paths(ordered, root, block), block)
        return paths.drop("tree", "subroot").join(ordered, "position").select(
            F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), "path",
            F.col("digest").alias("subroot"), "root")

    def finish(found: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        found, upper = found.sort_values("position"), above.iloc[0]
        within = _levels(list(found.digest), int(found["size"].iloc[0]), block)
        paths = [_siblings(within, i) + list(upper.path) for i in range(len(found))]
        folded = [_fold(d, p) for d, p in zip(found.received, paths)]
        return pd.DataFrame({"key": found.key, "group": found.group, "leaf": found.digest, "subroot": upper.subroot,
                             "root": upper.root, "proof_sha256": [_hash("".join(p)) for p in paths],
                             "folded_root": folded, "verified": [f == upper.root for f in folded]})

    types = {f.name: f.dataType.simpleString() for f in nodes.schema}
    result = (f"key {types['key']}, `group` {types['group']}, leaf string, subroot string, root string, "
              "proof_sha256 string, folded_root string, verified boolean")
    outer = _outer_paths(nodes, subroots, block)
    proven = _by_block(nodes, block).cogroup(outer.groupBy("tree", "position")).applyInPandas(finish, result)
    return proven.select(F.col("key").alias(key), F.col("group").alias(group), *proven.columns[2:])
