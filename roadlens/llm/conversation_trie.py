"""What a set of conversations has in common, beginning by beginning.

Conversations that start with the same turns share them when they are encoded once, as a
tree: each distinct beginning is a node. The tree is never built whole. Conversations are
sorted by their turns and cut into shards of neighbours, and each shard writes its part as
balanced parentheses, an opening one where a beginning starts and a closing one where the
last conversation with it ends. All figures of a node follow from the stretch between its
two parentheses. Only beginnings at the edge of a shard can go on in the next one; these
few are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready
from roadlens.session import materialize

SHARD_TURNS = 500_000  # turns that one shard holds, 20 bytes each
ID_BITS = 14  # conversations with equal turns are listed in runs of 2 ** ID_BITS ids
TURN = 20  # bytes of a turn: 16 of its hash, 4 of its text's length
SPAN = 64  # parentheses in a block of the search for closing ones
NO_ENDS = hashlib.sha256().hexdigest()
_FAR = np.iinfo(np.int64).max

_FIGURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_PART = (", ".join(f"{c} long" for c in [*_FIGURES, "parent_conv_id", "depth", "chars"])
         + ", ends_sha256 string, edge binary, parent_edge binary")
_NODE = (", ".join(f"{c} long" for c in [*_FIGURES, "depth"])
         + ", ends_sha256 string, edge binary, parent_edge binary")


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The closing parenthesis of each opening one: the first later place where the excess of
    opening over closing ones is smaller. Blocks without such a place are passed over with a
    tree of their smallest excess."""
    short = -len(excess) % SPAN
    padded = np.concatenate([excess, np.full(short, excess.max(initial=0) + 1, excess.dtype)])
    mins = [padded.reshape(-1, SPAN).min(1)]
    while len(mins[-1]) > 1:
        if len(mins[-1]) % 2:
            mins[-1] = np.append(mins[-1], padded.max())
        mins.append(mins[-1].reshape(-1, 2).min(1))
    close = np.full(len(opens), -1)

    def scan(todo: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Look on in the same block; returns those not found there."""
        left = []
        while len(todo):
            inside = place % SPAN > 0
            left.append(todo[~inside])
            todo, place = todo[inside], place[inside]
            hit = padded[place] < excess[opens[todo]]
            close[todo[hit]] = place[hit]
            todo, place = todo[~hit], place[~hit] + 1
        return np.concatenate(left) if left else todo

    todo = scan(np.arange(len(opens)), opens + 1)
    block, level = opens[todo] // SPAN, np.zeros(len(todo), int)
    climbing, target = np.ones(len(todo), bool), excess[opens[todo]]
    for up, low in enumerate(mins[:-1]):
        right = climbing & (block % 2 == 0)
        right[right] = low[block[right] + 1] < target[right]
        block[right] += 1
        level[right] = up
        climbing &= ~right
        block[climbing] //= 2
    for down in range(len(mins) - 1, 0, -1):
        deep = level >= down
        block[deep] = 2 * block[deep] + (mins[down - 1][2 * block[deep]] >= target[deep])
        level[deep] = down - 1
    first = block * SPAN
    hit = padded[first] < target
    close[todo[hit]] = first[hit]
    scan(todo[~hit], first[~hit] + 1)
    return close


def _smallest(values: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The smallest value from each place to before its ``end``."""
    start, found = np.arange(len(values)), np.empty_like(values)
    reach = np.floor(np.log2(end - start)).astype(int)
    for j in range(reach.max(initial=0) + 1):
        chosen = reach == j
        found[chosen] = np.minimum(values[start[chosen]], values[end[chosen] - (1 << j)])
        step = 1 << j
        values = np.append(np.minimum(values[:-step], values[step:]), values[-step:])
    return found


def _edge_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of ``path``, the empty one first."""
    running, keys = hashlib.sha256(), []
    for i in range(0, len(path) + 1, TURN):
        keys.append(running.digest())
        running.update(path[i:i + TURN])
    return keys


def shard_nodes(ends: list[tuple[bytes, int, int, str]]) -> pd.DataFrame:
    """The nodes of one shard: sorted, distinct paths with their count of conversations,
    smallest id and hash of all ids. Nodes at the shard's edges count only what hangs on
    them beside other edge nodes."""
    closed, opened, chars, parent, at, stack = [0], [1], [np.zeros(1, np.int64)], [np.array([-1])], [], [0]
    before, total = b"", 1
    for path, *_ in ends:
        shared, size = 0, len(path) // TURN
        while shared < min(size, len(stack) - 1) and path[shared * TURN:shared * TURN + TURN] == before[
                shared * TURN:shared * TURN + TURN]:
            shared += 1
        new = np.arange(total, total + size - shared)
        if len(new):
            parent.append(np.append(stack[shared], new[:-1]))
            chars.append(np.frombuffer(path, np.uint8).reshape(-1, TURN)[shared:, 16:].copy().view(">u4")[:, 0].astype(np.int64))
        closed.append(len(stack) - 1 - shared)
        opened.append(len(new))
        stack[shared + 1:] = new.tolist()
        at.append(stack[-1])
        before, total = path, total + len(new)
    closed.append(len(stack))
    opened.append(0)
    signs = np.repeat(np.tile(np.array([-1, 1], np.int32), len(closed)), np.column_stack([closed, opened]).ravel())
    excess, opens = np.cumsum(signs, dtype=np.int32), np.flatnonzero(signs == 1)
    end = np.arange(total) + (find_close(excess, opens) - opens + 1) // 2
    parent, chars = np.concatenate(parent), np.concatenate(chars)

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[end] - sums[:-1]

    count, least, digest = np.zeros(total, np.int64), np.full(total, _FAR), np.full(total, None, object)
    count[at], least[at], digest[at] = [e[1] for e in ends], [e[2] for e in ends], [e[3] for e in ends]
    n_convs, leaf = within(count), end - np.arange(total) == 1
    own = (n_convs - 1) * chars
    conv_id, leaves, saved = _smallest(least, end), within(leaf), within(own)
    children = np.bincount(parent[1:], minlength=total)
    edge, parent_edge, is_edge = np.full(total, None, object), np.full(total, None, object), np.zeros(total, bool)
    for path, node in ((ends[0][0], at[0]), (ends[-1][0], at[-1])):
        for key in reversed(_edge_keys(path)):
            edge[node], is_edge[node], node = key, True, parent[node]
    parent_edge[1:] = edge[parent[1:]]
    inner = np.flatnonzero(is_edge)[1:]
    leaves, saved = np.where(is_edge & leaf, 0, leaves), np.where(is_edge, saved - own, saved)
    full_leaves, full_saved = within(leaf), within(own)
    np.subtract.at(children, parent[inner], 1)
    np.subtract.at(leaves, parent[inner], full_leaves[inner])
    np.subtract.at(saved, parent[inner], full_saved[inner])
    return pd.DataFrame({
        "conv_id": conv_id, "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "parent_conv_id": conv_id[parent], "depth": excess[opens] - 1, "chars": chars, "ends_sha256": digest,
        "edge": edge, "parent_edge": parent_edge})


def _shards(batches: Iterator[pd.DataFrame], most_turns: int) -> Iterator[pd.DataFrame]:
    """Nodes of sorted runs of ids, in shards that are cut once they hold ``most_turns``."""
    ends, turns, path, running, n, least = [], 0, None, None, 0, 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.path != path:
                if path is not None:
                    ends.append((path, n, least, running.hexdigest()))
                    turns += len(path) // TURN + 1
                    if turns >= most_turns:
                        yield shard_nodes(ends)
                        ends, turns = [], 0
                path, running, n, least = row.path, hashlib.sha256(), 0, row.least
            running.update((("," if n else "") + row.ids).encode())
            n += row.n
    if path is not None:
        yield shard_nodes([*ends, (path, n, least, running.hexdigest())])


def _merge_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Add up the figures of edge nodes from the deepest to the root."""
    place = {key: i for i, key in enumerate(edges.edge)}
    parent = np.array([place.get(key, -1) for key in edges.parent_edge])
    depth = edges.depth.to_numpy()
    children, leaves, saved = (edges[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return edges.assign(n_children=children, n_leaves=leaves, saved_tokens=saved)


def beginnings(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, one row each.

    ``turns`` has conv_id (an integer), turn, role and text. Turns stand by ``turn``, null
    first, and equal ones by a hash of role and text; null role or text counts as empty, and
    repeated rows are turns of their own. ``members`` may list the ids of all conversations,
    those without turns included. Rows without conv_id are left out, and so are other columns.

    A beginning of ``depth`` turns is named by the smallest conv_id that starts with it. The
    other columns are that name for the beginning one turn shorter (``parent_conv_id``), the
    conversations that start with it (``n_convs``), the beginnings one turn longer
    (``n_children``), the longest ones under it (``n_leaves``), the characters saved if each
    turn under it is encoded once (``saved_tokens``) and the SHA-256 of the ids of those that
    end here (``ends_sha256``). Without conversations there are no rows. One task holds all
    turns of a conversation, at 20 bytes each.
    """
    spark = python_ready(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    coded = F.concat(hashed, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct("turn", coded.alias("code")).alias("said"))
    if members is not None:
        rows = rows.unionByName(members.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    codes = F.transform(F.sort_array(F.collect_list("said")), lambda t: t["code"])
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))
    # However many conversations are equal, one row holds 2 ** ID_BITS of their ids at most.
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    runs = materialize(paths.groupBy("path", F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.array_join(ids, ",").alias("ids"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least")))
    parts = materialize(runs.repartitionByRange("path").sortWithinPartitions("path", "run").mapInPandas(
        lambda batches: _shards(batches, shard_turns), _PART))

    edges = parts.where("edge is not null").groupBy("edge").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _FIGURES[1:]],
        *[F.max(c).alias(c) for c in ("depth", "chars", "ends_sha256", "parent_edge")])
    own = edges.withColumn("saved_tokens", F.expr("saved_tokens + (n_convs - 1) * chars")).drop("chars")
    # At most two paths for each shard, so one task can hold them.
    merged = materialize(own.groupBy().applyInPandas(_merge_edges, _NODE))
    names = merged.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("edge_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES[1:], "ends_sha256"]
    inside = parts.where("edge is null")
    hanging = inside.where("parent_edge is not null").join(names, "parent_edge").withColumn("parent_conv_id", F.col("edge_parent"))
    tops = merged.join(names, "parent_edge", "left").withColumn("parent_conv_id", F.col("edge_parent"))
    return (inside.where("parent_edge is null").select(*columns).unionByName(hanging.select(*columns))
            .unionByName(tops.select(*columns)).fillna({"ends_sha256": NO_ENDS}))
