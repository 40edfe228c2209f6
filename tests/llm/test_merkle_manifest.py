"""The manifest's tree and proofs against a plain tree built in memory."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.llm.merkle_manifest import leaf_hash, prove


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(nodes):
    """Root, and per node the (left, right) hashes of each level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            start = i // 3 * 3
            paths[k].append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 3])))
        at = [i // 3 for i in at]
        nodes = [_hash("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.source].append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r.id is not None, r.id or 0, r.leaf))
        trees.append(_tree([r.leaf for r in groups[name]]))
    root, upper = _tree([t[0] for t in trees])
    for name, (subroot, paths), above in zip(names, trees, upper):
        for r, path in zip(groups[name], paths):
            path, folded = path + above, r.received
            for left, right in path:
                folded = _hash(left + folded + right)
            proof = _hash("".join(left + right for left, right in path))
            yield r.id, name, r.leaf, subroot, root, proof, folded, folded == root


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_match_a_plain_tree(spark, levels):
    # One source holds most rows; others one row, none named, or an empty name.
    rows = [(i, "hot" if i % 5 else f"s{i}", f"text {i}") for i in range(120)]
    rows += [(500, None, None), (501, None, ""), (502, "", "\n"), (503, "é", "a\nb"), (503, "é", "a\nb"), (None, "é", "x")]
    docs = spark.createDataFrame(rows, "id long, source string, text string")
    changed = F.when(F.col("id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    leaves = docs.withColumn("leaf", leaf_hash(["id", "text"])).withColumn("text", changed).withColumn(
        "received", leaf_hash(["id", "text"]))
    got = prove(leaves, "id", "source", levels=levels)
    assert got.columns == ["id", "source", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(_expected(leaves.collect()), key=str)


def test_leaf_hash_counts_bytes_and_marks_nulls(spark):
    df = spark.createDataFrame([(7, "é:", None)], "a int, b string, `c.d` string")
    assert df.select(leaf_hash(["a", "b", "c.d"])).first()[0] == _hash("1:73:é:-")


def test_one_row_is_its_own_root_and_no_rows_give_none(spark):
    one = spark.createDataFrame([(1, "a", "00", "01")], "id int, source string, leaf string, received string")
    row = prove(one, "id", "source").first()
    assert (row.subroot, row.root, row.proof_sha256, row.folded_root, row.verified) == ("00", "00", _hash(""), "01", False)
    assert prove(one.limit(0), "id", "source").count() == 0
