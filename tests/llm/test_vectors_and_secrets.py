"""Vector searches against full comparison, and the forest on made-up findings."""

import random

import numpy as np
import pytest

from roadlens.llm import inner_product_search, neighbour_forest, secret_scan


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = rng.integers(-40, 40, (600, 12)).astype(float) * rng.integers(1, 6, (600, 1))
    rows[100:160] = rows[100]  # equal vectors, so ties
    odd = [(1000, None), (1050, []), (1100, [None] * 12), (1150, [float("nan")] * 12), (1200, [float("inf")] * 12)]
    return rows, spark.createDataFrame([*enumerate(rows.tolist()), *odd], "id long, v array<double>")


def _best(scores, own, k=5):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [int(i) for i in order if i != own][:k]


def test_largest_products_equal_full_comparison(vectors):
    rows, df = vectors
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score)
           for r in inner_product_search.largest_products(df, "id", "v", every=50, k=5).collect()}
    want = {(q, i + 1): (x, int(rows[q] @ rows[x])) for q in range(0, 600, 50)
            for i, x in enumerate(_best(rows @ rows[q], q))}
    assert got == want


def test_queries_skip_buckets_of_short_vectors_before_the_shuffle(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = np.round(rng.normal(size=(1200, 6)) * rng.choice([5, 50, 5000], (1200, 1)))
    met, meet = [], inner_product_search.meet_promising

    def noted(blocks, queries):
        pairs = meet(blocks, queries)
        met.append((pairs.count(), blocks.count() * queries.count()))
        return pairs

    monkeypatch.setattr(inner_product_search, "BUCKET", 30)
    monkeypatch.setattr(inner_product_search, "meet_promising", noted)
    df = spark.createDataFrame([*enumerate(rows.tolist())], "id long, v array<double>")
    found = inner_product_search.largest_products(df, "id", "v", every=40, k=5).collect()
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert got == {(q, i + 1): (x, int(rows[q] @ rows[x])) for q in range(0, 1200, 40)
                   for i, x in enumerate(_best(rows @ rows[q], q))}
    assert 0 < met[0][0] < met[0][1] / 2
    assert inner_product_search.largest_products(df.limit(0), "id", "v", every=40, k=5).isEmpty()


def test_embeddings_without_finite_numbers_take_no_part(spark, tmp_path):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    odd = [(50 + i, [x, 1.0]) for i, x in enumerate([float("inf"), float("-inf"), float("nan"), None])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = inner_product_search.embedding_products(spark, str(tmp_path)).collect()
    assert {r.query_id for r in got} == {0} and {r.vec_id for r in got} == {1, 2, 3, 4, 5}


def test_products_beyond_doubles_are_exact():
    big = np.array([[2.0 ** 31, 1.0]])
    assert inner_product_search.products(big, np.array([2.0 ** 31, 1.0])).tolist() == [2 ** 62 + 1]


def test_nearest_are_mostly_found(vectors):
    rows, df = vectors
    found = neighbour_forest.nearest(df, "id", "v", every=50, k=5).collect()
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    hits = sum(r.score >= np.sort(np.delete(unit @ unit[r.query_id], r.query_id))[-5] - 1e-9 for r in found)
    assert len(found) == 60 and hits >= 54


def test_forest_tells_secrets_from_false_alarms(spark):
    rng = random.Random(6)
    value = lambda: "".join(rng.choices("abcdef0123456789", k=24)) + "7"
    # Invented findings: assigned values are secrets, digests of commits are not.
    rows = [("src", "password=", value(), "and", 1) if i % 2 else ("src", "see commit", value(), "and", 0)
            for i in range(200)]
    forest = secret_scan.train(spark.createDataFrame(
        rows, "path string, before string, value string, after string, label int"))
    texts = spark.createDataFrame([(1, f"so password={value()} is", "src"), (2, f"see commit {value()} for", None),
                                   (3, None, "src"), (4, "", "src")], "doc_id long, text string, source string")
    assert [(r.doc_id, r.is_secret) for r in secret_scan.scan(texts, forest).orderBy("doc_id").collect()] == [
        (1, True), (2, False)]


def test_all_values_of_credentials_are_candidates(spark):
    # Invented credentials.
    texts = ["set password=h!nter$2 now", 'the API_KEY = "correct horse battery" here', "Password: swordfish",
             "{'secret_key': 'ab$cdef0123456789abcdef'}", "password = ", "the author: someone", "id 1234567890123456 is"]
    df = spark.createDataFrame([(i, t, "src") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = [(r.key, r.place, r.before, r.value, r.after) for r in secret_scan.find_candidates(df).orderBy("key").collect()]
    assert got == [(0, 1, "set password=", "h!nter$2", "now"), (1, 3, 'API_KEY = "', "correct horse battery", "here"),
                   (2, 1, "Password: ", "swordfish", None), (3, 1, "{'secret_key': '", "ab$cdef0123456789abcdef", None),
                   (6, 1, "id ", "1234567890123456", "is")]


def test_a_forest_without_secrets_finds_none(spark):
    # Invented findings.
    forest = secret_scan.train(spark.createDataFrame(
        [("src", "see commit", f"{i:024d}", "and", 0) for i in range(20)],
        "path string, before string, value string, after string, label int"))
    texts = spark.createDataFrame([(1, "password=abcdef0123456789", "src")], "doc_id long, text string, source string")
    assert [(r.score, r.is_secret) for r in secret_scan.scan(texts, forest).collect()] == [(0.0, False)]
