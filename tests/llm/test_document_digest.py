"""Document fingerprints: equal texts, edited copies, unrelated texts and odd rows."""

import random

from pyspark.sql import functions as F

from roadlens.llm.document_digest import likeness, with_fingerprint


def _prose(seed, words):
    """Made-up words, drawn from a small vocabulary of their own."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=r.randint(2, 9))) for _ in range(200)]
    return " ".join(r.choices(vocabulary, k=words))


def test_edited_copies_are_nearer_than_other_texts(spark):
    texts = [_prose(i, 300) for i in range(30)]
    rows = [(i, t, t[:len(t) * 2 // 3] + texts[i - 1][:len(t) // 3], texts[i - 1]) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id int, text string, edited string, other string")
    for name in ("text", "edited", "other"):
        df = with_fingerprint(df, name, f"{name}_print")
    got = df.select(likeness("text_print", "edited_print").alias("near"),
                    likeness("text_print", "other_print").alias("far"),
                    likeness("text_print", "text_print").alias("same")).collect()
    assert min(r.near for r in got) > 0.5 > max(r.far for r in got)
    assert {r.same for r in got} == {1.0}


def test_fingerprints_of_odd_rows(spark, odd_documents):
    long = "ab€" * 1_500_000  # more than one piece
    rows = odd_documents.withColumn("fingerprint", F.lit(7)).unionByName(
        odd_documents.limit(0).withColumn("fingerprint", F.lit(7)))
    rows = rows.unionByName(spark.createDataFrame([(8, long), (9, long), (10, long + "!")], "doc_id long, text string"),
                            allowMissingColumns=True)
    got = with_fingerprint(rows)
    assert got.columns == rows.columns
    prints = {r.doc_id: r.fingerprint for r in got.collect()}
    assert all(len(p) == 258 and set(p) <= set("0123456789abcdef") for p in prints.values())
    assert prints[0] == prints[1] != prints[2]  # null and empty
    assert prints[3] == prints[4] and prints[8] == prints[9]
    assert prints[6] not in (prints[0], prints[7])
    pairs = spark.createDataFrame([(prints[0], None), (prints[0], prints[1]), (None, None)], "a string, b string")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [None, 1.0, None]
    assert with_fingerprint(rows.limit(0)).count() == 0


def test_a_changed_byte_in_a_long_text_counts_wherever_it_stands(spark):
    size = 1 << 20
    rows = [("x" * size + "yz" + "x" * 9,), ("x" * (size - 1) + "yz" + "x" * 10,), ("x" * 50 + "yz" + "x" * (size - 41),)]
    got = {r.fingerprint for r in with_fingerprint(spark.createDataFrame(rows, "text string")).collect()}
    assert len(got) == 1  # the same triplets, across the edge of a piece or not
