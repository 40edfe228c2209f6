"""What is left when repeated passages overlap, and that nothing is lost altogether."""

import random

import pytest

from roadlens.llm.line_dedup import remove_repeated_chunks


def _line(i):
    """A made-up sentence of its own."""
    return f"Line {i} says {' '.join(str(i * k % 9973) for k in range(3, 15))}. "


def _texts(spark, documents):
    df = spark.createDataFrame([(k, "".join(map(_line, lines))) for k, lines in enumerate(documents)], "doc_id long, text string")
    return {r.doc_id: r.text for r in remove_repeated_chunks(df).collect()}


def test_overlapping_passages_stay_whole_once(spark):
    got = _texts(spark, [[1, 2], [1, 2, 3], [2, 3]])
    assert sum(_line(2) + _line(3) in text for text in got.values()) == 1
    a, b, c, d, e, f = range(10, 16)
    got = _texts(spark, [[a, b, c, d], [a, b, c, d, e, f], [d, e, f]])
    assert got[0] == "".join(map(_line, [a, b, c, d]))
    assert sum("".join(map(_line, [d, e, f])) in text for text in got.values()) == 1


@pytest.mark.parametrize("seed", range(3))
def test_long_passages_are_left_once_and_no_line_is_lost(spark, seed):
    r, new = random.Random(seed), iter(range(100, 10**6))
    passages = [[next(new) for _ in range(r.randint(4, 12))] for _ in range(6)]
    documents = [[next(new) for _ in range(r.randint(0, 3))]
                 + [line for p in r.choices(passages, k=r.randint(0, 3)) for line in [*p, next(new)]] for _ in range(60)]
    documents += documents[:10]
    got = _texts(spark, documents)
    for line in {line for d in documents for line in d}:
        assert any(_line(line) in text for text in got.values())
    for passage in passages:
        times = sum(text.count("".join(map(_line, passage))) for text in got.values())
        assert times == any(passage[0] in d for d in documents)
        # No part of it is left in the other documents either.
        assert sum(text.count(_line(line)) for text in got.values() for line in passage) == times * len(passage)


def test_a_line_in_most_texts_alone_stays(spark):
    got = _texts(spark, [[1000 + k, 5, 2000 + k] for k in range(300)])
    assert all(_line(5) in text for text in got.values())
