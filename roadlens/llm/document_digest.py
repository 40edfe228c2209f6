"""Fingerprints of documents that stay alike when part of a text changes.

Every three neighbouring bytes of a text are hashed to one of 512 buckets. A bucket's code
says in which quarter of all buckets its count lies, so a fingerprint depends on the mix of
triplets, not on the text's size; the size is kept beside the codes, on a log scale. Two
fingerprints are compared by how far their codes and sizes lie apart, without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.common import python_ready

BUCKETS = 512
SIZE_STEPS = 8  # size codes per doubling of the byte count
SIZE_WEIGHT = BUCKETS // 20  # points for each size code two texts lie apart
MAX_POINTS = BUCKETS * 3 // 2  # unrelated texts reach about 1.25 points a bucket
PIECE = 1 << 20  # bytes hashed at once, so that long texts need no long arrays
MARK = b"\0\0"  # stands before and after a text, so that one byte has triplets, too


def _fingerprint(text: str) -> str:
    raw = text.encode("utf-8", "surrogatepass")
    marked, counts = MARK + raw + MARK, np.zeros(BUCKETS, np.int64)
    for start in range(0, len(marked) - 2, PIECE):
        b = np.frombuffer(marked[start:start + PIECE + 2], np.uint8).astype(np.uint32)
        h = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x9E3779B1)
        h = (h ^ h >> 15) * np.uint32(0x85EBCA6B)
        counts += np.bincount((h ^ h >> 13) % BUCKETS, minlength=BUCKETS)
    quarters = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, None] > quarters).sum(1).reshape(-1, 4) @ [64, 16, 4, 1]
    size = min(round(SIZE_STEPS * np.log2(len(raw) + 1)), 255)
    return bytes([size, *codes]).hex()


# Sum of the differences of the four codes in two bytes.
_CODES = np.arange(256)[:, None] >> [6, 4, 2, 0] & 3
_APART = np.abs(_CODES[:, None] - _CODES[None]).sum(2).astype(np.uint8)


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``, 258 lowercase hex digits.

    Whole texts count, and equal texts have equal fingerprints. A null text counts as
    empty, and an empty text has a fingerprint like any other. A column ``name`` that
    exists already is replaced.
    """
    python_ready(df.sparkSession)

    @F.pandas_udf("string")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_fingerprint(t) for t in texts.fillna("")], dtype=object)

    return df.withColumn(name, fingerprints(F.col(text)))


def likeness(left: str | Column, right: str | Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, 0 for unrelated ones, null if one
    is null. The difference in points is cut off at ``MAX_POINTS``."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        both = a.notna() & b.notna()
        if not both.any():
            return pd.Series(np.nan, a.index)
        x, y = (np.frombuffer(bytes.fromhex("".join(s[both])), np.uint8).reshape(both.sum(), -1) for s in (a, b))
        points = (_APART[x[:, 1:], y[:, 1:]].sum(1, dtype=np.int64)
                  + SIZE_WEIGHT * np.abs(x[:, 0].astype(np.int64) - y[:, 0]))
        return pd.Series(1 - np.minimum(points, MAX_POINTS) / MAX_POINTS, a.index[both]).reindex(a.index)

    return compare(left, right)
