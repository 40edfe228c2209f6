"""CSV exports: text that needs quoting comes back unchanged, and a landing is whole or absent."""

import os

import pytest
from roadlens.schemas import REQUIRED_COLUMNS
from roadlens.sources import tables
from roadlens.sources.sinks import write_csv

ODD = ['say "hi"', 'a,b', "two\nlines", "cr\r\nlf", "\ttab\t", " spaced ", "back\\slash", '\\"', '"', '""', "é😀",
       "", None, ",", "\n", "'", "#", "null", "a\\", '",\n"']


def test_written_text_reads_back(spark, tmp_path):
    rows = [(i, a, b) for i, (a, b) in enumerate(zip(ODD, reversed(ODD)))]
    write_csv(spark.createDataFrame(rows, "id int, a string, b string"), f"{tmp_path}/t")
    got = [(int(r.id), r.a, r.b) for r in tables.read_csv(spark, f"{tmp_path}/t").collect()]
    assert sorted(got, key=lambda r: r[0]) == [(i, a or None, b or None) for i, a, b in rows]  # empty text is no value


def _exports(spark, root, leave_out=None, text="x"):
    """Made-up exports of two rows, with columns in reverse order and one of no known name."""
    for name, columns in REQUIRED_COLUMNS.items():
        kept = ["extra", *reversed([c for c in columns if c != leave_out])]
        rows = [tuple(text for _ in kept), tuple(" " for _ in kept)]
        write_csv(spark.createDataFrame(rows, kept).coalesce(1), f"{root}/{name}")
    return {name: f"{root}/{name}" for name in REQUIRED_COLUMNS}
