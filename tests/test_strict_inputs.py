"""Inputs that are nearly right: other JSON than asked for, odd numbers, split tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadlens.functions import casts
from roadlens.plans import congestion, crash_reports
from roadlens.sources import topic


SNAPSHOTS = "path string, observed_at timestamp, body string"


def _decoded(spark, value):
    # Records made up for the test.
    records = spark.createDataFrame([(0, 1, dt.datetime(2024, 1, 1), b"", value.encode())],
                                    "partition int, offset long, timestamp timestamp, key binary, value binary")
    return congestion.decode_segments(records).first()


@pytest.mark.parametrize("value, traffic", [
    ('{"meta":{"_traffic":5},"_traffic":"30"}', 30),
    ('{"_traffic":7}', 7),
    ("{'_traffic':'7'}", None),
    ('{"_traffic":"7"} and more', None),
    ('{"_traffic":"7"}{"_traffic":"8"}', None),
    ('{"_traffic":"7"},"b":2', None),
    ('{"_traffic":"7"},{"_traffic":"8"}', None),
    ('{"_traffic":"7"}]', None),
    ('[{"_traffic":"7"}]', None),
    ('"{}"', None),
])
def test_only_whole_objects_and_their_own_fields_count(spark, value, traffic):
    assert _decoded(spark, value)["traffic"] == traffic


def test_number_text_stays_as_written(spark):
    row = _decoded(spark, '{"street":7.10,"_length":"1.5d"}')
    assert (row["street"], row["_length"]) == ("7.10", None)


@pytest.mark.parametrize("text, number", [("1.5", 1.5), (" .5 ", 0.5), ("1e2", 100.0), ("1.5d", None), ("1f", None)])
def test_doubles(spark, text, number):
    assert spark.range(1).select(casts.lenient_double(F.lit(text))).first()[0] == number


def test_causes_that_differ_only_in_case(spark):
    crashes = spark.createDataFrame(
        [(k, "05/01/2024 10:00:00 AM", "1", c) for k, c in (("a", "Weather"), ("b", "WEATHER"))],
        "crash_record_id string, crash_date string, injuries_fatal string, prim_contributory_cause string")
    people = spark.createDataFrame([("a", "30"), ("b", "30")], "crash_record_id string, age string")
    long, wide = crash_reports.fatal_causes_by_age(crashes, people, dt.date(2025, 6, 1))
    assert {(r["cause"], r["percent"]) for r in long.collect()} == {
        ("Weather", 50.0), ("WEATHER", 50.0), ("Others", 0.0)}
    assert len({c.lower() for c in wide.columns}) == 4
