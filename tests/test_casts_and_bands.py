import datetime as dt

from pyspark.sql import functions as F

from roadlens.functions import bands
from roadlens.functions.casts import crash_timestamp, feed_instant, lenient_double, lenient_int


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_lenient_int(spark):
    values = ["12.7", " 7 ", ".5", "1e2", "x", "3000000000", "-0.5", "+4", "-12.9", "", None, "7.", "."]
    assert _one_col(spark, values, lenient_int) == [12, 7, 0, None, None, None, 0, 4, -12, None, None, 7, None]


def test_lenient_double(spark):
    assert _one_col(spark, ["1.5", "abc", None, "-89.8"], lenient_double) == [1.5, None, None, -89.8]


def test_crash_timestamp(spark):
    got = _one_col(spark, ["01/02/2021 12:05:00 AM", "01/02/2021 01:05:00 PM", "bad", "2021-01-02"],
                   crash_timestamp)
    assert got == [dt.datetime(2021, 1, 2, 0, 5), dt.datetime(2021, 1, 2, 13, 5), None, None]


def test_feed_instant_daylight_saving(spark):
    got = _one_col(spark, ["2023-11-05 01:30:00.0", "2023-03-12 02:30:00.0",
                           "2024-01-15 08:10:00.25", "2024-07-01 12:00:00", "2024-07-01 12:00",
                           "2024-07-01 12:00:00.1234567", ""], feed_instant)
    utc = dt.timezone.utc

    def norm(v):
        return None if v is None else v.astimezone(utc).replace(tzinfo=None) if v.tzinfo else v
    assert [norm(v) for v in got] == [
        dt.datetime(2023, 11, 5, 6, 30), dt.datetime(2023, 3, 12, 8, 30),
        dt.datetime(2024, 1, 15, 14, 10, 0, 250000), dt.datetime(2024, 7, 1, 17, 0),
        None, None, None]


def test_bands(spark):
    df = spark.createDataFrame([(v,) for v in [1, 25, 26, 35, 36, 60, 61, 70, 71]], "v int")
    assert [r[0] for r in df.select(bands.age_band("v")).collect()] == [
        "<25", "<25", "25-35", "25-35", "36-60", "36-60", "60-70", "60-70", "70+"]
    df = spark.createDataFrame([(v,) for v in [0, 20, 21, 25, 26, 35, 36, 65, 66, -1, None]], "v int")
    assert [r[0] for r in df.select(bands.fatal_age_band("v")).collect()] == [
        "<21", "<21", "21-25", "21-25", "26-35", "26-35", "36-65", "36-65", "60+", "60+", "60+"]
    df = spark.createDataFrame([(v,) for v in [4, 5, 9, 10, 13, 14, 19, 20, None]], "v int")
    assert [r[0] for r in df.select(bands.period_of_day("v")).collect()] == [
        "night time", "morning", "morning", "late morning", "late morning", "afternoon",
        "afternoon", "night time", "night time"]
    df = spark.createDataFrame([(v,) for v in [-2, None, -1, 0, 1, 10, 11, 15, 16, 25, 26, 35, 36]], "v int")
    assert [r[0] for r in df.select(bands.congestion_level("v")).collect()] == [
        "NO_VALUE", "NO_VALUE", "UNKNOWN", "NO_TRAFFIC", "HIGH_CONGESTION", "HIGH_CONGESTION",
        "MODERATE_CONGESTION", "MODERATE_CONGESTION", "MILD_CONGESTION", "MILD_CONGESTION",
        "BASIC_UNBLOCKED", "BASIC_UNBLOCKED", "UNBLOCKED"]
