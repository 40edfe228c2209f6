"""Speed forecasts per road segment and hour of the day, learned from the archive.

A segment's mean speed in an hour is a good forecast where it rests on many readings. With
few, it is drawn towards the segment's overall mean, moved as the whole city's traffic moves
in that hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import session
from roadlens.functions.casts import local_hour
from roadlens.plans.archive import archived_readings, history_table
from roadlens.sources.sinks import FolderTables

FORECAST_TABLE = "Speed_forecast"


def hourly_speeds(readings: DataFrame, prior: float = 3.0) -> DataFrame:
    """Expected speed (``forecast``) of each segment in each of the 24 hours of the day, from
    readings (segmentid, hour, traffic). The row without a segment holds for all others.

    ``prior`` is how many readings the city's usual course weighs against the segment's own.
    """
    usable = readings.where("traffic >= 0")
    cells = session.materialize(usable.groupBy("segmentid", "hour").agg(
        F.sum("traffic").alias("total"), F.count(F.lit(1)).alias("n")))
    segments = cells.groupBy("segmentid").agg((F.sum("total") / F.sum("n")).alias("mean"))
    # How far each hour lies from the mean of the segments that report in it; 24 rows at most.
    city = F.broadcast(cells.join(segments, "segmentid").groupBy("hour").agg(
        ((F.sum("total") - F.sum(F.col("mean") * F.col("n"))) / F.sum("n")).alias("shift")))
    overall = cells.agg((F.sum("total") / F.sum("n")).alias("mean")).where("mean is not null").select(
        F.lit(None).cast("string").alias("segmentid"), "mean")
    hours = segments.unionByName(overall).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    shift = F.coalesce("shift", F.lit(0.0))
    n, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0))
    return hours.join(cells, ["segmentid", "hour"], "left").join(city, "hour", "left").select(
        "segmentid", "hour", F.greatest((total + prior * (F.col("mean") + shift)) / (n + prior), F.lit(0.0)).alias("forecast"))


def forecast(wanted: DataFrame, speeds: DataFrame) -> DataFrame:
    """Add ``forecast`` to rows with segmentid and hour; null only if ``speeds`` is empty."""
    others = F.broadcast(speeds.where("segmentid is null").select("hour", F.col("forecast").alias("_other")))  # 24 rows
    known = speeds.where("segmentid is not null")
    return wanted.join(known, ["segmentid", "hour"], "left").join(others, "hour", "left").withColumn(
        "forecast", F.coalesce("forecast", "_other")).drop("_other")


def _latest(history: DataFrame) -> int:
    """The latest reading's time in microseconds since the epoch."""
    return history.agg(F.unix_micros(F.max("observed_at"))).first()[0] or 0


def last_day_check(history: DataFrame, hours: int = 24) -> DataFrame:
    """Forecast the last ``hours`` hours of the archive from what came before, beside the
    speeds that were measured."""
    cutoff = F.timestamp_micros(F.lit(_latest(history) - hours * 3_600_000_000))
    readings = archived_readings(history)
    speeds = hourly_speeds(readings.where(F.col("observed_at") <= cutoff))
    later = readings.where((F.col("observed_at") > cutoff) & (F.col("traffic") >= 0))
    return forecast(later, speeds).select("reading_id", "segmentid", "observed_at", F.col("traffic").alias("speed"), "forecast")


def next_day(history: DataFrame) -> DataFrame:
    """A forecast per segment for each of the 24 hours after the latest reading."""
    start = F.date_trunc("hour", F.timestamp_micros(F.lit(_latest(history))))
    segments = history.select("segmentid").where("segmentid is not null").distinct()
    hours = segments.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(24)))).select(
        "segmentid", F.timestamp_seconds(F.unix_timestamp(start) + F.col("ahead") * 3600).alias("from_time"))
    return forecast(hours.withColumn("hour", local_hour("from_time")), hourly_speeds(archived_readings(history))).select(
        "segmentid", "from_time", "forecast")


def speed_forecast_job(spark: SparkSession, folder: str, store: FolderTables | None = None) -> DataFrame:
    """Write the next day's forecasts to ``store`` and return the test on the last known day."""
    history = history_table(spark, folder)
    (store or FolderTables(session.run_dir(spark, "speed_forecast"))).replace(FORECAST_TABLE, next_day(history))
    return last_day_check(history)
