"""Reports over the archive: region shares and their correlation with crashes against a brute
force, alerts over a restart, and distances and map cells on rows made up for the test."""

import datetime as dt
import json
import math
import os
import random
from collections import defaultdict

import pytest

from oracle_compare import duck
from roadlens.plans import  forecast
from roadlens.plans.oracle import congestion_level_sql, lenient_int_sql, local_hour_sql
from roadlens.schemas import TOPIC_SCHEMA
from roadlens.sources import topic


def _shares(con, regions):
    level = congestion_level_sql(lenient_int_sql("_traffic"))
    rows = con.sql(f"SELECT DISTINCT ON (reading_id) {local_hour_sql('observed_at')}, {level}, "
                   "TRY_CAST(start_lon AS DOUBLE), TRY_CAST(_lif_lat AS DOUBLE) FROM traffic_history").fetchall()
    at, found = {}, defaultdict(lambda: [0, 0])
    for hour, level, lon, lat in rows:
        if level != "UNKNOWN":
            for region in at.setdefault((lon, lat), regions.holding(lon, lat)):
                found[region, hour][0] += 1
                found[region, hour][1] += level == "HIGH_CONGESTION"
    return found


def _pearson(xs, ys):
    mx, my = sum(xs) / len(xs), sum(ys) / len(ys)
    if len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    return sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(
        sum((x - mx) ** 2 for x in xs) * sum((y - my) ** 2 for y in ys))


def _messages(spark, folder, rows):
    values = [(b"k", json.dumps({"segmentid": s, "_traffic": t}).encode(), "readings", 0, offset,
               dt.datetime(2026, 1, 1, 12, 0, second), 0) for offset, second, s, t in rows]
    spark.createDataFrame(values, TOPIC_SCHEMA).write.mode("append").parquet(folder)


def _crashes(spark, rows):
    return spark.createDataFrame(rows, "crash_record_id string, longitude string, latitude string, injuries_fatal string")


def test_forecasts_beat_the_segment_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = forecast.speed_forecast_job(spark, folder).collect()
    con = duck(folder)
    speed = lenient_int_sql("_traffic")
    means = dict(con.sql(f"SELECT segmentid, avg({speed}) FROM (SELECT DISTINCT * FROM traffic_history) WHERE {speed} >= 0 AND "
                         "observed_at <= (SELECT max(observed_at) - INTERVAL 24 HOUR FROM traffic_history) GROUP BY 1").fetchall())
    want = con.sql(f"SELECT count(DISTINCT reading_id) FROM traffic_history WHERE {speed} >= 0 AND observed_at > "
                   "(SELECT max(observed_at) - INTERVAL 24 HOUR FROM traffic_history)").fetchall()[0][0]
    assert len(rows) == want == len({r.reading_id for r in rows}) and min(r.forecast for r in rows) >= 0
    error = sum(abs(r.speed - r.forecast) for r in rows)
    assert error <= 0.95 * sum(abs(r.speed - means[r.segmentid]) for r in rows)


def test_new_segments_get_the_city_forecast(spark):
    day = dt.datetime(2026, 1, 1, 18)
    rows = [(i, day, "s", str(speed), None, None) for i, speed in enumerate((10, 20, 30))] + [
        (9, day + dt.timedelta(hours=25), "new", "7", None, None)]
    history = spark.createDataFrame(rows, "reading_id long, observed_at timestamp, segmentid string, _traffic string, "
                                          "start_lon string, _lif_lat string")
    assert [(r.segmentid, r.speed, r.forecast) for r in forecast.last_day_check(history).collect()] == [("new", 7, 20.0)]
    ahead = forecast.next_day(history).where("segmentid = 'new'").orderBy("from_time").collect()
    assert len(ahead) == 24 and ahead[0].from_time == dt.datetime(2026, 1, 2, 20)
    assert forecast.last_day_check(history.limit(0)).count() == 0
