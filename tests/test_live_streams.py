"""Streams that go on: late records in a replay by offset, the runner of endless streams,
and serving tables that change while they are read."""

import datetime as dt
import json
import math
import threading
import time
from collections import Counter, defaultdict

import pytest

from oracle_compare import _norm
from region_brute_force import windows
from roadlens.plans import congestion
from roadlens.schemas import TOPIC_SCHEMA
from roadlens.sources import files, tables, topic
from roadlens.sources.sinks import FolderTables
from roadlens.streaming import jobs as J
from roadlens.streaming import live
from roadlens.streaming.runner import StreamsFailed, supervise

DELAY = dt.timedelta(seconds=15)


def _closed_windows(con, batches):
    """Counts per window, level and start point after feeding the same slices in turn:
    closed windows only, and how many record-window pairs came too late."""
    rows = con.sql(f'SELECT "partition", "offset", "timestamp", congestion_level, start_lon, _lif_lat '
                   f"FROM ({congestion.DECODE_SEGMENTS_SQL}) d WHERE congestion_level <> 'UNKNOWN'").fetchall()
    spans = {p: (a, b) for p, a, b in con.sql(
        'SELECT "partition", min("offset"), max("offset") FROM segment_messages GROUP BY 1').fetchall()}
    slices = defaultdict(list)
    for p, offset, *rest in rows:
        first, last = spans[p]
        slices[math.floor((offset - first) / (last - first + 1) * batches)].append([_norm(v) for v in rest])
    mark, latest, dropped, counts = dt.datetime.min, dt.datetime.min + DELAY, 0, Counter()
    for i in sorted(slices):
        for at, level, lon, lat in slices[i]:
            for start, end in windows(at):
                if end <= mark:
                    dropped += 1
                else:
                    counts[start, end, level, lon, lat] += 1
            latest = max(latest, at)
        mark = latest - DELAY
    return {k: n for k, n in counts.items() if k[1] <= mark}, dropped


def _record(spark, folder, second, traffic):
    """Append one made-up reading to a recorded topic."""
    value = json.dumps({"segmentid": "s", "_traffic": str(traffic), "_length": "1.5", "start_lon": "-87.7",
                        "_lif_lat": "41.9"}).encode()
    row = (b"k", value, "readings", 0, second, dt.datetime(2026, 1, 1, 0, 0, second), 0)
    spark.createDataFrame([row], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _until(check, seconds=90):
    end = time.time() + seconds
    while time.time() < end:
        if check():
            return True
        time.sleep(0.5)
    return False


def test_congestion_streams_run_until_stopped(spark, sf001, tmp_path):
    folder, output, stop = f"{tmp_path}/topic", f"{tmp_path}/out", threading.Event()
    _record(spark, folder, 1, 5)
    regions = spark.createDataFrame([("POLYGON ((-88 41, -87 41, -87 42, -88 42, -88 41))", "1", "all")],
                                    tables.landed(spark, sf001, "regions").schema)
    failed = []

    def run():
        try:
            live.run(spark, topic.recorded_topic(spark, folder, streaming=True), regions, output, stop, "1 second")
        except Exception as error:
            failed.append(error)

    runner = threading.Thread(target=run)
    runner.start()
    served = FolderTables(f"{output}/tables")

    def rows(count):
        def check():
            try:
                return all(served.read(spark, t).count() == count for t in (J.COUNTS_TABLE, J.REGION_TABLE, J.LENGTH_TABLE))
            except FileNotFoundError:
                return False
        return check

    try:
        assert _until(rows(2)), failed  # second 1 lies in two windows
        _record(spark, folder, 20, 5)
        assert _until(rows(3)) and runner.is_alive()
    finally:
        stop.set()
        runner.join(60)
    assert not runner.is_alive() and not failed and not spark.streams.active


def test_one_failing_stream_stops_all(spark, tmp_path):
    _record(spark, f"{tmp_path}/topic", 1, 5)
    records = topic.recorded_topic(spark, f"{tmp_path}/topic", streaming=True)

    def fail(batch, batch_id):
        raise ValueError("made-up failure")

    queries = [records.writeStream.foreachBatch(f).option("checkpointLocation", f"{tmp_path}/{i}").start()
               for i, f in enumerate([lambda batch, batch_id: None, fail])]
    with pytest.raises(StreamsFailed):
        supervise(queries, threading.Event(), 0.2)
    assert not any(q.isActive for q in queries)


def test_replaced_tables_keep_the_version_being_read(spark, tmp_path):
    store = FolderTables(str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read(spark, "t")
    store.replace("t", spark.range(1))
    begun = store.read(spark, "t")
    store.replace("t", spark.range(2))
    assert (begun.count(), store.read(spark, "t").count()) == (1, 2)
    store.replace("t", spark.range(3))
    assert files.versions(spark, store.path("t")) == [1, 2]
