"""Stream jobs: watermark eviction on hand-built topic files, the distinct-count
estimate against the exact count, and exact round trips of the forwarding and
ingest jobs."""

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from roadlens.plans import congestion
from roadlens.sources import topic

# An instant on the 8-second window grid.
BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _topic_file(path, records, mtime):
    """Write made-up topic records ``(offset, seconds after BASE, traffic)``."""
    rows = {
        "key": [b"k%d" % o for o, _, _ in records],
        "value": [json.dumps({"segmentid": str(o), "_traffic": str(tr), "_length": "1.5"}).encode()
                  for o, _, tr in records],
        "topic": ["readings"] * len(records),
        "partition": [0] * len(records),
        "offset": [o for o, _, _ in records],
        "timestamp": [BASE + dt.timedelta(seconds=s) for _, s, _ in records],
        "timestamptype": [0] * len(records),
    }
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamptype", pa.int32())])
    pq.write_table(pa.table(rows, schema=schema), path)
    os.utime(path, (mtime, mtime))


def _window(start_s):
    start = (BASE + dt.timedelta(seconds=start_s)).replace(tzinfo=None)
    return start, start + dt.timedelta(seconds=10)


def test_congestion_episodes_cut_at_gaps(spark):
    high, mild = "HIGH_CONGESTION", "MILD_CONGESTION"
    # Made-up decoded readings: (segment, level, offset, seconds after BASE).
    rows = [("s", high, 0, 0.0), ("s", high, 1, 299.0), ("s", high, 2, 599.0),
            ("s", high, 3, 900.0), ("s", high, 3, 900.0),  # a copy of offset 3
            ("s", mild, 4, 1000.0), ("s", high, 5, 1001.0),
            ("t", high, 6, 59.9), ("t", high, 7, 60.1)]
    df = spark.createDataFrame(
        [(seg, lvl, 0, off, BASE + dt.timedelta(seconds=sec)) for seg, lvl, off, sec in rows],
        "segmentid string, congestion_level string, partition int, offset long, timestamp timestamp")
    got = sorted((r.segmentid, r.episode_start, r.episode_end, r.readings)
                 for r in congestion.congestion_episodes(df).collect())

    def at(sec):
        return (BASE + dt.timedelta(seconds=sec)).replace(tzinfo=None)

    # 300 s apart is still one episode; 301 s starts a new one.
    assert got == [("s", at(0), at(599), 3), ("s", at(900), at(1001), 2),
                   ("t", at(59.9), at(60.1), 2)]
