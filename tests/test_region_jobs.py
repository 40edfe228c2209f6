"""Jobs that locate points in planning regions, against a brute force.

DuckDB states the points (decoded readings, cleaned crashes, fresh snapshot
readings) with the stored SQL fragments; plain Python then tests every point
against every region and forms the sliding windows.
"""

import datetime as dt
import os
from collections import Counter

import pytest

from oracle_compare import _norm, duck, rows_of_spark
from region_brute_force import regions_of, windows
from roadlens.plans import congestion, crash_reports
from roadlens.plans.oracle import (CLEANED_CRASHES,
                                   crash_year_sql, lenient_int_sql)

FOLDERS = ["odd", "sf0.01"]
HIGH = "HIGH_CONGESTION"


def _folder(data_root, name):
    return os.path.join(data_root, name)


def _decoded(con):
    sql = (f"WITH {congestion._DECODED} SELECT \"timestamp\", segmentid, congestion_level, "
           "_length, start_lon, _lif_lat FROM d")
    return con.sql(sql).fetchall()


def _rounded(counter: Counter) -> Counter:
    return Counter({tuple(_norm(v) if not isinstance(v, float) else round(v, 6) for v in k): n
                    for k, n in counter.items()})


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_segment_regions(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    con = duck(folder)
    regions = regions_of(con)
    want = Counter()
    points = {(s, x, y) for _, s, _, _, x, y in _decoded(con)
              if s is not None and x is not None and y is not None}
    for s, x, y in points:
        for name in regions.holding(x, y) or [None]:
            want[(s, x, y, name)] += 1
    got = rows_of_spark(congestion.segment_regions_job(spark, folder))
    assert got == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_crashes_by_region_and_year(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    con = duck(folder)
    regions = regions_of(con)
    rows = con.sql(
        f"SELECT {crash_year_sql('crash_date')}, TRY_CAST(longitude AS DOUBLE), "
        f"TRY_CAST(latitude AS DOUBLE), coalesce(crash_type = 'INJURY AND / OR TOW DUE TO CRASH', false), "
        f"coalesce({lenient_int_sql('injuries_fatal')} > 0, false) FROM ({CLEANED_CRASHES}) c").fetchall()
    totals: dict = {}
    for year, x, y, injury, fatal in rows:
        for name in regions.holding(x, y):
            c = totals.setdefault((year, name), [0, 0, 0])
            c[0] += 1
            c[1] += int(injury)
            c[2] += int(fatal)
    want = Counter({(year, name, *c): 1 for (year, name), c in totals.items()})
    got = rows_of_spark(crash_reports.crashes_by_region_and_year_job(spark, folder)
                        .select("year", "region_nam", "crashes", "injury_crashes", "fatal_crashes"))
    assert got == want


@pytest.mark.parametrize("folder_name", FOLDERS)
def test_injury_severity_by_region(spark, data_root, folder_name):
    folder = _folder(data_root, folder_name)
    con = duck(folder)
    regions = regions_of(con)
    want = Counter()
    for severity, x, y in con.sql(
            f"SELECT most_severe_injury, TRY_CAST(longitude AS DOUBLE), TRY_CAST(latitude AS DOUBLE) "
            f"FROM ({CLEANED_CRASHES}) c").fetchall():
        for name in regions.holding(x, y):
            want[(name, severity)] += 1
    got = rows_of_spark(crash_reports.injury_severity_by_region_job(spark, folder))
    assert got == Counter({(*k, n): 1 for k, n in want.items()})
