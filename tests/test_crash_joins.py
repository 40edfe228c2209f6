"""Joins on the crash key shuffle both tables: crash keys are never sent whole to every executor."""

import pytest

from roadlens import session
from roadlens.operators import cleaning
from roadlens.plans import crash_reports
from roadlens.schemas import PEOPLE_KEPT, VEHICLES_KEPT


def _broadcasts(df):
    plan = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [line for line in plan if "BroadcastHashJoin" in line and "crash_record_id" in line]


def _tables(spark, folder):
    # Made-up reports: crash "a" is there twice, "c" is missing, and one row has no crash.
    keys = ["a", "a", "b", "c", None]
    crashes = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "crash_record_id string")
    people, vehicles = (spark.createDataFrame(
        [tuple(k if c == "crash_record_id" else f"{c}{i}" for c in columns) for i, k in enumerate(keys)],
        ", ".join(f"{c} string" for c in columns)) for columns in (PEOPLE_KEPT, VEHICLES_KEPT))
    tables = {"crashes": crashes, "people": people, "vehicles": vehicles}
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    return [spark.read.parquet(f"{folder}/{name}") for name in tables]


def test_cleaning_matches_children_by_a_shuffle(spark, tmp_path):
    crashes, people, vehicles = _tables(spark, tmp_path)
    for cleaned in (cleaning.clean_people(people, crashes), cleaning.clean_vehicles(vehicles, crashes)):
        assert not _broadcasts(cleaned)
        assert sorted(r.crash_record_id for r in cleaned.collect()) == ["a", "a", "b"]


@pytest.mark.parametrize("report, uses_vehicles", [
    (crash_reports.top_vehicle_makes, True), (crash_reports.drivers_by_period_and_age, False),
    (crash_reports.repeat_involvement, False)])
def test_reports_pair_people_with_crashes_by_a_shuffle(spark, tmp_path, monkeypatch, report, uses_vehicles):
    crashes, people, vehicles = _tables(spark, tmp_path)
    crashes = crashes.selectExpr("crash_record_id", "'7' as crash_hour")
    steps, materialize = [], session.materialize
    monkeypatch.setattr(session, "materialize", lambda df: steps.append(df) or materialize(df))
    steps.append(report(crashes, people, *[vehicles] * uses_vehicles))
    assert not [line for df in steps for line in _broadcasts(df)]
