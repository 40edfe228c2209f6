"""Reports that pair people or vehicles with crashes read the wide crash table once."""

import pytest

from roadlens import session
from roadlens.plans import crash_reports
from roadlens.sources.sinks import FolderTables


def _crash_scans(df):
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return sum("Relation [" in line and "posted_speed_limit" in line for line in plan)


@pytest.mark.parametrize("job", [
    crash_reports.top_vehicle_makes_job, crash_reports.drivers_by_period_and_age_job,
    crash_reports.repeat_involvement_job, crash_reports.fatal_causes_by_age_job])
def test_each_step_of_a_report_reads_crashes_once_in_all(spark, sf001, monkeypatch, job):
    scans, materialize, replace = [], session.materialize, FolderTables.replace

    def noted(df):
        scans.append(_crash_scans(df))
        return materialize(df)

    def noted_table(store, name, df):
        scans.append(_crash_scans(df))
        replace(store, name, df)

    monkeypatch.setattr(session, "materialize", noted)
    monkeypatch.setattr(FolderTables, "replace", noted_table)
    job(spark, sf001)
    assert sum(scans) == 1
