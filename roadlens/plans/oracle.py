"""Shared DuckDB SQL fragments for the reference SQL of the batch jobs.

Each job's reference SQL states the job's result over the raw tables,
registered as views under their table names, independently of the Spark
code. The fragments below restate the shared input rules: landing
normalisation, the null budget, lenient integers and dates.
"""

from __future__ import annotations

from roadlens.functions.casts import FEED_ZONE
from roadlens.schemas import CASE_NUMBER, CRASH_COLUMNS, PEOPLE_KEPT


def lenient_int_sql(x: str) -> str:
    """Lenient integer of text ``x`` in DuckDB SQL."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST(CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN '0' "
            f"ELSE regexp_extract({t}, '^[+-]?[0-9]*', 0) END AS INTEGER) END)")


def local_hour_sql(instant: str) -> str:
    """Wall-clock hour of an instant in the city."""
    return f"CAST(hour(timezone('{FEED_ZONE}', {instant})) AS INTEGER)"


def crash_year_sql(x: str) -> str:
    return f"CAST(year(try_strptime({x}, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER)"


def _landed(cols: list[str], table: str) -> str:
    return "SELECT " + ", ".join(f"NULLIF(trim({c}), '') AS {c}" for c in cols) + f" FROM {table}"


LANDED_CRASHES = _landed(CRASH_COLUMNS, "crashes")

_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in CRASH_COLUMNS)

CLEANED_CRASHES = (
    "SELECT " + ", ".join(c for c in CRASH_COLUMNS if c != CASE_NUMBER)
    + f" FROM ({LANDED_CRASHES}) lc WHERE {_NULLS} <= 5")

CLEANED_PEOPLE = (
    "SELECT " + ", ".join(f"NULLIF(trim(p.{c}), '') AS {c}" for c in PEOPLE_KEPT)
    + " FROM people p WHERE NULLIF(trim(p.crash_record_id), '') IN "
    "(SELECT crash_record_id FROM cc)")

CLEANED_VEHICLES = (
    "SELECT NULLIF(trim(v.crash_record_id), '') AS crash_record_id, NULLIF(trim(v.make), '') AS make, "
    "NULLIF(trim(v.model), '') AS model, v.vehicle_id FROM vehicles v "
    "WHERE NULLIF(trim(v.make), '') IS NOT NULL AND NULLIF(trim(v.crash_record_id), '') IN "
    "(SELECT crash_record_id FROM cc)")

# WITH-clause entries: cc (cleaned crashes), cp (cleaned people), cv (cleaned vehicles).
CLEANED_CTES = f"cc AS ({CLEANED_CRASHES}), cp AS ({CLEANED_PEOPLE}), cv AS ({CLEANED_VEHICLES})"


def period_sql(hour: str) -> str:
    """Period of day of an integer hour expression."""
    return (f"(CASE WHEN {hour} BETWEEN 5 AND 9 THEN 'morning' "
            f"WHEN {hour} BETWEEN 10 AND 13 THEN 'late morning' "
            f"WHEN {hour} BETWEEN 14 AND 19 THEN 'afternoon' ELSE 'night time' END)")


def age_band_sql(age: str) -> str:
    """Age band of a positive integer age expression."""
    return (f"(CASE WHEN {age} BETWEEN 1 AND 25 THEN '<25' WHEN {age} BETWEEN 26 AND 35 THEN '25-35' "
            f"WHEN {age} BETWEEN 36 AND 60 THEN '36-60' WHEN {age} BETWEEN 61 AND 70 THEN '60-70' "
            f"WHEN {age} > 70 THEN '70+' END)")


def fatal_age_band_sql(age: str) -> str:
    """Age band of the fatal-cause report."""
    return (f"(CASE WHEN {age} BETWEEN 0 AND 20 THEN '<21' WHEN {age} BETWEEN 21 AND 25 THEN '21-25' "
            f"WHEN {age} BETWEEN 26 AND 35 THEN '26-35' WHEN {age} BETWEEN 36 AND 65 THEN '36-65' "
            f"ELSE '60+' END)")


def congestion_level_sql(traffic: str) -> str:
    """Congestion level of an integer traffic expression."""
    return (f"(CASE WHEN {traffic} = -1 THEN 'UNKNOWN' WHEN {traffic} = 0 THEN 'NO_TRAFFIC' "
            f"WHEN {traffic} BETWEEN 1 AND 10 THEN 'HIGH_CONGESTION' "
            f"WHEN {traffic} BETWEEN 11 AND 15 THEN 'MODERATE_CONGESTION' "
            f"WHEN {traffic} BETWEEN 16 AND 25 THEN 'MILD_CONGESTION' "
            f"WHEN {traffic} BETWEEN 26 AND 35 THEN 'BASIC_UNBLOCKED' "
            f"WHEN {traffic} > 35 THEN 'UNBLOCKED' ELSE 'NO_VALUE' END)")
