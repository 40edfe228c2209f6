"""Cleaning the crash, person and vehicle exports.

Crashes with more than ``max_nulls`` null fields are dropped, the case number
is removed, and children are kept only when their crash survived. Children are
matched with a left-semi join, so a crash key present several times never
multiplies a person or vehicle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schemas import CASE_NUMBER, CRASH_KEY, PEOPLE_KEPT, VEHICLES_KEPT

MAX_NULLS = 5


def null_count(columns: list[str]) -> Column:
    """Number of null values among ``columns`` of a row."""
    return reduce(lambda a, b: a + b,
                  [F.col(f"`{c}`").isNull().cast("int") for c in columns], F.lit(0))


def null_budget_filter(df: DataFrame, max_nulls: int = MAX_NULLS) -> DataFrame:
    """Keep rows with at most ``max_nulls`` nulls over all their columns."""
    return df.where(null_count(df.columns) <= max_nulls)


def clean_crashes(crashes: DataFrame, max_nulls: int = MAX_NULLS) -> DataFrame:
    """Landed crashes -> cleaned crashes: null budget, then drop the case number."""
    return null_budget_filter(crashes, max_nulls).drop(CASE_NUMBER)


def crash_keys(crashes: DataFrame) -> DataFrame:
    """The crash keys of a crash table (one column, may repeat)."""
    return crashes.select(CRASH_KEY)


def match_by_crash(rows: DataFrame, crashes: DataFrame, how: str = "inner") -> DataFrame:
    """Join two tables on the crash key by a shuffle of both.

    A table of crash keys grows with the crashes. Spark guesses its size from compressed files
    of many columns, far too low, and would send it whole through the driver to every executor.
    """
    return rows.join(crashes.hint("merge"), CRASH_KEY, how)


def clean_people(people: DataFrame, cleaned_crashes: DataFrame) -> DataFrame:
    """People of surviving crashes, with the seven columns the reports use."""
    return match_by_crash(people, crash_keys(cleaned_crashes), "left_semi").select(*PEOPLE_KEPT)


def clean_vehicle_rows(vehicles: DataFrame, cleaned_crashes: DataFrame) -> DataFrame:
    """Vehicles of surviving crashes that name a make, every column kept."""
    return match_by_crash(vehicles.where(F.col("make").isNotNull()), crash_keys(cleaned_crashes), "left_semi")


def clean_vehicles(vehicles: DataFrame, cleaned_crashes: DataFrame) -> DataFrame:
    """Vehicles of surviving crashes that name a make, with four columns."""
    return clean_vehicle_rows(vehicles, cleaned_crashes).select(*VEHICLES_KEPT)
