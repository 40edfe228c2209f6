"""Circumstances under which crashes are fatal more often than usual."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import session
from roadlens.functions.casts import lenient_int
from roadlens.plans.inputs import Exports
from roadlens.plans.oracle import CLEANED_CRASHES, lenient_int_sql

CIRCUMSTANCES = ["weather_condition", "lighting_condition", "roadway_surface_cond", "trafficway_type",
                 "traffic_control_device", "posted_speed_limit", "first_crash_type", "prim_contributory_cause"]


def _with_patterns(crashes: DataFrame, common: DataFrame, circumstances: list[str], enough: Column) -> DataFrame:
    """``crashes`` once for each pattern over ``circumstances`` that it matches and that is
    ``enough`` in ``common``, in columns with the prefix ``pattern_``.

    However many crashes there are, few patterns are so frequent: with four circumstances and
    one percent, at most 100 for each of the 16 choices of open ones. So they are broadcast.
    """
    # A null that stands for a missing or rare value, not for an open circumstance, is no pattern.
    fixed = reduce(lambda a, b: a & b, [(F.grouping(c) == 1) | F.col(c).isNotNull() for c in circumstances])
    patterns = common.cube(*circumstances).agg(F.sum("crashes").alias("crashes"), fixed.alias("fixed")).where(
        "fixed").where(enough).select(*[F.col(c).alias(f"pattern_{c}") for c in circumstances])
    matches = reduce(lambda a, b: a & b, [F.col(f"pattern_{c}").isNull() | (F.col(f"pattern_{c}") == F.col(c))
                                          for c in circumstances])
    return crashes.join(F.broadcast(patterns), matches)


def fatal_crash_patterns(cleaned_crashes: DataFrame, percent: int = 1) -> DataFrame:
    """Every combination of circumstances that at least ``percent`` of the crashes share.

    A circumstance that a pattern leaves open is null. ``lift`` is the share of fatal crashes
    in a pattern beside that in all crashes. Values too rare to be in any pattern are dropped
    first, and equal crashes are counted together, so what is combined are few kinds of
    crashes, however many there are. A pattern is only counted if both its halves, the first
    four circumstances and the last, are frequent enough by themselves.
    """
    typed = cleaned_crashes.select(*CIRCUMSTANCES, F.coalesce(lenient_int("injuries_fatal") > 0, F.lit(False)).alias("fatal"))
    kinds = session.materialize(typed.groupBy(*CIRCUMSTANCES).agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if("fatal").alias("fatal_crashes")))
    n, fatal = (v or 0 for v in kinds.agg(F.sum("crashes"), F.sum("fatal_crashes")).first())
    values = kinds.unpivot(["crashes"], CIRCUMSTANCES, "name", "value").where("value is not null").groupBy("name", "value").agg(
        F.sum("crashes").alias("crashes")).where(F.col("crashes") * 100 >= n * percent)
    frequent = {c: [] for c in CIRCUMSTANCES}
    for row in values.collect():  # at most 100 / percent of each circumstance
        frequent[row.name].append(row.value)
    common = session.materialize(kinds.select(
        *[F.when(F.col(c).isin(found), F.col(c)).alias(c) for c, found in frequent.items()],
        "crashes", "fatal_crashes").groupBy(*CIRCUMSTANCES).agg(
        F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes")))
    enough = F.col("crashes") * 100 >= n * percent
    half = len(CIRCUMSTANCES) // 2
    matched = common
    for circumstances in (CIRCUMSTANCES[:half], CIRCUMSTANCES[half:]):
        matched = _with_patterns(matched, common, circumstances, enough)
    patterns = matched.groupBy(*[F.col(f"pattern_{c}").alias(c) for c in CIRCUMSTANCES]).agg(
        F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes"))
    lift = F.col("fatal_crashes") / F.col("crashes") / F.lit(fatal / n) if fatal else F.lit(None).cast("double")
    return patterns.where(enough).where(
        F.coalesce(*CIRCUMSTANCES).isNotNull()).select(*CIRCUMSTANCES, "crashes", "fatal_crashes", lift.alias("lift"))


def fatal_crash_patterns_job(spark: SparkSession, folder: str) -> DataFrame:
    return fatal_crash_patterns(Exports(spark, folder).cleaned_crashes)


_OPEN = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in CIRCUMSTANCES)

FATAL_CRASH_PATTERNS_SQL = f"""
WITH c AS (SELECT *, coalesce({lenient_int_sql('injuries_fatal')} > 0, false) AS fatal FROM ({CLEANED_CRASHES})),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE fatal) AS f FROM c)
SELECT {', '.join(CIRCUMSTANCES)}, count(*) AS crashes, count(*) FILTER (WHERE fatal) AS fatal_crashes,
       CASE WHEN any_value(f) > 0 THEN (count(*) FILTER (WHERE fatal) / count(*)) / (any_value(f) / any_value(n)) END AS lift
FROM c, t GROUP BY CUBE ({', '.join(CIRCUMSTANCES)})
HAVING count(*) * 100 >= any_value(n) AND {_OPEN} AND coalesce({', '.join(CIRCUMSTANCES)}) IS NOT NULL
"""
