"""The crash reports.

Every report reads cleaned tables. Reports that pair people or vehicles with
crash rows aggregate each side per crash key first and multiply the counts,
instead of expanding every pair: the result is the same pair count, but only
per-key counts are shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import session
from roadlens.functions import bands
from roadlens.functions.casts import crash_timestamp, crash_year, lenient_double, lenient_int
from roadlens.operators import cleaning, ranking, reshape, spatial
from roadlens.plans.inputs import CleanZone, Exports
from roadlens.plans.oracle import CLEANED_CRASHES
from roadlens.plans.oracle import CLEANED_CTES as _CTES
from roadlens.plans.oracle import crash_year_sql as _year
from roadlens.plans.oracle import age_band_sql as _band
from roadlens.plans.oracle import fatal_age_band_sql as _fatal_band
from roadlens.plans.oracle import lenient_int_sql as _int
from roadlens.plans.oracle import period_sql as _period
from roadlens.schemas import CRASH_KEY
from roadlens.sources.sinks import FolderTables

NO_INJURY = "NO INJURY / DRIVE AWAY"
INJURY_OR_TOW = "INJURY AND / OR TOW DUE TO CRASH"
UNDETERMINED_CAUSE = "UNABLE TO DETERMINE"
OTHERS = "Others"

# Serving table names and, per table, the column labels written to a database.
SERVING = {
    "crashes_by_year": ("AccidentsByYears", {
        "year": "Year", "total_crashes": "Total accidents",
        "no_injury_crashes": "No injury/Drive by accidents",
        "injury_crashes": "Injury and/or tow due to crash"}),
    "top_vehicle_makes": ("MOST_COMMON_CAR", {
        "make": "MAKE", "frequency": "FREQUENCY", "rank": "RANK",
        "total_crash_make": "TOTAL_CRASH_MAKE"}),
    "drivers_by_period_and_age": ("AGE_PER_DAY", {
        "period_of_day": "PERIOD_OF_DAY", "age_25_35": "25-35", "age_36_60": "36-60",
        "age_60_70": "60-70", "age_70_plus": "70+", "age_under_25": "<25"}),
    "crashes_by_month_and_period": ("NO_ACCIDENTS_PD_M", {
        "crash_month": "CRASH_MONTH", "late_morning": "late morning",
        "night_time": "night time", "total": "TOTAL"}),
    "crashes_by_weekday_and_period": ("NO_ACCIDENTS_PD_DOW", {
        "crash_day_of_week": "CRASH_DAY_OF_WEEK", "late_morning": "late morning",
        "night_time": "night time", "total": "TOTAL"}),
    "fatal_causes_by_age": ("Accidents_by_age_and_cause", {"age_range": "Age range"}),
    "crashes_by_type": ("types", {"crash_type": "type"}),
    "repeat_involvement": ("repeat_involvement", {
        "person_id": "PERSON_ID", "age_range": "AGE_RANGE"}),
}

PERIOD_COLUMNS = {"afternoon": "afternoon", "late morning": "late_morning",
                  "morning": "morning", "night time": "night_time"}
BAND_COLUMNS = {"25-35": "age_25_35", "36-60": "age_36_60", "60-70": "age_60_70",
                "70+": "age_70_plus", "<25": "age_under_25"}


def _cause(c: str = "prim_contributory_cause"):
    return F.trim(F.regexp_replace(F.col(c), r"\.", "_"))


def _crash_rows_per_key(crashes: DataFrame, *cols) -> DataFrame:
    return crashes.groupBy(CRASH_KEY, *cols).agg(F.count(F.lit(1)).alias("crash_rows"))


# ---------------------------------------------------------------- reports


def crashes_by_year(cleaned_crashes: DataFrame) -> DataFrame:
    """Yearly totals, no-injury crashes and injury-or-tow crashes."""
    df = cleaned_crashes.select(crash_year("crash_date").alias("year"), "crash_type")
    return df.groupBy("year").agg(
        F.count(F.lit(1)).alias("total_crashes"),
        F.count_if(F.col("crash_type") == NO_INJURY).alias("no_injury_crashes"),
        F.count_if(F.col("crash_type") == INJURY_OR_TOW).alias("injury_crashes"),
    )


def top_vehicle_makes(cleaned_crashes: DataFrame, cleaned_people: DataFrame,
                      cleaned_vehicles: DataFrame, min_age: int = 18, max_age: int = 65,
                      max_rank: int = 19) -> DataFrame:
    """Makes by crash-vehicle-person pairs with people aged min..max_age.

    Pairs per make = sum over crash keys of crash rows x eligible people x
    that make's vehicles, computed from per-key counts.
    """
    eligible = (cleaned_people.where(lenient_int("age").between(min_age, max_age))
                .groupBy(CRASH_KEY).agg(F.count(F.lit(1)).alias("people")))
    weights = cleaning.match_by_crash(eligible, _crash_rows_per_key(cleaned_crashes)).select(
        CRASH_KEY, (F.col("crash_rows") * F.col("people")).alias("weight"))
    makes = (cleaned_vehicles.where(F.col("make") != "UNKNOWN")
             .groupBy(CRASH_KEY, "make").agg(F.count(F.lit(1)).alias("vehicles")))
    per_make = session.materialize(cleaning.match_by_crash(makes, weights).groupBy("make").agg(
        F.sum(F.col("vehicles") * F.col("weight")).alias("total_crash_make")))
    total = per_make.agg(F.sum("total_crash_make")).first()[0]
    top = ranking.top_k_over_all(per_make, "total_crash_make", max_rank).withColumn(
        "frequency", reshape.share("total_crash_make", F.lit(total)))
    return top.select("make", "frequency", "rank", "total_crash_make")


def drivers_by_period_and_age(cleaned_crashes: DataFrame, cleaned_people: DataFrame) -> DataFrame:
    """Driver-crash pairs by period of day (rows) and driver age band (columns);
    a period and band that never meet give a null cell."""
    periods = _crash_rows_per_key(
        cleaned_crashes.select(CRASH_KEY, bands.period_of_day(lenient_int("crash_hour"))
                               .alias("period_of_day")), "period_of_day")
    drivers = (cleaned_people.where(F.col("person_type") == "DRIVER")
               .select(CRASH_KEY, lenient_int("age").alias("age")).where(F.col("age") > 0)
               .groupBy(CRASH_KEY, bands.age_band("age").alias("band"))
               .agg(F.count(F.lit(1)).alias("drivers")))
    pairs = (cleaning.match_by_crash(drivers, periods).groupBy("period_of_day", "band")
             .agg(F.sum(F.col("crash_rows") * F.col("drivers")).alias("n")))
    wide = reshape.pivot_counts(pairs, "period_of_day", "band", sorted(BAND_COLUMNS),
                                names=BAND_COLUMNS)
    return wide.select("period_of_day", *[BAND_COLUMNS[b] for b in sorted(BAND_COLUMNS)])


def _crashes_by_key_and_period(cleaned_crashes: DataFrame, key: str) -> DataFrame:
    df = cleaned_crashes.select(lenient_int(key).alias(key),
                                bands.period_of_day(lenient_int("crash_hour")).alias("period"))
    counts = df.groupBy(key, "period").agg(F.count(key).alias("n"))
    wide = reshape.pivot_counts(counts, key, "period", bands.PERIOD_LABELS,
                                names=PERIOD_COLUMNS, fill=0)
    cols = [PERIOD_COLUMNS[p] for p in bands.PERIOD_LABELS]
    return reshape.row_total(wide.select(key, *cols), cols).orderBy(F.col(key).asc_nulls_first())


def crashes_by_month_and_period(cleaned_crashes: DataFrame) -> DataFrame:
    """Crashes per month (rows) and period of day (columns), with a row total."""
    return _crashes_by_key_and_period(cleaned_crashes, "crash_month")


def crashes_by_weekday_and_period(cleaned_crashes: DataFrame) -> DataFrame:
    """Crashes per day of week (rows) and period of day (columns), with a row total."""
    return _crashes_by_key_and_period(cleaned_crashes, "crash_day_of_week")


def fatal_cause_counts(cleaned_crashes: DataFrame, cleaned_people: DataFrame,
                       year: int) -> DataFrame:
    """Pairs of a fatal crash row of ``year`` and a person, by band and cause."""
    fatal = (cleaned_crashes
             .select(CRASH_KEY, crash_year("crash_date").alias("year"),
                     lenient_int("injuries_fatal").alias("fatal"), _cause().alias("cause"))
             .where((F.col("year") == year) & (F.col("fatal") > 0)))
    crash_side = _crash_rows_per_key(fatal, "cause")
    person_side = (cleaned_people.groupBy(
        CRASH_KEY, bands.fatal_age_band(lenient_int("age")).alias("age_range"))
        .agg(F.count(F.lit(1)).alias("people")))
    return (crash_side.join(person_side, CRASH_KEY)
            .groupBy("age_range", "cause")
            .agg(F.sum(F.col("crash_rows") * F.col("people")).alias("n")))


def _column_names(causes: list[str]) -> list[str]:
    """A column name for each cause. Spark ignores case in names, so a cause that differs
    from an earlier one only in case gets a number."""
    names: list[str] = []
    for cause in causes:
        taken = {n.lower() for n in names}
        name, number = cause, 1
        while name.lower() in taken:
            number += 1
            name = f"{cause} ({number})"
        names.append(name)
    return names


def fatal_causes_by_age(cleaned_crashes: DataFrame, cleaned_people: DataFrame,
                        as_of: dt.date, top_k: int = 5) -> tuple[DataFrame, DataFrame]:
    """The previous year's fatal-crash cause mix per age band.

    Returns ``(long, wide)``: long rows ``(age_range, cause, percent)``, and the
    wide table with one column per kept cause, sorted, then ``Others``. Causes
    kept are those ranked 1..top_k in any band, the undetermined sentinel taking
    a rank but never a column. Percentages are of the band's pairs with a known
    cause other than the sentinel.
    """
    counts = session.materialize(fatal_cause_counts(cleaned_crashes, cleaned_people,
                                                    as_of.year - 1))
    named = counts.where(F.col("cause").isNotNull())
    top = ranking.top_k_with_ties(named, [F.col("n").desc()], top_k,
                                  partition_by=["age_range"])
    # At most top_k ranks per band and five bands, each rank holding the
    # causes tied at it: a small list, bounded by the distinct causes.
    kept = sorted(r["cause"] for r in top.where(F.col("cause") != UNDETERMINED_CAUSE)
                  .select("cause").distinct().collect())
    known = F.when(F.col("cause").isNotNull() & (F.col("cause") != UNDETERMINED_CAUSE),
                   F.col("n"))
    per_band = counts.groupBy("age_range").agg(
        F.coalesce(F.sum(known), F.lit(0)).alias("_t"),
        *[F.coalesce(F.sum(F.when(F.col("cause") == c, F.col("n"))), F.lit(0)).alias(f"_k{i}")
          for i, c in enumerate(kept)])
    kept_sum = F.lit(0)
    for i in range(len(kept)):
        kept_sum = kept_sum + F.col(f"_k{i}")

    def percent(count):
        return F.try_divide((F.lit(100) * count).cast("double"), F.col("_t").cast("double"))

    shares = [*[percent(F.col(f"_k{i}")) for i in range(len(kept))], percent(F.col("_t") - kept_sum)]
    causes = kept + [OTHERS]
    wide = per_band.select("age_range", *[p.alias(c) for p, c in zip(shares, _column_names(causes))])
    long = per_band.select("age_range", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cause"), p.alias("percent")) for p, c in zip(shares, causes)])))
    return long, wide


def crashes_by_type(cleaned_crashes: DataFrame) -> DataFrame:
    """Crashes per non-null crash type."""
    return (cleaned_crashes.where(F.col("crash_type").isNotNull())
            .groupBy("crash_type").agg(F.count(F.lit(1)).alias("count")))


def repeat_involvement(cleaned_crashes: DataFrame, cleaned_people: DataFrame) -> DataFrame:
    """Per person and age band: crash pairs, beside the band's mean; only bands
    whose mean exceeds one, with all their members."""
    persons = (cleaned_people.select("person_id", CRASH_KEY, lenient_int("age").alias("age"))
               .where(F.col("age") > 0)
               .select("person_id", CRASH_KEY, bands.age_band("age").alias("age_range")))
    pairs = session.materialize(cleaning.match_by_crash(persons, _crash_rows_per_key(cleaned_crashes))
                                .groupBy("person_id", "age_range")
                                .agg(F.sum("crash_rows").alias("num_accidents")))
    # One row per age band: bounded by the band table, safe to broadcast.
    band_means = (pairs.groupBy("age_range")
                  .agg(F.avg("num_accidents").alias("avg_num_accidents"))
                  .where(F.col("avg_num_accidents") > 1))
    return pairs.join(F.broadcast(band_means), "age_range").select(
        "person_id", "age_range", "num_accidents", "avg_num_accidents")


def make_frequency_profile(vehicles: DataFrame, broadcast_limit: int = 100_000) -> DataFrame:
    """Every vehicle row with its make's row count, the table total, the make's
    share and its dense rank by ascending frequency (null makes form a group).

    Per-make figures are aggregated, written to the checkpoint folder and
    joined back; they are broadcast when the number of makes is within
    ``broadcast_limit``, else joined by a shuffle, where adaptive execution
    splits a make holding a large share of rows.
    """
    per_make = vehicles.groupBy("make").agg(F.count(F.lit(1)).alias("make_count"))
    per_make = session.materialize(per_make.withColumnRenamed("make", "_make"))
    total = per_make.agg(F.coalesce(F.sum("make_count"), F.lit(0))).first()[0]
    stats = ranking.dense_rank_over_all(per_make, "make_count", "freq_rank").withColumn(
        "total", F.lit(total).cast("long")).withColumn("frequency", reshape.share("make_count", "total"))
    if per_make.count() <= broadcast_limit:
        stats = F.broadcast(stats)
    joined = vehicles.select("crash_unit_id", "make").join(
        stats, F.col("make").eqNullSafe(F.col("_make")))
    return joined.select("crash_unit_id", "make", "make_count", "total", "frequency",
                         F.col("freq_rank").cast("int"))


def cause_mix_by_year(cleaned_crashes: DataFrame) -> DataFrame:
    """Crashes per year and primary cause, with the cause's share of its year."""
    counts = (cleaned_crashes.select(crash_year("crash_date").alias("year"),
                                     _cause().alias("cause"))
              .groupBy("year", "cause").agg(F.count(F.lit(1)).alias("crashes")))
    year_total = F.sum("crashes").over(Window.partitionBy("year"))
    return counts.withColumn("share", reshape.share(F.col("crashes"), year_total))


def crashes_by_hour_and_weekday(cleaned_crashes: DataFrame) -> DataFrame:
    """Crashes per (day of week, hour of day), a long-form heat map."""
    return (cleaned_crashes.select(lenient_int("crash_day_of_week").alias("crash_day_of_week"),
                                   lenient_int("crash_hour").alias("crash_hour"))
            .groupBy("crash_day_of_week", "crash_hour")
            .agg(F.count(F.lit(1)).alias("crashes")))


def people_by_age_band(cleaned_people: DataFrame) -> DataFrame:
    """People per person type and age band; null and non-positive ages left out."""
    return (cleaned_people.select("person_type", lenient_int("age").alias("age"))
            .where(F.col("age") > 0)
            .groupBy("person_type", bands.age_band("age").alias("age_range"))
            .agg(F.count(F.lit(1)).alias("people")))


def typed_crashes(cleaned_crashes: DataFrame) -> DataFrame:
    """The crash columns the reports use, cast once by name."""
    ts = crash_timestamp("crash_date")
    return cleaned_crashes.select(
        CRASH_KEY, ts.alias("crash_ts"), F.year(ts).alias("crash_year"),
        lenient_int("crash_hour").alias("crash_hour"),
        lenient_int("crash_month").alias("crash_month"),
        lenient_int("crash_day_of_week").alias("crash_day_of_week"),
        "crash_type", lenient_int("injuries_fatal").alias("injuries_fatal"),
        "prim_contributory_cause",
        lenient_double("latitude").alias("latitude"),
        lenient_double("longitude").alias("longitude"))


def _valid_point(lon: str, lat: str):
    return (F.col(lon).isNotNull() & F.col(lat).isNotNull()
            & ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat)))


def crashes_by_region_and_year(cleaned_crashes: DataFrame, regions: DataFrame) -> DataFrame:
    """Crashes, injury crashes and fatal crashes per year and planning region;
    a crash on a shared border counts in both regions."""
    points = (cleaned_crashes.select(
        crash_year("crash_date").alias("year"),
        lenient_double("longitude").alias("lon"), lenient_double("latitude").alias("lat"),
        (F.col("crash_type") == INJURY_OR_TOW).alias("injury"),
        (lenient_int("injuries_fatal") > 0).alias("fatal"))
        .where(_valid_point("lon", "lat")))
    located = spatial.locate(points, spatial.cover_regions(regions), "lon", "lat")
    return located.groupBy("year", "region_nam").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count_if(F.coalesce(F.col("injury"), F.lit(False))).alias("injury_crashes"),
        F.count_if(F.coalesce(F.col("fatal"), F.lit(False))).alias("fatal_crashes"))


def injury_severity_by_region(cleaned_crashes: DataFrame, regions: DataFrame) -> DataFrame:
    """Crashes per planning region and most severe injury class (a missing
    class is its own group); a crash on a shared border counts in both regions."""
    points = (cleaned_crashes.select(
        "most_severe_injury",
        lenient_double("longitude").alias("lon"), lenient_double("latitude").alias("lat"))
        .where(_valid_point("lon", "lat")))
    located = spatial.locate(points, spatial.cover_regions(regions), "lon", "lat")
    return located.groupBy("region_nam", "most_severe_injury").agg(
        F.count(F.lit(1)).alias("crashes"))


# Usable model years start here; 1900 stands for an unknown year in the export.
FIRST_MODEL_YEAR = 1901


def vehicle_age_at_crash(vehicles: DataFrame, cleaned_crashes: DataFrame) -> DataFrame:
    """Vehicles of surviving crashes per make and age at crash, in whole years.

    Age is the crash year minus the model year. A model year is usable from
    ``FIRST_MODEL_YEAR`` to one year after the crash (next year's models are
    sold early and count as age 0); placeholders such as 9999 fall outside.
    Vehicles without a make or a usable model year are left out. The crash
    year comes from the vehicle row itself, so only crash keys are joined.
    """
    kept = cleaning.clean_vehicle_rows(vehicles, cleaned_crashes)
    aged = kept.select("make", lenient_int("vehicle_year").alias("model_year"),
                       crash_year("crash_date").alias("crash_year"))
    usable = aged.where(F.col("model_year").between(F.lit(FIRST_MODEL_YEAR),
                                                    F.col("crash_year") + 1))
    return usable.groupBy(
        "make", F.greatest(F.col("crash_year") - F.col("model_year"), F.lit(0)).alias("age_years")
    ).agg(F.count(F.lit(1)).alias("vehicles"))


def default_as_of(cleaned_crashes: DataFrame) -> dt.date:
    """January 1st after the latest crash year, so the previous calendar year
    is the last year with data."""
    latest = cleaned_crashes.agg(F.max(crash_year("crash_date")).alias("y")).first()["y"]
    return dt.date((latest or dt.date.today().year - 1) + 1, 1, 1)


# ---------------------------------------------------------------- publishing


def publish(store, report: str, df: DataFrame) -> None:
    """Replace the report's serving table; databases get the report's labels."""
    table, labels = SERVING[report]
    if not isinstance(store, FolderTables):
        df = reshape.rename(df, labels)
    store.replace(table, df)


def _served(spark: SparkSession, report: str, df: DataFrame) -> DataFrame:
    store = FolderTables(session.run_dir(spark, report))
    publish(store, report, df)
    return store.read(spark, SERVING[report][0])


# ---------------------------------------------------------------- jobs


def crashes_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return _served(spark, "crashes_by_year", crashes_by_year(Exports(spark, folder).cleaned_crashes))


def top_vehicle_makes_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return _served(spark, "top_vehicle_makes", top_vehicle_makes(
        ex.cleaned_crashes, ex.unmatched_people, ex.unmatched_vehicles))


def drivers_by_period_and_age_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return _served(spark, "drivers_by_period_and_age",
                   drivers_by_period_and_age(ex.cleaned_crashes, ex.unmatched_people))


def crashes_by_month_and_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return _served(spark, "crashes_by_month_and_period",
                   crashes_by_month_and_period(Exports(spark, folder).cleaned_crashes)
                   ).orderBy(F.asc_nulls_first("crash_month"))


def crashes_by_weekday_and_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return _served(spark, "crashes_by_weekday_and_period",
                   crashes_by_weekday_and_period(Exports(spark, folder).cleaned_crashes)
                   ).orderBy(F.asc_nulls_first("crash_day_of_week"))


def fatal_causes_by_age_job(spark: SparkSession, folder: str,
                            as_of: dt.date | None = None) -> DataFrame:
    ex = Exports(spark, folder)
    as_of = as_of or default_as_of(ex.cleaned_crashes)
    long, wide = fatal_causes_by_age(ex.cleaned_crashes, ex.unmatched_people, as_of)
    store = FolderTables(session.run_dir(spark, "fatal_causes_by_age"))
    publish(store, "fatal_causes_by_age", wide)
    served = store.read(spark, SERVING["fatal_causes_by_age"][0])
    causes = [c for c in served.columns if c != "age_range"]
    if not causes:
        return long
    return served.unpivot("age_range", [F.col(f"`{c}`") for c in causes], "cause", "percent")


def crashes_by_type_job(spark: SparkSession, folder: str) -> DataFrame:
    return _served(spark, "crashes_by_type", crashes_by_type(Exports(spark, folder).cleaned_crashes))


def repeat_involvement_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return repeat_involvement(ex.cleaned_crashes, ex.unmatched_people)


def make_frequency_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return make_frequency_profile(Exports(spark, folder).vehicles)


def cause_mix_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return cause_mix_by_year(Exports(spark, folder).cleaned_crashes)


def crashes_by_hour_and_weekday_job(spark: SparkSession, folder: str) -> DataFrame:
    return crashes_by_hour_and_weekday(Exports(spark, folder).cleaned_crashes)


def people_by_age_band_job(spark: SparkSession, folder: str) -> DataFrame:
    return people_by_age_band(Exports(spark, folder).cleaned_people)


def vehicle_age_at_crash_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return vehicle_age_at_crash(ex.vehicles, ex.cleaned_crashes)


def injury_severity_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return injury_severity_by_region(ex.cleaned_crashes, ex.regions)


def crashes_by_region_and_year_job(spark: SparkSession, folder: str) -> DataFrame:
    ex = Exports(spark, folder)
    return crashes_by_region_and_year(ex.cleaned_crashes, ex.regions)


def run_crash_reports(spark: SparkSession, zone: CleanZone, store,
                      as_of: dt.date | None = None) -> DataFrame:
    """Produce all eight crash reports from one cleaned zone into ``store``;
    returns ``(report, serving_table, rows)`` for each."""
    cc, people, vehicles = zone.cleaned_crashes, zone.cleaned_people, zone.cleaned_vehicles
    as_of = as_of or default_as_of(cc)
    reports = {
        "crashes_by_year": crashes_by_year(cc),
        "top_vehicle_makes": top_vehicle_makes(cc, people, vehicles),
        "drivers_by_period_and_age": drivers_by_period_and_age(cc, people),
        "crashes_by_month_and_period": crashes_by_month_and_period(cc),
        "crashes_by_weekday_and_period": crashes_by_weekday_and_period(cc),
        "fatal_causes_by_age": fatal_causes_by_age(cc, people, as_of)[1],
        "crashes_by_type": crashes_by_type(cc),
        "repeat_involvement": repeat_involvement(cc, people),
    }
    rows = []
    for name, df in reports.items():
        publish(store, name, df)
        table = SERVING[name][0]
        rows.append((name, table, store.read(spark, table).count()))
    return spark.createDataFrame(rows, "report string, serving_table string, rows bigint")


# ---------------------------------------------------------------- reference SQL


CRASHES_BY_YEAR_SQL = f"""
WITH {_CTES}
SELECT {_year('crash_date')} AS year, count(*) AS total_crashes,
       count(*) FILTER (WHERE crash_type = '{NO_INJURY}') AS no_injury_crashes,
       count(*) FILTER (WHERE crash_type = '{INJURY_OR_TOW}') AS injury_crashes
FROM cc GROUP BY 1
"""

TOP_VEHICLE_MAKES_SQL = f"""
WITH {_CTES},
pairs AS (
  SELECT v.make FROM cc JOIN cv v ON cc.crash_record_id = v.crash_record_id
  JOIN cp p ON cc.crash_record_id = p.crash_record_id
  WHERE {_int('p.age')} BETWEEN 18 AND 65 AND v.make <> 'UNKNOWN'),
m AS (SELECT make, count(*) AS total_crash_make FROM pairs GROUP BY make),
r AS (SELECT make, total_crash_make,
        CAST(total_crash_make AS DOUBLE) / CAST(sum(total_crash_make) OVER () AS DOUBLE) AS frequency,
        dense_rank() OVER (ORDER BY total_crash_make DESC) AS rank FROM m)
SELECT make, frequency, CAST(rank AS INTEGER) AS rank, total_crash_make FROM r WHERE rank <= 19
"""

DRIVERS_BY_PERIOD_AND_AGE_SQL = f"""
WITH {_CTES},
pairs AS (
  SELECT {_period(_int('cc.crash_hour'))} AS period_of_day, {_band(_int('p.age'))} AS band
  FROM cc JOIN cp p ON cc.crash_record_id = p.crash_record_id
  WHERE p.person_type = 'DRIVER' AND {_int('p.age')} > 0)
SELECT period_of_day,
  NULLIF(count(*) FILTER (WHERE band = '25-35'), 0) AS age_25_35,
  NULLIF(count(*) FILTER (WHERE band = '36-60'), 0) AS age_36_60,
  NULLIF(count(*) FILTER (WHERE band = '60-70'), 0) AS age_60_70,
  NULLIF(count(*) FILTER (WHERE band = '70+'), 0) AS age_70_plus,
  NULLIF(count(*) FILTER (WHERE band = '<25'), 0) AS age_under_25
FROM pairs GROUP BY period_of_day
"""


def _by_key_and_period_sql(key: str) -> str:
    return f"""
WITH {_CTES},
b AS (SELECT {_int(key)} AS {key}, {_period(_int('crash_hour'))} AS period FROM cc)
SELECT {key},
  count({key}) FILTER (WHERE period = 'afternoon') AS afternoon,
  count({key}) FILTER (WHERE period = 'late morning') AS late_morning,
  count({key}) FILTER (WHERE period = 'morning') AS morning,
  count({key}) FILTER (WHERE period = 'night time') AS night_time,
  count({key}) AS total
FROM b GROUP BY {key} ORDER BY {key} NULLS FIRST
"""


CRASHES_BY_MONTH_AND_PERIOD_SQL = _by_key_and_period_sql("crash_month")
CRASHES_BY_WEEKDAY_AND_PERIOD_SQL = _by_key_and_period_sql("crash_day_of_week")

# The previous calendar year is taken as the latest year with crash data.
FATAL_CAUSES_BY_AGE_SQL = f"""
WITH {_CTES},
y AS (SELECT max({_year('crash_date')}) AS y FROM cc),
pairs AS (
  SELECT {_fatal_band(_int('p.age'))} AS age_range,
         trim(replace(cc.prim_contributory_cause, '.', '_')) AS cause
  FROM cc JOIN cp p ON cc.crash_record_id = p.crash_record_id
  WHERE {_year('cc.crash_date')} = (SELECT y FROM y) AND {_int('cc.injuries_fatal')} > 0),
counts AS (SELECT age_range, cause, count(*) AS n FROM pairs WHERE cause IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY age_range ORDER BY n DESC) AS r FROM counts),
k AS (SELECT DISTINCT cause FROM ranked WHERE r <= 5 AND cause <> '{UNDETERMINED_CAUSE}'),
bands AS (SELECT DISTINCT age_range FROM pairs),
t AS (SELECT b.age_range,
        coalesce(sum(c.n) FILTER (WHERE c.cause <> '{UNDETERMINED_CAUSE}'), 0) AS t
      FROM bands b LEFT JOIN counts c ON c.age_range = b.age_range GROUP BY 1),
cells AS (SELECT b.age_range, k.cause, coalesce(c.n, 0) AS n
          FROM bands b CROSS JOIN k
          LEFT JOIN counts c ON c.age_range = b.age_range AND c.cause = k.cause),
kept AS (SELECT age_range, sum(n) AS kn FROM cells GROUP BY 1)
SELECT cells.age_range, cells.cause,
       CASE WHEN t.t = 0 THEN NULL ELSE CAST(100 * cells.n AS DOUBLE) / CAST(t.t AS DOUBLE) END AS percent
FROM cells JOIN t ON cells.age_range = t.age_range
UNION ALL
SELECT t.age_range, '{OTHERS}',
       CASE WHEN t.t = 0 THEN NULL
            ELSE CAST(100 * (t.t - coalesce(kept.kn, 0)) AS DOUBLE) / CAST(t.t AS DOUBLE) END
FROM t LEFT JOIN kept ON kept.age_range = t.age_range
"""

CRASHES_BY_TYPE_SQL = f"""
WITH {_CTES}
SELECT crash_type, count(*) AS count FROM cc WHERE crash_type IS NOT NULL GROUP BY 1
"""

REPEAT_INVOLVEMENT_SQL = f"""
WITH {_CTES},
pairs AS (SELECT p.person_id, {_band(_int('p.age'))} AS age_range
          FROM cp p JOIN cc ON cc.crash_record_id = p.crash_record_id WHERE {_int('p.age')} > 0),
n AS (SELECT person_id, age_range, count(*) AS num_accidents FROM pairs GROUP BY 1, 2),
a AS (SELECT *, avg(num_accidents) OVER (PARTITION BY age_range) AS avg_num_accidents FROM n)
SELECT person_id, age_range, num_accidents, avg_num_accidents FROM a WHERE avg_num_accidents > 1
"""

MAKE_FREQUENCY_PROFILE_SQL = """
WITH v AS (SELECT crash_unit_id, NULLIF(trim(make), '') AS make FROM vehicles),
m AS (SELECT make, count(*) AS make_count FROM v GROUP BY make),
s AS (SELECT make, make_count, sum(make_count) OVER () AS total,
             dense_rank() OVER (ORDER BY make_count) AS freq_rank FROM m)
SELECT v.crash_unit_id, v.make, s.make_count, CAST(s.total AS BIGINT) AS total,
       CAST(s.make_count AS DOUBLE) / CAST(s.total AS DOUBLE) AS frequency,
       CAST(s.freq_rank AS INTEGER) AS freq_rank
FROM v JOIN s ON v.make IS NOT DISTINCT FROM s.make
"""

CAUSE_MIX_BY_YEAR_SQL = f"""
WITH {_CTES},
c AS (SELECT {_year('crash_date')} AS year, trim(replace(prim_contributory_cause, '.', '_')) AS cause,
             count(*) AS crashes FROM cc GROUP BY 1, 2)
SELECT year, cause, crashes,
       CAST(crashes AS DOUBLE) / CAST(sum(crashes) OVER (PARTITION BY year) AS DOUBLE) AS share FROM c
"""

CRASHES_BY_HOUR_AND_WEEKDAY_SQL = f"""
WITH {_CTES}
SELECT {_int('crash_day_of_week')} AS crash_day_of_week, {_int('crash_hour')} AS crash_hour,
       count(*) AS crashes FROM cc GROUP BY 1, 2
"""

PEOPLE_BY_AGE_BAND_SQL = f"""
WITH {_CTES}
SELECT person_type, {_band(_int('age'))} AS age_range, count(*) AS people
FROM cp WHERE {_int('age')} > 0 GROUP BY 1, 2
"""

TYPED_CRASHES_SQL = f"""
WITH {_CTES}
SELECT crash_record_id, try_strptime(crash_date, '%m/%d/%Y %I:%M:%S %p') AS crash_ts,
       {_year('crash_date')} AS crash_year, {_int('crash_hour')} AS crash_hour,
       {_int('crash_month')} AS crash_month, {_int('crash_day_of_week')} AS crash_day_of_week,
       crash_type, {_int('injuries_fatal')} AS injuries_fatal, prim_contributory_cause,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
FROM cc
"""

VEHICLE_AGE_AT_CRASH_SQL = f"""
WITH cc AS ({CLEANED_CRASHES}),
v AS (SELECT NULLIF(trim(make), '') AS make,
             {_int("NULLIF(trim(vehicle_year), '')")} AS model_year,
             {_year("NULLIF(trim(crash_date), '')")} AS crash_year
      FROM vehicles WHERE NULLIF(trim(make), '') IS NOT NULL
        AND NULLIF(trim(crash_record_id), '') IN (SELECT crash_record_id FROM cc))
SELECT make, greatest(crash_year - model_year, 0) AS age_years, count(*) AS vehicles FROM v
WHERE model_year BETWEEN {FIRST_MODEL_YEAR} AND crash_year + 1 GROUP BY 1, 2
"""
