"""Congestion metrics over decoded segment readings.

Every function here accepts a batch or a streaming DataFrame of topic records,
so the same plan serves replayed topics, tests and live streams. Readings are
windowed by their record time into 10-second windows starting every 8
seconds (a record falls in one or two windows), level 'UNKNOWN' is dropped
before aggregating so it never reaches the state store, and region lookups
find each reading's start point in a grid that covers the regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens import session
from roadlens.functions import bands
from roadlens.functions.casts import lenient_double, lenient_int, local_hour
from roadlens.functions.json_fields import select_object_fields
from roadlens.operators import spatial
from roadlens.operators.spatial import RegionCover
from roadlens.operators.prefix import prior_max
from roadlens.plans.oracle import congestion_level_sql, lenient_int_sql, local_hour_sql
from roadlens.schemas import SEGMENT_DOUBLE_FIELDS, SEGMENT_FIELDS, SEGMENT_TEXT_FIELDS
from roadlens.sources import tables, topic

WINDOW = "10 seconds"
SLIDE = "8 seconds"
WATERMARK = "15 seconds"
TIME_COLUMN = "timestamp"


def decode_segments(records: DataFrame) -> DataFrame:
    """Topic records -> typed readings with record time and congestion level.

    A value that is not a JSON object gives null fields (and level NO_VALUE).
    """
    texts = records.select("partition", "offset", "timestamp",
                           F.col("key").cast("string").alias("key"),
                           F.col("value").cast("string").alias("_value"))
    parsed = select_object_fields(texts, "_value", SEGMENT_FIELDS,
                                  ["partition", "offset", "timestamp", "key"])
    traffic = lenient_int("_traffic")
    return parsed.select(
        "partition", "offset", "timestamp", "key",
        *SEGMENT_TEXT_FIELDS,
        *[lenient_double(f).alias(f) for f in SEGMENT_DOUBLE_FIELDS],
        "_last_updt",
        traffic.alias("traffic"),
        bands.congestion_level(traffic).alias("congestion_level"))


def windowed(decoded: DataFrame) -> DataFrame:
    """Add the sliding ``window`` struct of each reading's record time."""
    return decoded.withColumn("window", F.window(TIME_COLUMN, WINDOW, SLIDE))


def _flat(df: DataFrame, *cols) -> DataFrame:
    return df.select(F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *cols)


def known_levels(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("congestion_level") != bands.UNKNOWN_LEVEL)


def congestion_counts(decoded: DataFrame, watermark: str | None = None) -> DataFrame:
    """Readings per window and congestion level (grouped, with ``window``)."""
    df = known_levels(decoded)
    if watermark:
        df = df.withWatermark(TIME_COLUMN, watermark)
    return (windowed(df).groupBy("window", "congestion_level")
            .agg(F.count(F.lit(1)).alias("count")))


def congested_length(decoded: DataFrame) -> DataFrame:
    """Total length of highly congested readings per window."""
    high = decoded.where(F.col("congestion_level") == bands.HIGH_CONGESTION)
    return (windowed(high).groupBy("window", "congestion_level")
            .agg(F.sum("_length").alias("total_length")))


def _located(decoded: DataFrame, regions: RegionCover) -> DataFrame:
    points = decoded.where(F.col("start_lon").isNotNull() & F.col("_lif_lat").isNotNull())
    return spatial.locate(points, regions, "start_lon", "_lif_lat")


def congestion_by_region(decoded: DataFrame, regions: RegionCover, watermark: str | None = None) -> DataFrame:
    """Reading-region pairs per window, congestion level and region.

    With ``watermark`` the record time carries that delay, so an append-mode
    stream writes each window once the watermark passes its end.
    """
    df = known_levels(decoded)
    if watermark:
        df = df.withWatermark(TIME_COLUMN, watermark)
    located = _located(df, regions)
    return (windowed(located).groupBy("window", "congestion_level", "region_nam")
            .agg(F.count(F.lit(1)).alias("count")))


def congested_length_by_region(decoded: DataFrame, regions: RegionCover) -> DataFrame:
    """Length of highly congested road per window and region."""
    high = decoded.where(F.col("congestion_level") == bands.HIGH_CONGESTION)
    located = _located(high, regions)
    return (windowed(located).groupBy("window", "region_nam")
            .agg(F.sum("_length").alias("total_length")))


def distinct_segments_by_level(decoded: DataFrame) -> DataFrame:
    """Distinct segment ids per window and level (exact).

    A stream keeps one row per (window, level, segment) in state and counts
    them; a batch counts distinct values in a two-phase aggregation.
    """
    df = windowed(known_levels(decoded).where(F.col("segmentid").isNotNull()))
    if decoded.isStreaming:
        unique = df.select("window", "congestion_level", "segmentid").dropDuplicates(
            ["window", "congestion_level", "segmentid"])
        return unique.groupBy("window", "congestion_level").agg(
            F.count(F.lit(1)).alias("segments"))
    return df.groupBy("window", "congestion_level").agg(
        F.count_distinct("segmentid").alias("segments"))


def approx_distinct_segments_by_level(decoded: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct segment ids per window and level.

    Uses the HLL sketch aggregate (``hll_sketch_agg``): a group keeps a list of
    hashed ids while it is small, so small windows are counted exactly, and at
    most 2^lg_config_k registers beyond that (relative standard error
    1.04 / 2^(lg_config_k/2), 0.8% at the default). Repeated records hash to
    the same coupon and cannot raise an estimate.
    """
    df = windowed(known_levels(decoded).where(F.col("segmentid").isNotNull()))
    return df.groupBy("window", "congestion_level").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("segmentid", lg_config_k))
        .cast("double").alias("segments_estimate"))


def flatten_windows(agg: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by window_start and window_end."""
    others = [c for c in agg.columns if c != "window"]
    return _flat(agg, *others)


def with_window_json(agg: DataFrame) -> DataFrame:
    """Serving form: the window as JSON text beside its start and end."""
    others = [c for c in agg.columns if c != "window"]
    return agg.select(F.to_json("window").alias("window"),
                      F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *others)


def latest_state(decoded: DataFrame) -> DataFrame:
    """Per segment, the reading with the latest (timestamp, partition, offset)."""
    best = F.max(F.struct("timestamp", "partition", "offset", "traffic", "congestion_level",
                          "_last_updt", "start_lon", "_lif_lat")).alias("_best")
    return (decoded.where(F.col("segmentid").isNotNull()).groupBy("segmentid").agg(best)
            .select("segmentid", "_best.timestamp", "_best.traffic", "_best.congestion_level",
                    "_best._last_updt", "_best.start_lon", "_best._lif_lat"))


def segment_regions(decoded: DataFrame, regions: RegionCover) -> DataFrame:
    """Each distinct segment start point with every region holding it (null
    region when none)."""
    points = (decoded.where(F.col("segmentid").isNotNull() & F.col("start_lon").isNotNull()
                            & F.col("_lif_lat").isNotNull())
              .select("segmentid", "start_lon", "_lif_lat").distinct())
    return spatial.locate(points, regions, "start_lon", "_lif_lat", how="left").select(
        "segmentid", "start_lon", "_lif_lat", "region_nam")


def segment_speed_profile(decoded: DataFrame) -> DataFrame:
    """Per road segment and local hour of day of the record time: readings with a
    speed, and their mean, sample standard deviation, minimum and maximum.

    Copies of one (partition, offset) are one record. They are removed after
    decoding, on narrow rows, so the shuffle moves a few fields per record
    rather than its JSON text. A speed of -1 (no estimate) or an unreadable
    one is not a reading. The aggregates combine partially before their
    shuffle, so a busy segment never gathers its rows in one task.
    """
    readings = (decoded.where(F.col("segmentid").isNotNull() & (F.col("traffic") >= 0))
                .select("partition", "offset", "segmentid",
                        local_hour(TIME_COLUMN).alias("hour_of_day"), "traffic")
                .dropDuplicates(["partition", "offset"]))
    return readings.groupBy("segmentid", "hour_of_day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("traffic").alias("mean_speed"),
        F.stddev_samp("traffic").alias("speed_stddev"),
        F.min("traffic").alias("min_speed"),
        F.max("traffic").alias("max_speed"))


def congestion_episodes(decoded: DataFrame, gap_seconds: int = 300,
                        bucket_seconds: int = 60) -> DataFrame:
    """Per segment, maximal runs of highly congested readings in which each
    reading follows the previous one (by record time) within ``gap_seconds``:
    first and last reading time and the number of readings.

    Copies of one (partition, offset) are one reading. Readings are first
    combined per segment and ``bucket_seconds`` bucket (first time, last time,
    count). A bucket no longer than the gap never holds a gap, so runs can be
    cut between buckets alone, exactly. The ordered window over a segment then
    holds at most one row per bucket, however many readings a busy segment has.
    """
    if bucket_seconds > gap_seconds:
        raise ValueError("bucket_seconds must not exceed gap_seconds")
    micros = F.unix_micros(TIME_COLUMN)
    high = (decoded.where(F.col("segmentid").isNotNull()
                          & (F.col("congestion_level") == bands.HIGH_CONGESTION))
            .select("partition", "offset", "segmentid", micros.alias("_t"))
            .dropDuplicates(["partition", "offset"]))
    buckets = high.groupBy("segmentid", F.floor(F.col("_t") / (bucket_seconds * 1_000_000))
                           .alias("_bucket")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.count(F.lit(1)).alias("readings"))
    ordered = Window.partitionBy("segmentid").orderBy("_bucket")
    gap = F.col("_first") - F.lag("_last").over(ordered)
    starts = buckets.withColumn(
        "_starts", F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_episode", F.sum("_starts").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("segmentid", "_episode").agg(
        F.timestamp_micros(F.min("_first")).alias("episode_start"),
        F.timestamp_micros(F.max("_last")).alias("episode_end"),
        F.sum("readings").alias("readings")).drop("_episode")


def dedup_messages(records: DataFrame) -> DataFrame:
    """One row per distinct (key, value, timestamp), with its first
    (partition, offset) and the number of copies."""
    first = F.min(F.struct("partition", "offset")).alias("_first")
    return (records.groupBy("key", "value", "timestamp")
            .agg(first, F.count(F.lit(1)).alias("copies"))
            .select("_first.partition", "_first.offset", "key", "value", "timestamp", "copies"))


def late_record_audit(records: DataFrame, delay_seconds: float = 15.0) -> DataFrame:
    """Per topic partition: records, records later than ``delay_seconds``
    behind an earlier-offset record, and the largest such lateness.

    Copies of one (partition, offset) are one record. The running maximum of
    earlier timestamps is computed in offset blocks (see ``prior_max``), so a
    large partition never lands in one task.
    """
    unique = records.select("partition", "offset", "timestamp").dropDuplicates(
        ["partition", "offset"])
    micros = unique.withColumn("_ts", F.unix_micros("timestamp"))
    with_prior = prior_max(micros, "partition", "offset", "_ts", "_prior")
    lateness = F.greatest(F.lit(0.0), (F.col("_prior") - F.col("_ts")) / F.lit(1_000_000.0))
    scored = with_prior.withColumn("lateness", F.coalesce(lateness, F.lit(0.0)))
    return scored.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") > delay_seconds).alias("late_records"),
        F.max("lateness").alias("max_lateness_seconds"))


# ---------------------------------------------------------------- jobs


def _records(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return topic.recorded_topic(spark, folder, "segment_messages")


def decode_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return decode_segments(_records(spark, folder))


def segment_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    regions = spatial.cover_regions(tables.landed(spark, folder, "regions"))
    return segment_regions(decode_segments(_records(spark, folder)), regions)


def segment_speed_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speed_profile(decode_segments(_records(spark, folder)))


def congestion_episodes_job(spark: SparkSession, folder: str) -> DataFrame:
    return congestion_episodes(decode_segments(_records(spark, folder)))


def dedup_segment_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_messages(_records(spark, folder))


def late_record_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_record_audit(_records(spark, folder))


# ---------------------------------------------------------------- reference SQL


def _text(f: str) -> str:
    return f"json_extract_string(obj, '$.\"{f}\"')"


_DECODED = f"""
m AS (SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS v FROM segment_messages),
o AS (SELECT *, CASE WHEN NOT coalesce(json_valid(v), false) THEN '{{}}'
                     WHEN json_type(v) = 'OBJECT' THEN v ELSE '{{}}' END AS obj FROM m),
t AS (SELECT "partition", "offset", "timestamp", key,
             {', '.join(f"{_text(f)} AS {f}" for f in SEGMENT_FIELDS)} FROM o),
d AS (SELECT "partition", "offset", "timestamp", key,
             {', '.join(SEGMENT_TEXT_FIELDS)},
             {', '.join(f'TRY_CAST({f} AS DOUBLE) AS {f}' for f in SEGMENT_DOUBLE_FIELDS)},
             _last_updt, {lenient_int_sql('_traffic')} AS traffic,
             {congestion_level_sql(lenient_int_sql('_traffic'))} AS congestion_level FROM t)"""

DECODE_SEGMENTS_SQL = f"""
WITH {_DECODED}
SELECT * FROM d
"""

DECODED_TEXTS_SQL = f"""
WITH {_DECODED}
SELECT * FROM t
"""

# A record at instant t lies in the window starting at 8 * floor(t / 8) s and,
# when t mod 8 < 2 s, also in the one before.
_WINDOWED = f"""{_DECODED},
us AS (SELECT *, epoch_us("timestamp") AS t_us FROM d),
w AS (SELECT *, t_us - t_us % 8000000 AS s_us FROM us
      UNION ALL
      SELECT *, t_us - t_us % 8000000 - 8000000 FROM us WHERE t_us % 8000000 < 2000000),
ww AS (SELECT *, make_timestamp(s_us) AS window_start,
              make_timestamp(s_us + 10000000) AS window_end FROM w)"""

CONGESTION_COUNTS_SQL = f"""
WITH {_WINDOWED}
SELECT window_start, window_end, congestion_level, count(*) AS count FROM ww
WHERE congestion_level <> 'UNKNOWN' GROUP BY 1, 2, 3
"""

CONGESTED_LENGTH_SQL = f"""
WITH {_WINDOWED}
SELECT window_start, window_end, congestion_level, sum(_length) AS total_length FROM ww
WHERE congestion_level = 'HIGH_CONGESTION' GROUP BY 1, 2, 3
"""

DISTINCT_SEGMENTS_BY_LEVEL_SQL = f"""
WITH {_WINDOWED}
SELECT window_start, window_end, congestion_level, count(DISTINCT segmentid) AS segments FROM ww
WHERE congestion_level <> 'UNKNOWN' AND segmentid IS NOT NULL GROUP BY 1, 2, 3
"""

LATEST_SEGMENT_STATE_SQL = f"""
WITH {_DECODED},
r AS (SELECT *, row_number() OVER (PARTITION BY segmentid
                                   ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
      FROM d WHERE segmentid IS NOT NULL)
SELECT segmentid, "timestamp", traffic, congestion_level, _last_updt, start_lon, _lif_lat
FROM r WHERE rn = 1
"""

# Copies of a (partition, offset) are equal rows, so any one of them stands for the record.
SEGMENT_SPEED_PROFILE_SQL = f"""
WITH {_DECODED},
u AS (SELECT DISTINCT ON ("partition", "offset") * FROM d)
SELECT segmentid, {local_hour_sql('"timestamp"')} AS hour_of_day, count(*) AS readings,
       avg(traffic) AS mean_speed, stddev_samp(traffic) AS speed_stddev,
       min(traffic) AS min_speed, max(traffic) AS max_speed
FROM u WHERE segmentid IS NOT NULL AND traffic >= 0 GROUP BY 1, 2
"""

# Reading by reading: a run starts at a segment's first high reading and at
# each one more than 300 seconds after the previous.
CONGESTION_EPISODES_SQL = f"""
WITH {_DECODED},
u AS (SELECT DISTINCT ON ("partition", "offset") segmentid, epoch_us("timestamp") AS t FROM d
      WHERE segmentid IS NOT NULL AND congestion_level = 'HIGH_CONGESTION'),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY segmentid ORDER BY t) IS NULL
                       OR t - lag(t) OVER (PARTITION BY segmentid ORDER BY t) > 300000000
                     THEN 1 ELSE 0 END AS starts FROM u),
e AS (SELECT *, sum(starts) OVER (PARTITION BY segmentid ORDER BY t
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM g)
SELECT segmentid, make_timestamp(min(t)) AS episode_start, make_timestamp(max(t)) AS episode_end,
       count(*) AS readings FROM e GROUP BY segmentid, episode
"""

DEDUP_SEGMENT_MESSAGES_SQL = """
SELECT min(struct_pack(p := "partition", o := "offset")).p AS "partition",
       min(struct_pack(p := "partition", o := "offset")).o AS "offset",
       key, value, "timestamp", count(*) AS copies
FROM segment_messages GROUP BY key, value, "timestamp"
"""

LATE_RECORD_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT "partition", "offset", epoch_us("timestamp") AS t FROM segment_messages),
p AS (SELECT *, max(t) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM u),
l AS (SELECT *, CASE WHEN prior IS NULL OR prior <= t THEN 0.0 ELSE (prior - t) / 1000000.0 END AS lateness FROM p)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE lateness > 15) AS late_records,
       max(lateness) AS max_lateness_seconds FROM l GROUP BY 1
"""
