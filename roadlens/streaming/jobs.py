"""Streaming jobs over the readings topic and the landed feed.

Each job takes a streaming source DataFrame, a serving-table store and a
checkpoint folder. ``trigger`` is passed to ``DataStreamWriter.trigger``:
``{"availableNow": True}`` processes what is available and stops (replays,
backfills, tests); ``{"processingTime": "10 seconds"}`` keeps running.
The checkpoint holds source progress and aggregation state, so a stopped job
restarts where it committed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.spatial import RegionCover
from roadlens.plans import archive, feed
from roadlens.plans import congestion as C
from roadlens.streaming.sinks import BatchTables

AVAILABLE_NOW = {"availableNow": True}

# Serving tables of the streaming reports.
COUNTS_TABLE = "Number_segments_of_congestion_level"
REGION_TABLE = "Congestion_level_number_per_region"
LENGTH_TABLE = "Length_of_congestion_level"
REGION_LENGTH_TABLE = "Length_of_congestion_by_region"
WATERMARKED_TABLE = "Number_segments_of_congestion_level_closed"
REGION_WATERMARKED_TABLE = "Congestion_level_number_per_region_closed"
DISTINCT_TABLE = "Distinct_segments_of_congestion_level"
APPROX_TABLE = "Approx_segments_of_congestion_level"
STATE_TABLE = "Latest_segment_state"
ALERTS_TABLE = "Slowdown_alerts"
ARCHIVE_TABLE = "Traffic_archive"


@dataclass
class StreamSpec:
    """Where a streaming job keeps its state and results."""

    tables: BatchTables
    checkpoint: str
    trigger: dict | None = None
    query_name: str | None = None


def _start(df: DataFrame, spec: StreamSpec, mode: str, writer) -> StreamingQuery:
    w = (df.writeStream.outputMode(mode).option("checkpointLocation", spec.checkpoint)
         .foreachBatch(writer))
    if spec.query_name:
        w = w.queryName(spec.query_name)
    w = w.trigger(**(spec.trigger or AVAILABLE_NOW))
    return w.start()


def start_congestion_counts(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    """Complete-mode counts per window and level; the serving table is
    replaced with every window on each micro-batch."""
    agg = C.with_window_json(C.congestion_counts(C.decode_segments(records)))
    return _start(agg, spec, "complete", spec.tables.replace(COUNTS_TABLE))


def start_congestion_by_region(records: DataFrame, regions: RegionCover, spec: StreamSpec) -> StreamingQuery:
    agg = C.with_window_json(C.congestion_by_region(C.decode_segments(records), regions))
    return _start(agg, spec, "complete", spec.tables.replace(REGION_TABLE))


def start_congested_length(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    agg = C.with_window_json(C.congested_length(C.decode_segments(records)))
    return _start(agg, spec, "complete", spec.tables.replace(LENGTH_TABLE))


def start_congested_length_by_region(records: DataFrame, regions: RegionCover, spec: StreamSpec) -> StreamingQuery:
    agg = C.with_window_json(C.congested_length_by_region(C.decode_segments(records), regions))
    return _start(agg, spec, "complete", spec.tables.replace(REGION_LENGTH_TABLE))


def start_watermarked_counts(records: DataFrame, spec: StreamSpec,
                             watermark: str = C.WATERMARK) -> StreamingQuery:
    """Append-mode counts: a window is written once the watermark passes its
    end, its state is evicted, and records arriving after that are dropped."""
    agg = C.with_window_json(C.congestion_counts(C.decode_segments(records), watermark))
    return _start(agg, spec, "append", spec.tables.append(WATERMARKED_TABLE))


def start_watermarked_counts_by_region(records: DataFrame, regions: RegionCover, spec: StreamSpec,
                                       watermark: str = C.WATERMARK) -> StreamingQuery:
    """Append-mode counts per window, level and region, written once per
    closed window; regions are joined without state, so only the window
    counts are kept until the watermark passes."""
    agg = C.with_window_json(C.congestion_by_region(C.decode_segments(records), regions, watermark))
    return _start(agg, spec, "append", spec.tables.append(REGION_WATERMARKED_TABLE))


def start_distinct_segments(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    agg = C.with_window_json(C.distinct_segments_by_level(C.decode_segments(records)))
    return _start(agg, spec, "complete", spec.tables.replace(DISTINCT_TABLE))


def start_approx_distinct_segments(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    agg = C.with_window_json(C.approx_distinct_segments_by_level(C.decode_segments(records)))
    return _start(agg, spec, "complete", spec.tables.replace(APPROX_TABLE))


def start_latest_segment_state(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    """Update-mode latest reading per segment, upserted by segment id."""
    agg = C.latest_state(C.decode_segments(records))
    return _start(agg, spec, "update", spec.tables.upsert(STATE_TABLE, "segmentid"))


def start_slowdown_alerts(records: DataFrame, usual: DataFrame, spec: StreamSpec) -> StreamingQuery:
    """Append an alert for each record far below its segment's usual speed (``archive.usual_speeds``,
    best read from a table, so that Spark knows whether it is small enough to broadcast).
    The checkpoint remembers alerts already given, also over a restart."""
    alerts = archive.slowdown_alerts(C.decode_segments(records), usual)
    return _start(alerts, spec, "append", spec.tables.append(ALERTS_TABLE))


def start_archive_refresh(records: DataFrame, spec: StreamSpec) -> StreamingQuery:
    """Add the topic's readings to the archive, by local day and each once, however late they
    come or however often they are sent."""
    run = hashlib.sha256(spec.checkpoint.encode()).hexdigest()[:12]
    return _start(archive.topic_readings(records), spec, "append", lambda batch, batch_id: spec.tables.append_new(
        ARCHIVE_TABLE, "local_date", run)(archive.archive_rows(batch), batch_id))


def start_forward_topic(records: DataFrame, checkpoint: str, sink: dict,
                        trigger: dict | None = None) -> StreamingQuery:
    """Forward key and value of every record unchanged.

    ``sink`` is ``{"kafka": {"brokers": ..., "topic": ...}}`` or
    ``{"path": folder}`` for a Parquet file sink; both resume from the
    checkpoint, and the file sink writes each batch exactly once.
    """
    out = records.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if "kafka" in sink:
        out = (out.format("kafka").option("kafka.bootstrap.servers", sink["kafka"]["brokers"])
               .option("topic", sink["kafka"]["topic"]))
    else:
        out = out.format("parquet").option("path", sink["path"])
    return out.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_ingest_feed(snapshots: DataFrame, checkpoint: str, publish, quarantine,
                      trigger: dict | None = None) -> StreamingQuery:
    """Read snapshot files as they land, publish fresh keyed readings and
    quarantine rejects; ``publish``/``quarantine`` are ``(df, batch_id)`` writers.

    Each micro-batch's snapshot rows are cached once and both outputs are
    derived from them. A failing write fails the query.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fresh = feed.fresh_readings(batch, keep_element=True)
            publish(feed.keyed_messages(fresh), batch_id)
            quarantine(feed.feed_rejects(batch), batch_id)
        finally:
            batch.unpersist()

    w = snapshots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_all(spark: SparkSession) -> None:
    for q in spark.streams.active:
        q.stop()
