"""Run the three congestion streams on a live topic until stopped.

    python -m roadlens.streaming.live --brokers host:9092 --topic segment-readings \\
        --regions /data/regions --output /data/congestion

``--output`` holds the serving tables and the checkpoints; starting again with the same
folder resumes. SIGINT and SIGTERM stop the streams. Instead of ``--brokers`` and
``--topic``, ``--recorded`` names a folder of recorded topic files, which is watched for
new ones.
"""

from __future__ import annotations

import argparse
import signal
import threading

from pyspark.sql import DataFrame, SparkSession

from roadlens import session
from roadlens.operators import spatial
from roadlens.sources import tables, topic
from roadlens.streaming.replay import run_congestion_streams
from roadlens.streaming.runner import supervise


def run(spark: SparkSession, records: DataFrame, regions: DataFrame, output: str, stop: threading.Event,
        every: str = "10 seconds") -> None:
    """Start the streams over ``records`` and keep them running until ``stop`` is set."""
    queries = run_congestion_streams(spark, records, spatial.cover_regions(regions), output, {"processingTime": every})
    supervise(queries, stop)


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the congestion streams until stopped.")
    parser.add_argument("--brokers")
    parser.add_argument("--topic")
    parser.add_argument("--recorded", help="folder of recorded topic files, instead of a broker")
    parser.add_argument("--regions", required=True, help="folder with planning_regions.parquet")
    parser.add_argument("--output", required=True)
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    args = parser.parse_args(arguments)
    if not args.recorded and not (args.brokers and args.topic):
        parser.error("name --brokers and --topic, or --recorded")
    spark = session.build_session("congestion-streams")
    records = (topic.recorded_topic(spark, args.recorded, streaming=True) if args.recorded
               else topic.kafka_stream(spark, args.brokers, args.topic))
    stop = threading.Event()
    for name in (signal.SIGINT, signal.SIGTERM):
        signal.signal(name, lambda *_: stop.set())
    run(spark, records, tables.landed(spark, args.regions, "regions"), args.output, stop, args.every)


if __name__ == "__main__":
    main()
