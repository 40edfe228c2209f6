"""The segment-readings topic.

In production the topic is read from Kafka. Records kept as Parquet files with
the same columns (key, value, topic, partition, offset, timestamp,
timestamptype) can be read the same way, as a batch or a file stream, which is
how recorded topics are replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import TOPIC_SCHEMA

TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def kafka_stream(spark: SparkSession, brokers: str, topic: str,
                 starting_offsets: str = "earliest",
                 min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic``; needs the Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*TOPIC_COLUMNS)


def recorded_topic(spark: SparkSession, folder: str, name: str | None = None,
                   streaming: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records kept as Parquet: all files of ``folder``, or only
    ``<folder>/<name>.parquet`` when ``name`` is given."""
    folder = folder.rstrip("/")
    if not streaming:
        path = f"{folder}/{name}.parquet" if name else folder
        return spark.read.schema(TOPIC_SCHEMA).parquet(path).select(*TOPIC_COLUMNS)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, as a file stream takes the path of a single file only as one.
    return reader.parquet(f"{folder}/{name}.parque[t]" if name else folder).select(*TOPIC_COLUMNS)


def to_kafka_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Project the binary key and value a Kafka sink writes."""
    return df.select(F.col(key).cast("binary").alias("key"),
                     F.col(value).cast("binary").alias("value"))


def offset_slices(records: DataFrame, slices: int) -> DataFrame:
    """Add ``slice``, 0 to ``slices - 1``: each topic partition's offsets cut into as many
    equal ranges, so that slices follow each other as the records arrived."""
    spans = records.groupBy("partition").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    share = (F.col("offset") - F.col("_first")) / (F.col("_last") - F.col("_first") + 1)
    return records.join(spans, "partition").select(
        *records.columns, F.floor(share * slices).cast("int").alias("slice"))
