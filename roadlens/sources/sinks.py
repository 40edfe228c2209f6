"""Writers: zone folders, CSV, serving tables and topics.

Serving tables hold report results. ``FolderTables`` keeps each as a Parquet
folder under one root; ``JdbcTables`` replaces database tables over JDBC with
credentials passed in, never written in code. Write errors propagate: a job
whose write fails fails with it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources import files
from roadlens.sources.tables import CSV_FORMAT


def write_zone(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` (Parquet by default, or headered CSV)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_FORMAT).csv(path)
    else:
        writer.format(fmt).save(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a headered CSV folder."""
    write_zone(df, path, fmt="csv")


def structs_to_json(df: DataFrame) -> DataFrame:
    """Serialise struct columns to JSON text; JDBC writers reject structs."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "struct":
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


@dataclass
class FolderTables:
    """Serving tables as Parquet folders under ``root``.

    A table is replaced by writing its next version beside the one that readers use; they
    see it once it is complete. The version before stays, for readers that have begun with
    it. Earlier ones are removed if this object wrote them.
    """

    root: str
    _written: dict[str, list[int]] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        spark, path = df.sparkSession, self.path(name)
        number = max(files.versions(spark, path), default=-1) + 1
        df.write.mode("overwrite").parquet(f"{path}/version={number}")
        mine = self._written.setdefault(name, [])
        mine.append(number)
        while len(mine) > 2:
            files.delete(spark, f"{path}/version={mine.pop(0)}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        found = files.versions(spark, self.path(name))
        if not found:
            raise FileNotFoundError(f"no complete version of {name}")
        return spark.read.parquet(f"{self.path(name)}/version={found[-1]}")


@dataclass
class JdbcTables:
    """Serving tables in a database reached over JDBC."""

    url: str
    properties: dict = field(default_factory=dict)

    def replace(self, name: str, df: DataFrame) -> None:
        (structs_to_json(df).write.mode("overwrite").option("truncate", "true")
         .jdbc(self.url, name, properties=self.properties))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.jdbc(self.url, name, properties=self.properties)


def kafka_batch_write(df: DataFrame, brokers: str, topic: str) -> None:
    """Publish binary ``key``/``value`` rows to a topic; needs the Kafka connector."""
    (df.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order, for a checkable preview."""
    return df.orderBy(*order_by).limit(n)
