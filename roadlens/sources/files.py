"""File steps that Spark's readers and writers don't offer, through Hadoop's file system,
so that they work wherever the tables lie."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, sorted; none if there is no such folder."""
    fs, where = _at(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, where = _at(spark, path)
    fs.mkdirs(where)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename; ``target`` must not exist."""
    fs, where = _at(spark, source)
    to = _at(spark, target)[1]
    if fs.exists(to) or not fs.rename(where, to):
        raise OSError(f"cannot move {source} to {target}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling code made itself."""
    fs, where = _at(spark, path)
    fs.delete(where, True)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a folder whose parts were written one by one as complete."""
    fs, where = _at(spark, f"{path}/_SUCCESS")
    fs.create(where, False).close()


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the completely written ``version=N`` folders under ``path``, in order."""
    names = [n for n in children(spark, path) if n.startswith("version=")]
    return sorted(int(n.split("=", 1)[1]) for n in names if exists(spark, f"{path}/{n}/_SUCCESS"))
