"""Small helpers that several operators of this package share."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import roadlens

ARROW_ROWS = 1000
_SHIPPED: set[str] = set()  # applications whose executors have this package


def python_ready(spark: SparkSession) -> SparkSession:
    """Make a session fit for the Python steps of this package.

    Executors get the package's code from the driver. Texts reach Python in batches of
    at most 1,000 rows, so that very long ones fit in a worker's memory.
    """
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        top = Path(roadlens.__file__).resolve().parent
        context.addPyFile(shutil.make_archive(
            f"{tempfile.mkdtemp(prefix='roadlens-code-')}/roadlens", "zip", top.parent, top.name))
        _SHIPPED.add(context.applicationId)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ARROW_ROWS:
        spark.conf.set(key, str(ARROW_ROWS))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}
