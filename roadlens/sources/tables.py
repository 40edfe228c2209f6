"""Reading the exports and zones.

Exports come as Parquet tables named ``<name>.parquet`` in one folder, or as
headered CSV. Either way columns are bound by header name, never by position,
and landing normalises text the way a headered CSV round trip does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schemas import REQUIRED_COLUMNS

# Export name -> table name in an export folder.
EXPORT_TABLES = {
    "crashes": "crashes",
    "people": "people",
    "vehicles": "vehicles",
    "regions": "planning_regions",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_export(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """An export by dataset name (crashes, people, vehicles, regions)."""
    return read_table(spark, folder, EXPORT_TABLES[dataset])


# CSV as most exporters write it: text that holds a quote, comma or line break is quoted and
# quotes inside it are doubled. Nothing is trimmed, and a backslash is a plain character.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export (a file or a folder of files), every column as nullable text.

    Quoted text may hold line breaks, so a file is read by one task: export large tables as
    several files. All files need the same header; one with another order of columns is an
    error, never a silent mix-up.
    """
    return spark.read.options(**CSV_FORMAT, multiLine=True, inferSchema=False, enforceSchema=False).csv(path)


def require_columns(df: DataFrame, dataset: str, required: list[str] | None = None) -> DataFrame:
    """Fail before writing anything when a column later jobs name is missing."""
    needed = REQUIRED_COLUMNS[dataset] if required is None else required
    present = {c.lower() for c in df.columns}
    missing = [c for c in needed if c.lower() not in present]
    if missing:
        raise ValueError(f"{dataset} export lacks required columns: {', '.join(missing)}")
    return df


def normalise_text(df: DataFrame) -> DataFrame:
    """Trim surrounding spaces and turn empty text into null, for text columns
    only; other columns keep their values."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            cols.append(F.nullif(F.trim(F.col(field.name)), F.lit("")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def landed(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """An export as landed in the raw zone: checked and normalised."""
    return normalise_text(require_columns(read_export(spark, folder, dataset), dataset))
