"""Prepare a corpus for training: from raw documents to token ids, in five stages.

Each stage gets the documents that the one before it kept and returns them with the same
columns; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe_codec, language_id, line_dedup, simhash, source_mix
from roadlens.llm.common import read_table
from roadlens.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, and name the missing languages."""
    named = language_id.identify(docs, language_id.fit_on_documents(docs)).where(~F.col("rejected"))
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out that stand elsewhere already; every document stays."""
    return line_dedup.remove_repeated_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates. Documents
    without an id come last in a group, and of rows that share an id one stays, too."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.xxhash64(*docs.columns).alias("content"), F.hash(*docs.columns).alias("check"))
    grouped = simhash.near_duplicates(docs.withColumn("row", row), "row", words=4, max_bits=4)
    return grouped.where(F.col("row").eqNullSafe(F.col("component_id"))).dropDuplicates(["row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until the sources have their weights."""
    return source_mix.mix(docs, source_mix.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = bpe_codec.encode_and_decode(docs, bpe_codec.default_vocabulary())
    return coded.select("doc_id", "lang", "source", "token_ids", "decoded")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. Each stage's result is written to
    the session's shared folder and read again, so a lost executor costs one stage at most."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
