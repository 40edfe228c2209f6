"""Find secrets such as keys and passwords in texts, without the usual false alarms.

Any long word part with a digit is a candidate, and so is whatever is assigned to a name
such as ``password`` or ``api_key``, however short or plain. A random forest, trained on labelled
findings, then tells secrets from numbers, digests, addresses and placeholders. It sees
the candidate's length, how its characters change from one kind to another, how much of
it dictionary words cover, the path of the text and the neighbouring words. Everything
here is DataFrame functions and Spark's own forest, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 16
VALUE = rf"(?=[A-Za-z_+/@.-]*\d)[A-Za-z0-9_+/@.-]{{{SHORTEST},}}"
#: A credential's name up to its value, and the value: all between quotes, or up to a blank.
ASSIGNED = (r"(?i)(?:passw|passphrase|secret|token|api.?key|access.?key|credential|auth(?!or)|private)"
            r"[\w.-]{0,40}[\"']?[ \t]*[=:][ \t]*[\"']?")
_ASSIGNED_VALUE = (r"((?<=\")[^\"\n]*[^\"\s][^\"\n]*(?=\")|(?<=')[^'\n]*[^'\s][^'\n]*(?=')"
                   r"|[^\s\"']\S*?(?=[\"'][,;)\]}>]*(?:\s|$)|\s|$))")
#: Words that placeholders and addresses are made of.
DICTIONARY = ("example", "sample", "test", "dummy", "fake", "your", "change", "placeholder", "secret",
              "password", "token", "key", "user", "admin", "mail", "com", "org", "net", "www", "http",
              "file", "image", "page", "version", "data", "code", "name", "foo", "bar", "abc", "xxx")
_EDGE = "\x02"  # stands around assigned values while a text is taken apart
NEAR_SECRET = r"(?i)passw|secret|token|api.?key|access.?key|credential|auth|private"
NEAR_PUBLIC = r"(?i)commit|sha\d*\b|digest|checksum|uuid|phone|card|order|invoice|isbn|version|build"
TEST_PATH = r"(?i)test|example|sample|fixture|mock|docs?/"


def find_candidates(df: DataFrame, key: str = "doc_id", text: str = "text",
                    path: str = "source") -> DataFrame:
    """A row for each candidate: ``key``, ``path``, ``place`` (number of its word), ``before``
    (two words and what stands before it in its own), ``value`` and ``after``.

    Null and empty texts have none. A value that a text repeats is found each time.
    """
    texts = df.select(F.col(key).alias("key"), F.col(path).cast("string").alias("path"),
                      F.translate(text, _EDGE, " ").alias("text")).where("text is not null")
    edged = F.regexp_replace("text", F.lit(f"({ASSIGNED}){_ASSIGNED_VALUE}"), F.lit(f"$1{_EDGE}$2{_EDGE}"))
    found = texts.select("key", "path", F.transform(F.array(F.split(edged, _EDGE)), lambda p: F.concat(
        _assigned(p), _long_parts(p)))[0].alias("found"))
    one = found.select("key", "path", F.inline("found")).select("*", F.explode(F.when(
        F.col("assigned"), F.array("word")).otherwise(F.regexp_extract_all("word", F.lit(VALUE), F.lit(0)))).alias("value"))
    return one.select("key", "path", "place", F.when(F.col("assigned"), F.col("before")).otherwise(F.concat_ws(
        " ", "before", F.expr("substring_index(word, value, 1)"))).alias("before"), "value", "after")


def _assigned(parts: F.Column) -> F.Column:
    """The assigned values, which are every second one of a text's parts."""
    at = F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda i: i % 2 == 1)
    blanks = F.transform(parts, lambda x: F.size(F.split(x, " ")) - 1)
    return F.transform(F.array(blanks), lambda n: F.transform(at, lambda i: F.struct(
        F.aggregate(F.slice(n, F.lit(1), i), F.lit(0), lambda a, x: a + x).alias("place"),
        F.substring_index(F.get(parts, i - 1), " ", -3).alias("before"), F.get(parts, i).alias("word"),
        F.get(F.split(F.get(parts, i + 1), " ", 3), F.lit(1)).alias("after"), F.lit(True).alias("assigned"))))[0]


def _long_parts(parts: F.Column) -> F.Column:
    """The long words with a digit, where assigned values are starred out."""
    starred = F.array_join(F.transform(parts, lambda x, i: F.when(
        i % 2 == 1, F.regexp_replace(x, "[^ ]+", "*")).otherwise(x)), "")
    return F.transform(F.array(F.split(starred, " ")), lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(w) - 1),
                 lambda i: (F.length(F.get(w, i)) >= SHORTEST) & F.get(w, i).rlike("[0-9]")),
        lambda i: F.struct(i.alias("place"), F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1)).alias("before"),
                           F.get(w, i).alias("word"), F.get(w, i + 1).alias("after"), F.lit(False).alias("assigned"))))[0]


def describe(findings: DataFrame) -> DataFrame:
    """Add the forest's inputs, all doubles, to rows with ``path``, ``before``, ``value``
    and ``after``; each of them may be null."""
    value = F.coalesce("value", F.lit(""))
    size = F.greatest(F.length(value), F.lit(1))
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    plain = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    around = F.concat_ws(" ", "before", "after")
    return findings.withColumns({k: v.cast("double") for k, v in {
        "f_length": F.length(value),
        "f_digits": share(r"[0-9]"), "f_upper": share(r"[A-Z]"), "f_marks": share(r"[^A-Za-z0-9]"),
        "f_letter_to_digit": share(r"(?<=[A-Za-z])[0-9]"), "f_digit_to_letter": share(r"(?<=[0-9])[A-Za-z]"),
        "f_case_change": share(r"(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"), "f_repeat": share(r"(.)(?=\1)"),
        "f_dictionary": 1 - F.length(plain) / size,
        "f_test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)),
        "f_near_secret": around.rlike(NEAR_SECRET), "f_near_public": around.rlike(NEAR_PUBLIC),
        "f_assigned": F.coalesce(F.col("before").rlike(r"[=:]\s*[\"']?$"), F.lit(False)),
    }.items()})


def train(labelled: DataFrame, most: int = 20_000, trees: int = 30, depth: int = 6) -> PipelineModel:
    """Fit the forest on findings with ``label`` (1: a secret, 0: a false alarm); of more
    than ``most`` rows, it takes that many. Without secrets, the forest takes nothing for one;
    there must be at least one finding."""
    rows = describe(labelled.where("label in (0, 1)").limit(most)).withColumn("label", F.col("label").cast("double"))
    inputs = [c for c in rows.columns if c.startswith("f_")]
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="inputs"), RandomForestClassifier(
        featuresCol="inputs", labelCol="label", numTrees=trees, maxDepth=depth, seed=3)]).fit(rows)


def scan(df: DataFrame, forest: PipelineModel, key: str = "doc_id", text: str = "text",
         path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate of the texts, with the forest's ``score`` and whether it ``is_secret``.

    False alarms stay in the result, marked as such. See ``find_candidates`` for its rows.
    """
    scored = forest.transform(describe(find_candidates(df, key, text, path)))
    return scored.select(F.col("key").alias(key), "place", "before", "value", "after",
                         # A forest that has seen no secret knows one label only.
        F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0)).alias("score")).withColumn(
        "is_secret", F.col("score") >= threshold)
