"""Remove passages of several lines that repeat anywhere in a corpus.

A text is cut into lines, at line breaks and at the ends of sentences. A rolling hash covers
each two neighbouring lines, and where it is smallest among its neighbours, a chunk begins.
These boundaries depend on the lines around them alone, so a passage has the same ones in any
text, and every passage of four lines has one. A chunk whose boundary stands elsewhere is
compared with its first occurrence, byte by byte, line for line in both directions. So a
repeated passage goes to the line, and where it stood first it stays whole. Everything here
is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.common import read_table
from roadlens.session import run_dir

#: A line ends after a line break, or after a sentence's last mark and its space.
LINE_ENDS = ("\n", ". ", "! ", "? ")
_MARK = "\x01"

_HASHES = r"transform(lines, x -> hash(btrim(x, ' \n\t\r')))"
#: A boundary is the smallest of three neighbouring rolling hashes; these are its line numbers.
_BOUNDARIES = """
    transform(array(transform(slice(hashes, 1, greatest(size(hashes) - 1, 1)), (x, i) -> xxhash64(x, get(hashes, i + 1)))),
    r -> filter(transform(r, (x, i) -> i), i ->
        coalesce(r[i] <= get(r, i - 1) AND r[i] <= get(r, i - 2), false)
        OR coalesce(r[i] <= get(r, i - 1) AND r[i] <= get(r, i + 1), false)
        OR coalesce(r[i] <= get(r, i + 1) AND r[i] <= get(r, i + 2), false)
        OR size(r) < 3 AND r[i] = array_min(r)))[0]"""
#: For each boundary found elsewhere, the two lines before it and four from it on. These
#: reach to the next boundary or to a passage's ends: no three rolling hashes lack a boundary.
_CHUNKS = """
    transform(found, b -> struct(b.hash AS hash, b.no AS no, slice(hashes, greatest(b.no - 2, 0) + 1, least(b.no, 2)) AS before,
        slice(hashes, b.no + 1, 4) AS chunk))"""
#: How many lines two chunks have in common from their start.
_COMMON = """
    coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> coalesce(x = y, false)), false), 0) - 1,
             greatest(size({a}), size({b})))"""
#: Runs of neighbouring lines in ``gone``: the number of the first, and of the one after the last.
_RUNS = r"""
    filter(zip_with(filter(gone, (x, i) -> i = 0 or gone[i - 1] < x - 1),
                    filter(gone, (x, i) -> i + 1 = size(gone) or gone[i + 1] > x + 1),
                    (a, b) -> struct(a AS first, b + 1 AS next)),
           r -> length(btrim(array_join(slice(lines, r.first + 1, r.next - r.first), ''), ' \n\t\r')) >= {min_chars})"""
#: The lines before, between and after the runs.
_LEFT = """
    array_join(transform(
        zip_with(concat(array(0), runs.next), concat(runs.first, array(size(lines))), (a, b) -> struct(a, b)),
        x -> array_join(slice(lines, x.a + 1, greatest(x.b - x.a, 0)), '')), '')"""

#: A boundary that has more than this share of all repeated ones is dealt to ``HOT_TASKS`` tasks.
HOT_SHARE = 0.001
HOT_TASKS = 64


def with_lines(df: DataFrame, text: str) -> DataFrame:
    """Put the lines of the text into column ``lines``. Joined, they give the text again.
    A null text has none; one with the control character U+0001, which marks line ends
    here, is a single line."""
    marked = F.col(text)
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + _MARK))
    return df.withColumn("lines", F.when(F.contains(text, F.lit(_MARK)), F.array(text)).otherwise(
        F.split(F.rtrim(marked, F.lit(_MARK)), _MARK)))


def _join_by_hash(places: DataFrame, hashes: DataFrame, hot: DataFrame) -> DataFrame:
    """Join places with one row per hash. The rows of very common hashes are repeated for
    several tasks, and their places spread over these at random."""
    hot = F.broadcast(hot.withColumn("hot", F.lit(True)))  # at most 1 / HOT_SHARE hashes
    spread = places.join(hot, "hash", "left").withColumn(
        "task", F.when(F.col("hot"), F.floor(F.rand() * HOT_TASKS)).otherwise(0).cast("int")).drop("hot")
    tasks = F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(HOT_TASKS - 1))).otherwise(F.array(F.lit(0)))
    # With one row per hash, a task can look them up and needs no sorting.
    few = hashes.join(hot, "hash", "left").withColumn("task", F.explode(tasks)).drop("hot").hint("shuffle_hash")
    return spread.join(few, ["hash", "task"]).drop("task")


def _saved(df: DataFrame, path: str) -> DataFrame:
    """``df`` written and read again: small on disk, and safe if an executor is lost."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _repeated_lines(texts: DataFrame, folder: str) -> DataFrame:
    """Numbers of the lines (``gone``) of each text ``t`` with key ``k`` that stand elsewhere
    before, in the same surroundings."""
    hashes = _saved(with_lines(texts, "t").select("k", F.expr(_HASHES).alias("hashes")).withColumn(
        "boundaries", F.expr(_BOUNDARIES)), f"{folder}/hashes")
    boundaries = hashes.select("k", "hashes", F.explode("boundaries").alias("no")).select(
        "k", "no", F.expr("xxhash64(hashes[no], get(hashes, no + 1))").alias("hash"))
    repeated = _saved(boundaries.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), f"{folder}/repeated")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    hot = repeated.where(F.col("n") > total * HOT_SHARE).select("hash")
    found = _join_by_hash(boundaries, repeated.select("hash"), hot).groupBy("k").agg(
        F.collect_set(F.struct("no", "hash")).alias("found"))

    chunks = _saved(hashes.join(found, "k").select("k", F.inline(F.expr(_CHUNKS))), f"{folder}/chunks")
    first = chunks.groupBy("hash").agg(F.min_by(F.struct("k", "no", "before", "chunk"), F.struct("k", "no")).alias("first"))
    pairs = _join_by_hash(chunks, first, hot).where("(k, no) != (first.k, first.no)").select(
        "k", F.col("first.k").alias("first_k"), (F.col("first.no") - F.col("no")).alias("shift"),
        (F.col("no") - F.expr(_COMMON.format(a="reverse(before)", b="reverse(first.before)"))).cast("int").alias("start"),
        (F.col("no") + F.expr(_COMMON.format(a="chunk", b="first.chunk"))).cast("int").alias("end"))
    # Chunks of one passage overlap and lie equally far from their first occurrence.
    passages = pairs.where("start < end").repartition("k").groupBy("k", "first_k", "shift").agg(
        F.array_distinct(F.flatten(F.collect_list(F.expr("sequence(start, end - 1)")))).alias("lines"))
    # Each line that goes is put down to its earliest place, and there it stays.
    lines = _saved(passages.select("k", "first_k", "shift", F.explode("lines").alias("line")).groupBy(
        "k", "line").agg(F.min(F.struct(F.col("first_k").alias("k"), (F.col("line") + F.col("shift")).alias("line"))).alias("source")), f"{folder}/lines")
    sources = lines.select("source").distinct().select("source.k", "source.line", "source")
    # One in four thousand million compared lines has the hash of another, so few are different.
    different = F.broadcast(_different_lines(texts, lines.unionByName(sources)))
    lines = lines.join(different, "source", "left_anti")
    kept = sources.groupBy("k").agg(F.collect_list("line").alias("kept"))
    return lines.groupBy("k").agg(F.collect_list("line").alias("gone")).join(kept, "k", "left").select(
        "k", F.array_sort(F.array_except("gone", F.coalesce("kept", F.array().cast("array<int>")))).alias("gone"))


def _different_lines(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Sources of lines that have the same hash, but not the same bytes."""
    wanted = lines.groupBy("k").agg(F.collect_list(F.struct("line", "source")).alias("wanted"))
    found = with_lines(texts.join(wanted, "k"), "t").select(F.inline(F.expr(
        r"transform(wanted, w -> struct(w.source AS source, btrim(lines[w.line], ' \n\t\r') AS bytes))")))
    return found.distinct().groupBy("source").count().where("count > 1").select("source")


def remove_repeated_chunks(df: DataFrame, key: str = "doc_id", text: str = "text",
                           min_chars: int = 80) -> DataFrame:
    """The rows of ``df`` with repeated chunks taken out of column ``text``.

    A chunk is a run of neighbouring lines that stand in the same order earlier in the
    corpus: at a smaller key, or before it in the text. Only chunks of ``min_chars`` or more
    characters are removed. Any such passage of four lines or more goes whole, except where
    it stands first; shorter ones go if they are all of a text or hold a boundary. White
    space around a line doesn't matter. Adds ``removed_chunks``, their number, in place of a
    column of that name. All rows stay, even if nothing is left of their text; null and empty
    texts stay as they are, and so do rows without a key. Rows that share a key lose the same
    lines.
    """
    rest = [c for c in df.columns if c not in (key, text, "removed_chunks")]
    rows = df.select(F.col(key).alias("k"), F.col(text).alias("t"),
                     *(F.col(f"`{c}`").alias(f"rest{i}") for i, c in enumerate(rest)))
    keyed = rows.where("k is not null")
    # Without further columns, all joins with the texts read the same shuffled rows.
    gone = _repeated_lines(keyed.select("k", "t"), run_dir(df.sparkSession, "line-chunks"))
    # Only texts that lose lines are cut into lines again.
    cut = keyed.join(gone, "k", "left").withColumn("touched", F.when(F.size("gone") > 0, F.col("t")))
    cut = with_lines(cut, "touched").drop("touched").withColumn("runs", F.expr(_RUNS.format(min_chars=min_chars)))
    names = {key: F.col("k"), text: F.when(F.size("runs") > 0, F.expr(_LEFT)).otherwise(F.col("t")),
             "removed_chunks": F.when(F.size("runs") > 0, F.size("runs")).otherwise(0)}
    names |= {c: F.col(f"rest{i}") for i, c in enumerate(rest)}
    columns = [*(c for c in df.columns if c != "removed_chunks"), "removed_chunks"]
    unkeyed = rows.where("k is null").withColumns({"lines": F.lit(None).cast("array<string>"), "runs": F.lit(
        None).cast("array<struct<first: int, next: int>>")})
    return cut.drop("gone").unionByName(unkeyed).select(*(names[c].alias(c) for c in columns))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that repeat in the table."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_chunks(documents)
