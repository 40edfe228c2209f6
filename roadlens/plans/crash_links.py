"""Groups of crashes chained together by people who were in several of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import session
from roadlens.operators.components import connected_components
from roadlens.schemas import CRASH_KEY
from roadlens.sources import tables


def linked_crash_groups(people: DataFrame) -> DataFrame:
    """Every crash that shares a person with another one, with its group's size.

    Links chain: a group holds all crashes that any number of shared people connect. Staged
    crashes show up as groups with many repeat people. ``group_id`` is the group's smallest
    crash key. People without an id link nothing.

    A person's crashes are all linked to the smallest of them, instead of to each other. As
    nobody is in two groups, people are counted once each, at their smallest crash.
    """
    seen = people.select("person_id", CRASH_KEY).where(
        F.col("person_id").isNotNull() & F.col(CRASH_KEY).isNotNull())
    first = F.min(CRASH_KEY).alias("first")
    persons = session.materialize(seen.groupBy("person_id").agg(
        first, (F.min(CRASH_KEY) != F.max(CRASH_KEY)).alias("repeat")))
    links = seen.join(persons.where("repeat"), "person_id").select(
        F.col(CRASH_KEY).alias("a"), F.col("first").alias("b"))
    members = session.materialize(connected_components(links))
    at_crash = persons.groupBy(F.col("first").alias("node")).agg(
        F.count(F.lit(1)).alias("people"), F.count_if("repeat").alias("repeat_people"))
    groups = members.join(at_crash, "node", "left").groupBy("component").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("people").alias("people"),
        F.sum("repeat_people").alias("repeat_people"))
    return members.join(groups, "component").select(
        F.col("node").alias(CRASH_KEY), F.col("component").alias("group_id"),
        "crashes", "people", "repeat_people")


def linked_crash_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The groups in the people export as it came: keys match as exact text, spaces included."""
    people = tables.read_export(session.prepare(spark), folder, "people")
    return linked_crash_groups(tables.require_columns(people, "people"))


LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE p AS (
    SELECT DISTINCT person_id, crash_record_id FROM people
    WHERE person_id IS NOT NULL AND crash_record_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.crash_record_id AS a, b.crash_record_id AS b
    FROM p a JOIN p b USING (person_id) WHERE a.crash_record_id <> b.crash_record_id),
reach AS (
    SELECT a AS crash, b AS other FROM links
    UNION
    SELECT r.crash, l.b FROM reach r JOIN links l ON r.other = l.a),
member AS (SELECT crash, min(other) AS group_id FROM reach GROUP BY crash),
person AS (
    SELECT m.group_id, p.person_id, count(*) AS n
    FROM p JOIN member m ON m.crash = p.crash_record_id GROUP BY ALL)
SELECT crash, group_id, count(*) OVER (PARTITION BY group_id),
       (SELECT count(*) FROM person WHERE person.group_id = member.group_id),
       (SELECT count(*) FROM person WHERE person.group_id = member.group_id AND n > 1)
FROM member
"""
