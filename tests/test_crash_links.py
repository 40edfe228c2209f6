"""Groups of linked crashes, on rows made up for the test."""

import random
from collections import defaultdict

from roadlens.plans.crash_links import linked_crash_groups


def _groups(rows):
    """Merge crashes person by person in plain Python."""
    group = {}
    for _, crashes in _by_person(rows).items():
        merged = set().union(*(group.get(c, {c}) for c in crashes))
        group.update(dict.fromkeys(merged, merged))
    people = _by_person(rows)
    out = set()
    for crash, members in group.items():
        inside = [p for p, crashes in people.items() if crashes & members]
        if len(members) > 1:
            out.add((crash, min(members), len(members), len(inside),
                     sum(len(people[p]) > 1 for p in inside)))
    return out


def _by_person(rows):
    people = defaultdict(set)
    for person, crash in rows:
        if person is not None and crash is not None:
            people[person].add(crash)
    return people


def test_groups_equal_a_merge_in_plain_python(spark):
    rng = random.Random(7)
    chain = [(f"link{i}", f"c{j:03}") for i in range(60) for j in (i, i + 1)]
    busy = [("everywhere", f"b{i}") for i in range(300)] + [(f"guest{i}", "b7") for i in range(200)]
    loose = [(f"p{rng.randrange(150)}", f"x{rng.randrange(200)}") for _ in range(220)]
    odd = [(None, "x1"), (None, "c001"), ("p1", None), ("alone", "z"), ("", "é"), ("", "Z"), ("", "")]
    rows = chain + busy + loose + odd
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + rows[:100], "person_id string, crash_record_id string")
    got = [tuple(r) for r in linked_crash_groups(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _groups(rows)


def test_no_people_and_no_shared_people_give_no_groups(spark):
    schema = "person_id string, crash_record_id string"
    assert linked_crash_groups(spark.createDataFrame([], schema)).isEmpty()
    assert linked_crash_groups(spark.createDataFrame([("a", "1"), ("b", "1"), ("a", "1")], schema)).isEmpty()
