"""Patterns of fatal crashes: right for nulls and repeated crashes, and rare patterns aren't shuffled."""

from collections import Counter
from itertools import product

from roadlens.plans.crash_patterns import CIRCUMSTANCES, fatal_crash_patterns

_COLUMNS = ", ".join(f"{c} string" for c in [*CIRCUMSTANCES, "injuries_fatal"])


def _crashes():
    """Made-up crashes: some repeated, some without a value, and each with its own rare cause or none."""
    rows = [(*("ab"[(i >> k) & 1] if (i + k) % 7 else None for k in range(7)), f"rare {i}" if i % 3 else "common",
             ["0", "1", None, "x", " 2 "][i % 5]) for i in range(120)]
    return rows + rows[:40]


def test_patterns_equal_those_counted_one_by_one(spark):
    rows, crashes, fatal = _crashes(), Counter(), Counter()
    for *values, injured in rows:
        for pattern in product(*({None, v} for v in values)):
            crashes[pattern] += 1
            fatal[pattern] += injured in ("1", " 2 ")
    n, dead = len(rows), fatal[(None,) * 8]
    expected = {(*p, c, fatal[p]): fatal[p] / c / (dead / n) for p, c in crashes.items() if c * 100 >= 5 * n and any(p)}
    got = fatal_crash_patterns(spark.createDataFrame(rows, _COLUMNS), percent=5).collect()
    assert len(got) == len(expected) > 100
    assert all(abs(expected[tuple(r)[:-1]] - r.lift) < 1e-9 for r in got)


def test_no_crashes_have_no_patterns(spark):
    assert fatal_crash_patterns(spark.createDataFrame([], _COLUMNS)).collect() == []
    assert fatal_crash_patterns(spark.createDataFrame([(None,) * 9], _COLUMNS)).collect() == []


def test_crashes_are_not_repeated_for_every_choice_of_circumstances(spark):
    plan = fatal_crash_patterns(spark.createDataFrame(_crashes(), _COLUMNS))._jdf.queryExecution().optimizedPlan()
    nodes, repeats = [plan], []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Expand":
            repeats.append(node.projections().size())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert repeats == [16, 16]  # not 256, most of them for patterns too rare to be listed
