"""Band tables that turn integers into report labels.

Each table lists inclusive ranges ``(low, high, label)``; ``high`` of None means
no upper bound. Values outside every range take the table's default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the driver and involvement reports (ages above zero only).
AGE_BANDS = [(1, 25, "<25"), (26, 35, "25-35"), (36, 60, "36-60"), (61, 70, "60-70"),
             (71, None, "70+")]

# Age bands of the fatal-cause report; null, negative and over 65 fall to '60+'.
FATAL_AGE_BANDS = [(0, 20, "<21"), (21, 25, "21-25"), (26, 35, "26-35"), (36, 65, "36-65")]
FATAL_AGE_DEFAULT = "60+"

# Periods of the day by crash hour; every other hour, and null, is night time.
PERIODS = [(5, 9, "morning"), (10, 13, "late morning"), (14, 19, "afternoon")]
PERIOD_DEFAULT = "night time"
PERIOD_LABELS = ["afternoon", "late morning", "morning", "night time"]

# Congestion levels by traffic speed; anything else, null included, has no value.
CONGESTION_LEVELS = [
    (-1, -1, "UNKNOWN"),
    (0, 0, "NO_TRAFFIC"),
    (1, 10, "HIGH_CONGESTION"),
    (11, 15, "MODERATE_CONGESTION"),
    (16, 25, "MILD_CONGESTION"),
    (26, 35, "BASIC_UNBLOCKED"),
    (36, None, "UNBLOCKED"),
]
CONGESTION_DEFAULT = "NO_VALUE"
UNKNOWN_LEVEL = "UNKNOWN"
HIGH_CONGESTION = "HIGH_CONGESTION"


def band(value, table, default: str | None = None) -> Column:
    """Label integer ``value`` by the range of ``table`` that holds it.

    The labels of every integer from just below the lowest bound to just above
    the highest are laid out in one array, and the value, clamped into that
    span, indexes it. The value is referenced once: a filter on a band is
    pushed below the projection that defines the value and inlines its
    definition, so a chain of comparisons would copy a costly value (a parsed
    JSON field, say) into every branch.
    """
    v = F.col(value) if isinstance(value, str) else value
    lowest = min(low for low, _, _ in table) - 1
    highest = max(low if high is None else high for low, high, _ in table) + 1
    labels = []
    for x in range(lowest, highest + 1):
        hit = [label for low, high, label in table if low <= x and (high is None or x <= high)]
        labels.append(hit[0] if hit else default)
    # Nulls clamp to the lowest slot, which is below every range.
    clamped = F.least(F.greatest(v.cast("int"), F.lit(lowest)), F.lit(highest))
    return F.element_at(F.array(*[F.lit(x) for x in labels]).cast("array<string>"),
                        clamped - F.lit(lowest - 1))


def age_band(age) -> Column:
    return band(age, AGE_BANDS)


def fatal_age_band(age) -> Column:
    return band(age, FATAL_AGE_BANDS, FATAL_AGE_DEFAULT)


def period_of_day(hour) -> Column:
    return band(hour, PERIODS, PERIOD_DEFAULT)


def congestion_level(traffic) -> Column:
    return band(traffic, CONGESTION_LEVELS, CONGESTION_DEFAULT)


def age_band_labels() -> list[str]:
    return [label for _, _, label in AGE_BANDS]
