"""Running maximum over an ordered key without one task per group.

``prior_max`` gives each row the greatest value among rows of its group with a
smaller order key. A plain window partitioned by the group would put a whole
group in one task; a group can hold a large share of all rows. Instead the
order key is cut into blocks: each block's maximum is aggregated (a small
table), a prefix maximum over blocks comes from that table, and a window
inside each block, bounded by the block size, finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def prior_max(df: DataFrame, group: str, order: str, value: str, name: str = "prior",
              block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows of the same ``group`` whose
    ``order`` is strictly smaller; null when there is none."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / block_size).cast("long"))
    block_max = blocked.groupBy(group, "_block").agg(F.max(value).alias("_block_max"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = block_max.select(group, "_block",
                               F.max("_block_max").over(before).alias("_carried"))
    inside = Window.partitionBy(group, "_block").orderBy(order).rangeBetween(
        Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", F.max(value).over(inside))
    joined = within.join(carried, [group, "_block"], "left")
    return joined.withColumn(name, F.greatest("_within", "_carried")).drop(
        "_block", "_within", "_carried")
