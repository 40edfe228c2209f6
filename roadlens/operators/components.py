"""Connected components of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` holds pairs of keys in columns ``a`` and ``b``; order, repeats and links
    of a key to itself don't matter, and pairs with a null are left out. Returns ``node``
    and ``component``, one row for each node that has a link to another one.

    Alternating star contraction: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until only stars are left. That takes
    a number of rounds logarithmic in the longest chain. The smallest neighbour is an
    aggregate with map-side combining, and joins bring it back to the links, so a node
    with very many links does not need a task of its own.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = materialize(links.where("a <> b").select(high, low).distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        after = materialize(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        inner = after.select(F.col("v").alias("u")).distinct()
        done = after.join(inner, "u", "left_semi").isEmpty() and \
            after.groupBy("u").count().where("count > 1").isEmpty()
        stars = after
        if done:
            roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
