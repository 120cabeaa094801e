"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component).

    ``links`` has the long columns ``a`` and ``b``. Every round connects each id's neighbours with the
    smallest of them, alternating between neighbours above and below the id, until only links to the
    smallest id of each component are left. The number of rounds grows with the logarithm of a
    component's size; every round is checkpointed.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
        # Larger neighbours move to the smallest one.
        large = both.where("b > a").join(least, F.col("a") == F.col("id")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        # Smaller neighbours, and the id itself, move to the smallest one.
        lowest = large.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        small = large.join(lowest, F.col("a") == F.col("id"))
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(lowest.select("id", "least"))
        following = small.where("a <> b").distinct().checkpoint()
        if following.count() == links.count() and following.exceptAll(links).isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        links = following
