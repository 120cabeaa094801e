"""Transitive closure of a hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.session import ensure_checkpoints


def transitive_closure(edges: DataFrame, sub: str, sup: str) -> DataFrame:
    """All pairs (``sub``, ``sup``) joined by a chain of one or more edges, with ``min_depth``, the length
    of the shortest chain. A node is paired with itself only when it lies on a cycle.

    Every round joins the pairs found so far with each other, so the chains double in length and a
    chain of n edges takes about log2(n) rounds. Each round is checkpointed.
    """
    ensure_checkpoints(edges.sparkSession)
    shortest = F.min("min_depth").cast("int").alias("min_depth")
    pairs = edges.select(sub, sup).distinct().withColumn("min_depth", F.lit(1)).checkpoint()
    size = None
    while True:
        # Rounds only add pairs or shorten chains, so equal totals mean that nothing changed.
        before, size = size, pairs.agg(F.count(F.lit(1)), F.sum("min_depth")).first()
        if size == before or size[0] == 0:
            return pairs
        first, second = pairs.alias("first"), pairs.alias("second")
        joined = first.join(second, F.col(f"first.{sup}") == F.col(f"second.{sub}")).select(
            F.col(f"first.{sub}").alias(sub), F.col(f"second.{sup}").alias(sup),
            (F.col("first.min_depth") + F.col("second.min_depth")).alias("min_depth"),
        )
        pairs = pairs.unionByName(joined).groupBy(sub, sup).agg(shortest).checkpoint()
