"""Keeping an expensive expression evaluated once per row.

Catalyst pushes a filter below the projection that computes the columns it reads, copying the
computation into the filter. For a cheap column that is what you want; for a parsed document or a
regular-expression match it means doing the work twice. A generator (``explode``) is a barrier:
its output is not an alias Catalyst can substitute, so work placed inside one happens once, and
filters on what it produces stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with column ``name`` = ``expr``, computed once per row even under later filters."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


def only_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, tested once, above the columns it reads."""
    kept = F.explode(F.array_compact(F.array(F.when(cond, F.lit(True)))))
    return df.select("*", kept.alias("__kept")).drop("__kept")
