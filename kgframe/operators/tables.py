"""Table-level helpers that apply to any DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, n: int = 10, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (else in no particular order).

    With an order, Spark plans a top-n: each task keeps its own first ``n`` rows and only those
    are merged, so the whole table is never sorted or gathered.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
