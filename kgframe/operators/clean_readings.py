"""Readings repaired, checked and reduced to their latest corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.operators.readings import TS_LIMIT, period_spec

KEY = ["imei", "metric", "ts"]
VALUES = ["received_at", "current_discharge", "current_charge"]


def repair_readings(readings: DataFrame) -> DataFrame:
    """Known faults mended: spaces around imei and metric, capitals in metric, and times in milliseconds."""
    seconds = F.when(F.col("ts") >= TS_LIMIT, F.expr("ts DIV 1000")).otherwise(F.col("ts"))
    return readings.withColumns({"imei": F.trim("imei"), "metric": F.lower(F.trim("metric")), "ts": seconds})


def acceptable() -> Column:
    """Whether a repaired reading has a device, a metric, a time before 2100 and two finite currents."""
    present = (F.col("imei") != "") & (F.col("metric") != "") & (F.col("ts") >= 0) & (F.col("ts") < TS_LIMIT)
    for current in ("current_discharge", "current_charge"):
        # Comparing with infinity leaves out NaN, too, which counts as greater.
        present &= (F.col(current) < float("inf")) & (F.col(current) > float("-inf"))
    return F.coalesce(present, F.lit(False))


def latest_corrections(readings: DataFrame, key: list[str] = KEY) -> DataFrame:
    """One reading per device, metric and time: the one received last, then the greater currents."""
    latest = readings.groupBy(*key).agg(F.max(F.struct(*VALUES)).alias("latest"))
    return latest.select(*key, "latest.current_discharge", "latest.current_charge", "latest.received_at")


def clean_readings(readings: DataFrame, days: Column | None = None) -> DataFrame:
    """The usable readings, repaired, each at its latest correction.

    ``days`` is for steps that work by day: an array of the days that need a reading, computed from its
    ``ts``. The reading then comes once for each of them, with the column ``day``. All readings of a device,
    metric and day meet in one task, so those steps need no further shuffle.
    """
    usable = repair_readings(readings).where(acceptable())
    if days is None:
        return latest_corrections(usable)
    by_day = usable.withColumn("day", F.explode(days)).repartition("imei", "metric", "day")
    return latest_corrections(by_day, ["imei", "metric", "day", "ts"])


def period_start(period: str) -> Column:
    """Start of the period that holds a reading, as a time."""
    seconds = period_spec(period)[0]
    return F.timestamp_seconds(F.floor(F.col("ts") / seconds) * seconds)


def raw_times(since: int, until: int) -> Column:
    """Whether a reading as received, in seconds or milliseconds, is from [``since``, ``until``). Unlike a
    test of the repaired time, this one reaches the scan."""
    return F.col("ts").between(since, until - 1) | F.col("ts").between(since * 1000, until * 1000 - 1)


def discharge_kpis(clean: DataFrame, period: str) -> DataFrame:
    """Per device, metric and period: the number of readings ``n`` and their mean discharge ``avg``."""
    return clean.groupBy("imei", "metric", period_start(period).alias("period_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("current_discharge").alias("avg")
    )
