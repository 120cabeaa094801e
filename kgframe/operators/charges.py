"""Charge over time from currents that hold between readings, and devices compared with their registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kgframe.operators.readings import utc_day

DAY = 86400
#: Seconds for which a reading's currents hold if no other reading follows.
HOLD = 21600


def held_days(hold: int = HOLD) -> Column:
    """The UTC days, counted from 1970, on which the currents of a reading may hold."""
    return F.sequence(F.floor(F.col("ts") / DAY), F.floor((F.col("ts") + hold - 1) / DAY))


def charge_balance(clean: DataFrame, hold: int = HOLD) -> DataFrame:
    """Per device, metric and UTC day: seconds covered, and ampere-hours discharged and charged.

    A reading's currents hold until the next reading of the same device and metric, for ``hold`` seconds at
    most, and are shared out at midnight. ``clean`` holds one reading per (imei, metric, ts), or one for each
    of its :func:`held_days`, in the column ``day``.

    A reading shortly before midnight counts among those of the next day, too. So every day is worked out by
    itself, and no task sorts a device's whole history.
    """
    known = clean.where(F.col("imei").isNotNull() & F.col("metric").isNotNull())
    parts = known if "day" in clean.columns else known.withColumn("day", F.explode(held_days(hold)))
    following = F.lead("ts").over(Window.partitionBy("imei", "metric", "day").orderBy("ts"))
    until = F.least(following, F.col("ts") + hold, (F.col("day") + 1) * DAY)  # a missing value counts as latest
    held = parts.withColumn("seconds", until - F.greatest("ts", F.col("day") * DAY)).where("seconds > 0")
    days = held.groupBy("imei", "metric", "day").agg(
        F.sum("seconds").alias("covered_seconds"),
        (F.sum(F.col("current_discharge") * F.col("seconds")) / 3600).alias("discharged_ah"),
        (F.sum(F.col("current_charge") * F.col("seconds")) / 3600).alias("charged_ah"),
    )
    return days.withColumn("day", utc_day(F.col("day") * DAY))


def registry_audit(clean: DataFrame, records: DataFrame) -> DataFrame:
    """Per device that sent readings or is registered: its readings, their first and last time, the time it is
    registered from, the readings before that, and a status.

    ``status`` is ``unregistered``, ``silent`` (no readings), ``late`` (readings before the registration) or
    ``ok``. Readings are counted by day first, so a device with very many is never gathered in one task.
    """
    registered = records.groupBy(F.trim("imei").alias("imei")).agg(F.min("valid_from").alias("registered_from"))
    n = F.count(F.lit(1)).alias("n")
    # Only on the day of its registration can a device have readings before and after it.
    days = clean.groupBy("imei", F.floor(F.col("ts") / DAY).alias("day")).agg(n, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    joined = days.join(registered, "imei", "full")
    before = F.when(F.col("registered_from").isNull() | (F.col("last_ts") < F.col("registered_from")), F.col("n"))
    split = (F.col("first_ts") < F.col("registered_from")) & (F.col("last_ts") >= F.col("registered_from"))
    totals = joined.groupBy("imei").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_readings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.min("registered_from").alias("registered_from"), F.coalesce(F.sum(before), F.lit(0)).alias("whole_days"), F.max(F.when(split, F.col("day"))).alias("split_day"),
    )
    split_days = totals.where("split_day IS NOT NULL").select("imei", F.col("split_day").alias("day"), "registered_from")
    partly = clean.withColumn("day", F.floor(F.col("ts") / DAY)).join(split_days, ["imei", "day"]).where("ts < registered_from").groupBy("imei").agg(n)
    uncovered = F.col("whole_days") + F.coalesce("n", F.lit(0))
    status = (
        F.when(F.col("registered_from").isNull(), "unregistered").when(F.col("n_readings") == 0, "silent").when(uncovered > 0, "late").otherwise("ok")
    )
    return totals.join(partly, "imei", "left").select(
        "imei", "n_readings", "first_ts", "last_ts", "registered_from", uncovered.alias("n_uncovered"), status.alias("status")
    )
