"""Readings joined with the device registry as it stood when each reading was taken."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kgframe.operators.readings import export_window, period_spec, valid_discharge

#: Days in which a device's entries are compared with its readings.
BLOCK = 7 * 86400


def registry_spans(records: DataFrame, since: int, until: int) -> DataFrame:
    """From when to when each registry entry holds within [``since``, ``until``): (imei, model, site, start, end).

    An entry holds from ``valid_from`` until the device's next one; of entries from the same second, the one
    made last counts. All entries before ``since`` shrink to the last of them before any sorting, so what is
    sorted per device is bounded by the time span and not by the length of its history.
    """
    start = F.greatest("valid_from", F.lit(since)).alias("start")
    entry = F.max_by(F.struct("model", "site"), F.struct("valid_from", "record_id")).alias("entry")
    entries = records.where(F.col("valid_from") < until).groupBy("imei", start).agg(entry)
    end = F.lead("start", 1, until).over(Window.partitionBy("imei").orderBy("start"))
    return entries.withColumn("end", end).select("imei", "entry.model", "entry.site", "start", "end")


def with_registry(readings: DataFrame, records: DataFrame, since: int, until: int) -> DataFrame:
    """``readings`` of [``since``, ``until``) with the ``model`` and ``site`` that were valid at their ``ts``; null where
    the device had no entry yet.

    Both sides are cut into weeks, so a reading meets only the entries of its own week. A device with very
    many readings stays splittable: nothing needs its readings in one task or in order.
    """
    spans = registry_spans(records, since, until)
    weeks = F.sequence(F.expr(f"start DIV {BLOCK}"), F.expr(f"(end - 1) DIV {BLOCK}"))
    spans = spans.select(F.col("imei").alias("__imei"), "model", "site", "start", "end", F.explode(weeks).alias("week"))
    valid = (
        (F.col("imei") == F.col("__imei")) & (F.expr(f"ts DIV {BLOCK}") == F.col("week"))
        & (F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end"))
    )
    rows = readings.where((F.col("ts") >= since) & (F.col("ts") < until))
    return rows.join(spans, valid, "left").select(*readings.columns, "model", "site")


def model_kpis(readings: DataFrame, records: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Per device model, site and period: devices, readings and mean currents.

    The readings and periods are those of ``period_kpis``. Readings are summed per device first, which
    gives the number of devices without keeping sets of them.
    """
    since, until = export_window(as_of, period)
    seconds = period_spec(period)[0]
    usable = readings.where(valid_discharge()).select("imei", "ts", "current_discharge", "current_charge")
    start = F.floor(F.col("ts") / seconds) * seconds
    charge = F.when(~F.isnan("current_charge"), F.col("current_charge"))
    per_device = with_registry(usable, records, since, until).groupBy("model", "site", start.alias("start"), "imei").agg(
        F.count(F.lit(1)).alias("n"), F.sum("current_discharge").alias("discharge"), F.sum(charge).alias("charge"), F.count(charge).alias("n_charge")
    )
    return per_device.groupBy("model", "site", "start").agg(
        F.count("imei").alias("n_devices"), F.sum("n").alias("n_readings"),
        (F.sum("discharge") / F.sum("n")).alias("avg_discharge"),
        (F.sum("charge") / F.nullif(F.sum("n_charge"), F.lit(0))).alias("avg_charge"),
    ).select(
        "model", "site", F.timestamp_seconds("start").alias("period_start"), F.timestamp_seconds(F.col("start") + seconds).alias("period_end"),
        "n_devices", "n_readings", "avg_discharge", "avg_charge",
    )
