"""Abnormal discharge readings per device and metric, by a robust z-score.

The score is ``0.6745 * (x - median) / MAD`` over the valid readings of one device and metric; a
reading is abnormal when its absolute score exceeds the threshold (3.5 by default). One aggregation
gives each group's quantiles as a fixed-size sketch, merged across tasks, and both median and MAD
follow from them. So a device sending a third of all rows costs one sketch per task, not a sort of
its history. Groups whose MAD is 0 need the mean deviation of all their readings, which a second
aggregation gives exactly: a single far reading weighs no more in it than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.operators.readings import valid_discharge

KEYS = ["imei", "metric"]
#: Steps between the least and the greatest reading of a group; even, so that one is the median.
STEPS = 400


def discharge_anomalies(readings: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Valid readings whose discharge is abnormal for their device and metric, with the group's
    median, MAD and the reading's score.

    Where more than half of a group's readings are equal, its MAD is 0; the mean absolute deviation
    then takes its place, as ``(x - median) / (1.2533 * mean)``. A group of equal readings has no
    abnormal one.
    """
    valid = readings.where(valid_discharge()).select(*KEYS, "ts", "received_at", "current_discharge")
    quantiles = F.percentile_approx("current_discharge", [i / STEPS for i in range(STEPS + 1)], accuracy)
    groups = valid.groupBy(*KEYS).agg(quantiles.alias("__q"), F.percentile_approx("current_discharge", 0.5, accuracy).alias("median"))
    groups = groups.withColumn("__off", F.array_sort(F.transform("__q", lambda q: F.abs(q - F.col("median"))))).select(
        *KEYS,
        "median",
        F.get("__off", F.lit(STEPS // 2)).alias("mad"),
    )
    off = F.col("current_discharge") - F.col("median")
    means = valid.join(groups.where("mad = 0").select(*KEYS, "median"), KEYS).groupBy(*KEYS).agg(F.avg(F.abs(off)).alias("__mean"))
    groups = groups.join(means, KEYS, "left")
    score = F.when(F.col("mad") > 0, F.lit(0.6745) * off / F.col("mad")).when(F.col("__mean") > 0, off / (F.lit(1.2533) * F.col("__mean")))
    scored = valid.join(groups, KEYS).withColumn("score", score)
    return scored.where(F.abs("score") > threshold).select(*KEYS, "ts", "received_at", "current_discharge", "median", "mad", "score")
