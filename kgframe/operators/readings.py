"""Device current readings: validity, reporting periods, lookbacks, daily changes, gaps, duplicates,
quantiles, latest state and notification messages.

Readings arrive dirty (null or millisecond ``ts``, NaN currents, re-sent rows, late corrections)
and one device sends a large share of all rows, so every per-device job is either a grouped
aggregate that Spark combines map-side or a window over a table whose size per device is bounded
by time, never by the device's row count.
"""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Epoch seconds of 2100-01-01T00:00:00Z: later values are taken to be milliseconds or garbage.
TS_LIMIT = 4102444800

# Reporting period codes (case-sensitive): bucket length in seconds, hours, lookback in months.
# Any other code means one hour with a two-month lookback.
PERIODS = {
    "1M": (28 * 86400, 672, 13),
    "1W": (7 * 86400, 168, 5),
    "1D": (86400, 24, 4),
}
DEFAULT_PERIOD = (3600, 1, 2)


def period_spec(code: str) -> tuple[int, int, int]:
    """``(bucket_seconds, hours, lookback_months)`` of a period code."""
    return PERIODS.get(code, DEFAULT_PERIOD)


def months_before(as_of: datetime, months: int) -> datetime:
    """``as_of`` minus calendar months, the day clamped to the month's end, time of day kept."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    year, month = divmod(total, 12)
    day = min(as_of.day, calendar.monthrange(year, month + 1)[1])
    return as_of.replace(year=year, month=month + 1, day=day)


def epoch_seconds(ts: datetime) -> int:
    return int((ts.astimezone(timezone.utc) if ts.tzinfo else ts.replace(tzinfo=timezone.utc)).timestamp())


def usable(ts: Column | None = None, metric: Column | None = None) -> Column:
    """A reading with a metric and an epoch-second ``ts`` before 2100."""
    ts = F.col("ts") if ts is None else ts
    metric = F.col("metric") if metric is None else metric
    return ts.isNotNull() & metric.isNotNull() & (ts >= 0) & (ts < TS_LIMIT)


def valid_discharge() -> Column:
    """Usable, with a discharge current that is neither null nor NaN."""
    d = F.col("current_discharge")
    return usable() & d.isNotNull() & ~F.isnan(d)


def valid_pair() -> Column:
    """Usable, with both currents present and not NaN."""
    d, c = F.col("current_discharge"), F.col("current_charge")
    return usable() & d.isNotNull() & ~F.isnan(d) & c.isNotNull() & ~F.isnan(c)


def utc_day(seconds: Column) -> Column:
    """The UTC calendar day of an epoch second, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def period_buckets(df: DataFrame, ts_col: str, period: str) -> DataFrame:
    """Each row with a non-null timestamp, tagged with its epoch-aligned period bucket
    (``period_start``, ``period_end``, ``period_hours``). One-week buckets start on Thursday."""
    seconds, hours, _ = period_spec(period)
    micros = F.unix_micros(F.col(ts_col))
    start_micros = F.floor(micros / F.lit(seconds * 1_000_000)) * F.lit(seconds * 1_000_000)
    start = F.timestamp_micros(start_micros.cast("long"))
    return df.where(F.col(ts_col).isNotNull()).select(
        "*",
        start.alias("period_start"),
        F.timestamp_micros((start_micros + F.lit(seconds * 1_000_000)).cast("long")).alias("period_end"),
        F.lit(hours).cast("int").alias("period_hours"),
    )


def lookback_filter(df: DataFrame, ts_col: str, as_of: datetime, months: int | None = None, period: str | None = None) -> DataFrame:
    """Rows whose timestamp, floored to a whole second, is at or after ``as_of`` minus N calendar
    months (N given, or the period code's lookback). A naive ``as_of`` is taken as UTC. The bound is
    a literal, so it pushes down to the scan."""
    if months is None:
        months = period_spec(period or "")[2]
    cutoff = months_before(as_of, months)
    cutoff = cutoff.astimezone(timezone.utc) if cutoff.tzinfo else cutoff.replace(tzinfo=timezone.utc)
    return df.where(F.col(ts_col) >= F.lit(cutoff))


def day_before(df: DataFrame, seconds_col: str = "ts", zone: str = "UTC", name: str = "ts_day_before") -> DataFrame:
    """Add the epoch second one calendar day before ``seconds_col`` in ``zone`` (a day may have 23 or
    25 hours across a clock change). Null stays null."""
    s = F.col(seconds_col)
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        shifted = s - F.lit(86400)
    else:
        local = F.from_utc_timestamp(F.timestamp_seconds(s), zone)
        shifted = F.unix_seconds(F.to_utc_timestamp(local - F.expr("INTERVAL 1 DAY"), zone))
    return df.withColumn(name, shifted.cast("bigint"))


def daily_discharge_change(readings: DataFrame) -> DataFrame:
    """Per device, metric and UTC day: mean discharge, the mean of the calendar day before (null when
    that day has no reading) and the change between them."""
    daily = (
        readings.where(valid_discharge())
        .groupBy("imei", "metric", utc_day(F.col("ts")).alias("day"))
        .agg(F.avg("current_discharge").alias("avg_discharge"))
    )
    prev = daily.select("imei", "metric", F.date_add("day", 1).alias("day"), F.col("avg_discharge").alias("prev_avg"))
    return daily.join(prev, ["imei", "metric", "day"], "left").select(
        "imei", "metric", "day", "avg_discharge", "prev_avg", (F.col("avg_discharge") - F.col("prev_avg")).alias("change")
    )


def reading_gaps(readings: DataFrame, gap: int = 21600) -> DataFrame:
    """Silences longer than ``gap`` seconds between consecutive distinct readings of a device and metric.

    Readings are first reduced to the first and last ``ts`` of each ``gap``-long time bucket. Two
    readings in one bucket are never more than ``gap`` apart, so every gap runs from the last reading
    of a bucket to the first of the next non-empty one. The window then sorts at most one row per
    bucket per device, however many readings the device sends.
    """
    buckets = (
        readings.where(usable())
        .groupBy("imei", "metric", F.floor(F.col("ts") / F.lit(gap)).alias("bucket"))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    order = Window.partitionBy("imei", "metric").orderBy("bucket")
    return (
        buckets.withColumn("next_ts", F.lead("first_ts").over(order))
        .where(F.col("next_ts") - F.col("last_ts") > F.lit(gap))
        .select(
            "imei",
            "metric",
            F.col("last_ts").alias("gap_start"),
            F.col("next_ts").alias("gap_end"),
            (F.col("next_ts") - F.col("last_ts")).alias("gap_seconds"),
        )
    )


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Readings (same device, metric and ts) held by two or more rows, with the number of distinct
    current pairs among them (null equals null, NaN equals NaN)."""
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("imei", "metric", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("current_discharge", "current_charge")).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def discharge_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of discharge per device and metric.

    Each value is a reading of the group whose rank is within ``n / accuracy`` of the exact rank.
    The sketches are merged across tasks, so a hot device costs a fixed-size summary per task.
    """
    return (
        readings.where(valid_discharge())
        .groupBy("imei", "metric")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.percentile_approx("current_discharge", [0.5, 0.95, 0.99], accuracy).alias("__q"),
        )
        .select("imei", "metric", "n_readings", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])
    )


READING_COLUMNS = ["imei", "metric", "ts", "current_discharge", "current_charge", "received_at"]


def latest_per_key(rows: DataFrame, keys=("imei", "metric")) -> DataFrame:
    """One row per key: greatest ts, then received_at, then discharge, then charge (null lowest, NaN
    highest). ``max_by`` keeps one partial winner per task, so a hot key collapses map-side."""
    ordering = F.struct("ts", "received_at", "current_discharge", "current_charge")
    others = [c for c in READING_COLUMNS if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), ordering).alias("__w")).select(
        *keys, *[F.col("__w")[c].alias(c) for c in others]
    )


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into a latest-reading state: changed keys are updated, new keys inserted, none
    deleted. The rule is associative, so merging the same batch again changes nothing."""
    return latest_per_key(state.select(*READING_COLUMNS).unionByName(batch.select(*READING_COLUMNS)))


def period_kpis(readings: DataFrame, period: str, as_of: datetime) -> DataFrame:
    """Per device, metric and period bucket within the period's lookback before ``as_of``: readings,
    mean discharge and mean charge (null and NaN charges left out)."""
    seconds, hours, months = period_spec(period)
    lo, hi = epoch_seconds(months_before(as_of, months)), epoch_seconds(as_of)
    charge = F.col("current_charge")
    start = F.floor(F.col("ts") / F.lit(seconds)) * F.lit(seconds)
    return (
        readings.where(valid_discharge() & (F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
        .groupBy("imei", "metric", start.alias("__start"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.avg("current_discharge").alias("avg_discharge"),
            F.avg(F.when(~F.isnan(charge), charge)).alias("avg_charge"),
        )
        .select(
            "imei",
            "metric",
            F.timestamp_seconds(F.col("__start")).alias("period_start"),
            F.timestamp_seconds(F.col("__start") + F.lit(seconds)).alias("period_end"),
            F.lit(hours).cast("int").alias("period_hours"),
            "n_readings",
            "avg_discharge",
            "avg_charge",
        )
    )


def encode_notifications(readings: DataFrame, since: int | None = None, until: int | None = None) -> DataFrame:
    """Pack readings into one JSON notification message per device, metric and UTC day.

    ``message`` is ``{"imei", "metric", "data": [{"timestamp", "currentDischarge", "currentCharge"}]}``
    with data sorted by timestamp, discharge, charge; repeated rows stay. Grouping per day bounds
    the size of one message by a day of one device's readings. ``since``/``until`` bound ``ts``.
    """
    cond = valid_pair()
    if since is not None:
        cond = cond & (F.col("ts") >= F.lit(since))
    if until is not None:
        cond = cond & (F.col("ts") < F.lit(until))
    element = F.struct(
        F.col("ts").alias("timestamp"),
        F.col("current_discharge").alias("currentDischarge"),
        F.col("current_charge").alias("currentCharge"),
    )
    grouped = readings.where(cond).groupBy("imei", "metric", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"), F.sort_array(F.collect_list(element)).alias("data")
    )
    return grouped.select(
        "imei", "metric", "day", "n_readings",
        F.to_json(F.struct("imei", "metric", "data")).alias("message"),
    )


def export_window(as_of: datetime, period: str) -> tuple[int, int]:
    """``[as_of - lookback months, as_of)`` in epoch seconds for a period code."""
    return epoch_seconds(months_before(as_of, period_spec(period)[2])), epoch_seconds(as_of)


def as_utc(ts: str) -> datetime:
    """Parse an ISO-8601 time; a missing zone means UTC."""
    value = datetime.fromisoformat(ts.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


