"""Jobs that keep tables of readings and of their KPIs up to date.

Both tables are published by week. A load or refresh rewrites only the weeks whose content changes, and
doing it again changes nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import charges, registry
from kgframe.operators.clean_readings import (
    KEY,
    acceptable,
    clean_readings,
    discharge_kpis,
    latest_corrections,
    period_start,
    raw_times,
    repair_readings,
)
from kgframe.operators.readings import READING_COLUMNS, as_utc, period_spec, utc_day
from kgframe.plans.device_jobs import AS_OF
from kgframe.plans.tables import table
from kgframe.session import join_path, store, work_dir
from kgframe.sinks.published import publish, read_published
from kgframe.sources.files import exists, read_parquet

LAST_RUN = "2026-03-01T00:00:00Z"
KPI_KEY = ["imei", "metric", "period_start"]
#: Sums of the same readings in another order may differ in their last digits.
SAME = 1e-9


def _part(start: Column) -> Column:
    """The day that names a period's partition, whatever the session's time zone."""
    return utc_day(F.unix_seconds(start)).cast("string")


def _values(rows: DataFrame) -> list[str]:
    """The distinct values of a one-column table that grows with time only."""
    return [row[0] for row in rows.distinct().collect()]


def load_readings(readings: DataFrame, base: str) -> None:
    """Load received readings into the clean table ``base/readings`` and unusable ones into ``base/quarantine``.

    Rows are repaired, and each (imei, metric, ts) keeps its latest correction, also of earlier loads.
    Rejected rows are kept as they came, equal ones once.
    """
    spark, clean_base, quarantine = readings.sparkSession, join_path(base, "readings"), join_path(base, "quarantine")
    rows = readings.select(*READING_COLUMNS)
    marked = repair_readings(rows.withColumn("raw", F.struct(*READING_COLUMNS))).withColumn("usable", acceptable())

    rejected = marked.where(~F.col("usable")).select("raw.*")
    rejected = rejected.subtract(read_parquet(spark, quarantine)) if exists(spark, quarantine) else rejected.distinct()
    store(rejected, "rejected").write.mode("append").parquet(quarantine)

    week = _part(period_start("1W"))
    loaded = store(latest_corrections(marked.where("usable")), "loaded")
    known = read_published(spark, clean_base, loaded.schema, _values(loaded.select(week)))
    merged = store(latest_corrections(known.union(loaded.select(*known.columns))), "merged")
    changed = _values(merged.subtract(known).select(week))
    if changed:
        publish(merged.where(week.isin(changed)), clean_base, week)


def readings_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """All received readings loaded into a clean table, which is returned."""
    base = base or work_dir(spark, "readings")
    received = table(spark, tables_dir, "readings")
    load_readings(received, base)
    columns = [*KEY, "current_discharge", "current_charge", "received_at"]
    return read_published(spark, join_path(base, "readings"), received.select(*columns).schema)


def publish_kpis(readings: DataFrame, base: str, period: str = "1W") -> None:
    """Publish the KPIs of received readings: their number and mean discharge per device, metric and period."""
    kpis = discharge_kpis(latest_corrections(repair_readings(readings).where(acceptable())), period)
    publish(kpis, base, _part(F.col("period_start")))


def refresh_kpis(readings: DataFrame, base: str, since: datetime, period: str = "1W") -> DataFrame:
    """Bring published KPIs up to date with the readings received at or after ``since``.

    ``readings`` are all received ones. Only the KPIs that a new reading falls into are computed anew, from
    readings of those periods; the files of other periods stay. Returns these KPIs as they were (0
    readings and a null mean if there was none) and as they are: (imei, metric, period_start, n_before,
    avg_before, n_after, avg_after). A refresh that finds every KPI as published writes nothing.
    """
    spark, start = readings.sparkSession, period_start(period).alias("period_start")
    arrived = repair_readings(readings.where(F.col("received_at") >= F.lit(since))).where(acceptable())
    hit = store(arrived.select("imei", "metric", start).distinct(), "hit")
    first, last = hit.agg(F.min(F.unix_seconds("period_start")), F.max(F.unix_seconds("period_start"))).first()
    if first is None:
        first = last = 0
    near = repair_readings(readings.where(raw_times(first, last + period_spec(period)[0]))).where(acceptable())
    after = discharge_kpis(latest_corrections(near.withColumn("period_start", start).join(hit, KPI_KEY, "left_semi")), period)

    part = _part(F.col("period_start"))
    schema = after.schema
    before = read_published(spark, base, schema, _values(hit.select(part)))
    both = after.withColumnsRenamed({"n": "n_after", "avg": "avg_after"}).join(
        before.withColumnsRenamed({"n": "n_before", "avg": "avg_before"}), KPI_KEY, "left"
    )
    changes = store(both.select(*KPI_KEY, F.coalesce("n_before", F.lit(0)).alias("n_before"), "avg_before", "n_after", "avg_after"), "changes")

    moved = F.abs(F.col("avg_after") - F.col("avg_before")) > SAME * F.greatest(F.abs("avg_after"), F.abs("avg_before"))
    changed = _values(changes.where((F.col("n_before") != F.col("n_after")) | moved).select(part))
    if changed:
        untouched = read_published(spark, base, schema, changed).join(changes, KPI_KEY, "left_anti")
        renewed = changes.where(part.isin(changed)).select(*KPI_KEY, F.col("n_after").alias("n"), F.col("avg_after").alias("avg"))
        publish(untouched.unionByName(renewed), base, part)
    return changes


def kpi_refresh(spark: SparkSession, tables_dir: str, last_run: str = LAST_RUN, period: str = "1W", base: str | None = None) -> DataFrame:
    """KPIs published from what was received before ``last_run``, then refreshed with the rest."""
    base = base or work_dir(spark, "kpi-table")
    received, since = table(spark, tables_dir, "readings"), as_utc(last_run)
    publish_kpis(received.where(F.col("received_at") < F.lit(since)), base, period)
    return refresh_kpis(received, base, since, period)


def model_kpis(spark: SparkSession, tables_dir: str, period: str = "1D", as_of: str = AS_OF) -> DataFrame:
    """KPIs per device model and site, each reading under the registry entry valid at its time."""
    return registry.model_kpis(table(spark, tables_dir, "readings"), table(spark, tables_dir, "device_records"), period, as_utc(as_of))


def charge_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ampere-hours per device, metric and day."""
    return charges.charge_balance(clean_readings(table(spark, tables_dir, "readings"), charges.held_days()))


def device_registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that send without being registered, were registered too late or never send."""
    clean = store(clean_readings(table(spark, tables_dir, "readings")).select(*KEY), "clean")
    return charges.registry_audit(clean, table(spark, tables_dir, "device_records"))
