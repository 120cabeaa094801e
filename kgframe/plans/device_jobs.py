"""Jobs over device readings and notification messages, one function per job.

Each takes the session and the dataset folder; jobs that store results write under a fresh folder
below the cluster's checkpoint root (or the ``base`` given) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.operators import anomalies, notifications, readings
from kgframe.operators.readings import as_utc, export_window
from kgframe.plans.tables import table
from kgframe.session import join_path, store, work_dir
from kgframe.sinks.files import read_entity_json, write_entity_json, write_parquet, write_run
from kgframe.sources.files import read_parquet

AS_OF = "2026-04-01T00:00:00Z"
RUN_TS = "2026-04-01T06:30:00Z"
STATE_SPLIT = "2026-01-01T00:00:00Z"

#: Characters from which on a message may be written by another task than its device's other messages.
LARGE_MESSAGE = 250_000


def period_buckets(spark: SparkSession, tables_dir: str, period: str = "1W") -> DataFrame:
    return readings.period_buckets(table(spark, tables_dir, "readings"), "received_at", period)


def lookback_filter(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, period: str = "1W") -> DataFrame:
    return readings.lookback_filter(table(spark, tables_dir, "readings"), "received_at", as_utc(as_of), period=period)


def day_before(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return readings.day_before(table(spark, tables_dir, "readings"), "ts", zone)


def daily_discharge_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.daily_discharge_change(table(spark, tables_dir, "readings"))


def reading_gaps(spark: SparkSession, tables_dir: str, gap: int = 21600) -> DataFrame:
    return readings.reading_gaps(table(spark, tables_dir, "readings"), gap)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.duplicate_readings(table(spark, tables_dir, "readings"))


def approx_discharge_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.discharge_quantiles(table(spark, tables_dir, "readings"))


def encode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.encode_notifications(table(spark, tables_dir, "readings"))


def period_kpis(spark: SparkSession, tables_dir: str, period: str = "1D", as_of: str = AS_OF,
                run_ts: str = RUN_TS, base: str | None = None) -> DataFrame:
    """KPIs per device, metric and period, written as Parquet under ``base/KPIs/period/date/time``."""
    base = base or work_dir(spark, "kpis")
    kpis = readings.period_kpis(table(spark, tables_dir, "readings"), period, as_utc(as_of))
    folder = write_run(kpis, base, "KPIs", period, as_utc(run_ts))
    return read_parquet(spark, folder)


def device_state_upsert(spark: SparkSession, tables_dir: str, split_at: str = STATE_SPLIT, base: str | None = None) -> DataFrame:
    """Latest reading per device and metric: the state of rows received before ``split_at`` is
    written first, then the later rows are merged in as one batch and the merged state written."""
    base = base or work_dir(spark, "device-state")
    rows = table(spark, tables_dir, "readings").where(F.col("metric").isNotNull() & F.col("ts").isNotNull())
    cut = F.lit(as_utc(split_at))
    initial = join_path(base, "state-0")
    write_parquet(readings.latest_per_key(rows.where(F.col("received_at") < cut)), initial, "error")
    merged = readings.merge_latest(read_parquet(spark, initial), rows.where(F.col("received_at") >= cut))
    final = join_path(base, "state-1")
    write_parquet(merged, final, "error")
    return read_parquet(spark, final)


def _export_messages(messages: DataFrame, base: str, period: str, run_ts: str) -> str:
    """Messages as JSON, one folder per metric and device; returns the run folder.

    One task writes all messages of a folder, into one file. Only large messages, those of devices with very
    many readings a day, are shared out by day.
    """
    own_task = F.when(F.length("message") >= LARGE_MESSAGE, F.col("day"))
    return write_entity_json(messages, base, period, as_utc(run_ts), spread_by=(own_task,))


def notification_export(spark: SparkSession, tables_dir: str, period: str = "1D", as_of: str = AS_OF,
                        run_ts: str = RUN_TS, base: str | None = None) -> DataFrame:
    """Recent readings packed into messages and exported per metric and device under the run folder."""
    base = base or work_dir(spark, "notification-export")
    since, until = export_window(as_utc(as_of), period)
    messages = store(readings.encode_notifications(table(spark, tables_dir, "readings"), since, until), "messages")
    _export_messages(messages, base, period, run_ts)
    return messages


def write_entity_json_roundtrip(spark: SparkSession, tables_dir: str, period: str = "1D", run_ts: str = RUN_TS,
                                base: str | None = None) -> DataFrame:
    """Messages exported per metric and device, read back with the keys from the folder names."""
    base = base or work_dir(spark, "entity-json")
    messages = readings.encode_notifications(table(spark, tables_dir, "readings"))
    folder = _export_messages(messages, base, period, run_ts)
    return read_entity_json(spark, folder, "day date, message string").select("metric", "id", "day", "message")


def write_run_roundtrip(spark: SparkSession, tables_dir: str, step: str = "KPIs", period: str = "1W",
                        run_ts: str = RUN_TS, base: str | None = None) -> DataFrame:
    base = base or work_dir(spark, "runs")
    folder = write_run(table(spark, tables_dir, "readings"), base, step, period, as_utc(run_ts))
    return read_parquet(spark, folder)


def decode_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.decode_notifications(table(spark, tables_dir, "notification_msgs"), keep=["msg_id"])


def notification_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.rejection_counts(table(spark, tables_dir, "notification_msgs"))


def notification_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Accepted readings collapsed per (imei, metric, ts) into the readings table; rejected messages
    quarantined with their reason. Payloads are parsed once into a staging table partitioned by
    status, which both outputs read."""
    base = base or work_dir(spark, "notification-ingest")
    staged = join_path(base, "messages")
    classified = notifications.classify_messages(table(spark, tables_dir, "notification_msgs"))
    classified.write.mode("error").partitionBy("status").parquet(staged)
    # With its schema given, the table can be read when one status, or both, have no messages.
    messages = spark.read.schema(classified.schema).parquet(staged)
    write_parquet(messages.where("status = 'rejected'").select("msg_id", "reason", "payload"),
                  join_path(base, "quarantine"), "error")
    accepted = messages.where("status = 'accepted'")
    target = join_path(base, "readings")
    write_parquet(notifications.collapse_readings(notifications.readings_of(accepted)), target, "error")
    return read_parquet(spark, target)


def discharge_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    return anomalies.discharge_anomalies(table(spark, tables_dir, "readings"), threshold)


# Reference SQL (DuckDB, over the raw tables as views) used to test the queries above.
DUPLICATE_READINGS_SQL = """
SELECT imei, metric, ts, count(*)::BIGINT AS n_rows,
       count(DISTINCT {'d': current_discharge, 'c': current_charge})::BIGINT AS n_versions
FROM readings WHERE ts IS NOT NULL
GROUP BY imei, metric, ts HAVING count(*) >= 2
"""

DAILY_DISCHARGE_CHANGE_SQL = """
WITH v AS (
  SELECT * FROM readings
  WHERE ts IS NOT NULL AND metric IS NOT NULL AND current_discharge IS NOT NULL
    AND NOT isnan(current_discharge) AND ts >= 0 AND ts < 4102444800),
d AS (
  SELECT imei, metric, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, avg(current_discharge) AS avg_discharge
  FROM v GROUP BY 1, 2, 3)
SELECT a.imei, a.metric, a.day, a.avg_discharge, b.avg_discharge AS prev_avg,
       a.avg_discharge - b.avg_discharge AS change
FROM d a LEFT JOIN d b ON a.imei = b.imei AND a.metric = b.metric AND b.day = a.day - 1
"""

READING_GAPS_SQL = """
WITH u AS (SELECT DISTINCT imei, metric, ts FROM readings
           WHERE ts IS NOT NULL AND metric IS NOT NULL AND ts >= 0 AND ts < 4102444800),
s AS (SELECT imei, metric, ts, lead(ts) OVER (PARTITION BY imei, metric ORDER BY ts) AS nxt FROM u)
SELECT imei, metric, ts AS gap_start, nxt AS gap_end, nxt - ts AS gap_seconds FROM s WHERE nxt - ts > 21600
"""

# The first rule each notification payload breaks (null when accepted), shared by two queries below.
NOTIFICATION_REASONS_SQL = """
WITH v AS (SELECT msg_id, payload FROM notification_msgs WHERE json_valid(payload)),
c AS (
  SELECT msg_id,
    CASE WHEN json_type(payload) <> 'OBJECT' THEN 'malformed_json'
         WHEN coalesce(json_type(payload, '$.imei'), '') <> 'VARCHAR' THEN 'missing_imei'
         WHEN coalesce(json_type(payload, '$.metric'), '') <> 'VARCHAR' THEN 'missing_metric'
         WHEN coalesce(json_type(payload, '$.data'), '') <> 'ARRAY' THEN 'missing_data'
         WHEN NOT coalesce(list_bool_and(list_transform(CAST(json_extract(payload, '$.data[*]') AS JSON[]), lambda e:
              json_type(e) = 'OBJECT'
              AND coalesce(json_type(e, '$.timestamp') IN ('BIGINT', 'UBIGINT'), false)
              AND coalesce(json_type(e, '$.currentDischarge') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false)
              AND coalesce(json_type(e, '$.currentCharge') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'), false))), true)
         THEN 'bad_element' END AS reason
  FROM v
  UNION ALL
  SELECT msg_id, 'malformed_json' FROM notification_msgs WHERE NOT json_valid(payload))
"""

NOTIFICATION_REJECTS_SQL = NOTIFICATION_REASONS_SQL + """
SELECT reason, count(*)::BIGINT AS n_messages, min(msg_id) AS first_msg_id FROM c WHERE reason IS NOT NULL GROUP BY reason
"""

DECODE_NOTIFICATIONS_SQL = NOTIFICATION_REASONS_SQL + """,
ok AS (SELECT n.msg_id, n.payload FROM notification_msgs n JOIN c USING (msg_id) WHERE c.reason IS NULL),
e AS (SELECT msg_id, payload, unnest(CAST(json_extract(payload, '$.data[*]') AS JSON[])) AS el,
             unnest(range(CAST(json_array_length(payload, '$.data') AS BIGINT))) AS pos FROM ok)
SELECT msg_id, CAST(pos AS INTEGER) AS pos, json_extract_string(payload, '$.imei') AS imei,
       json_extract_string(payload, '$.metric') AS metric,
       CAST(json_extract(el, '$.timestamp') AS BIGINT) AS ts,
       CAST(json_extract(el, '$.currentDischarge') AS DOUBLE) AS current_discharge,
       CAST(json_extract(el, '$.currentCharge') AS DOUBLE) AS current_charge
FROM e
"""

# The readings table of the accepted messages: per key, the currents of the latest message.
NOTIFICATION_INGEST_SQL = NOTIFICATION_REASONS_SQL + """,
ok AS (SELECT n.msg_id, n.received_at, n.payload FROM notification_msgs n JOIN c USING (msg_id) WHERE c.reason IS NULL),
e AS (SELECT msg_id, received_at, payload, unnest(CAST(json_extract(payload, '$.data[*]') AS JSON[])) AS el,
             unnest(range(CAST(json_array_length(payload, '$.data') AS BIGINT))) AS pos FROM ok),
r AS (SELECT json_extract_string(payload, '$.imei') AS imei, json_extract_string(payload, '$.metric') AS metric,
             CAST(json_extract(el, '$.timestamp') AS BIGINT) AS ts,
             CAST(json_extract(el, '$.currentDischarge') AS DOUBLE) AS d, CAST(json_extract(el, '$.currentCharge') AS DOUBLE) AS c,
             received_at, msg_id, pos FROM e)
SELECT imei, metric, ts, arg_max(d, (received_at, msg_id, pos)) AS current_discharge, arg_max(c, (received_at, msg_id, pos)) AS current_charge
FROM r GROUP BY imei, metric, ts
"""
