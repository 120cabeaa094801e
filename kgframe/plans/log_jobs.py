"""Jobs over container log records, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.operators import logs
from kgframe.plans.tables import table
from kgframe.session import join_path, work_dir

LOG_COLUMNS = ["line_id", "source", "message", "stream", "time", "ts"]
RECORD_SCHEMA = "line_id long, source string, message string, stream string, time string, ts timestamp, raw string, status string"


def _records(spark: SparkSession, base: str) -> DataFrame:
    """The records of a :func:`log_ingest` run; with its schema given, any status may be missing."""
    return spark.read.schema(RECORD_SCHEMA).parquet(join_path(base, "records"))


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_log_lines(table(spark, tables_dir, "log_lines"), "raw", ["line_id"])


def log_ingest(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Parsed records written as the Parquet log table; unparsable lines quarantined with their id.

    Each record is parsed once: one write partitioned by status holds both, the log table under
    ``base/records/status=parsed`` and the quarantine (``line_id``, ``raw``) under
    ``status=quarantined``.
    """
    base = base or work_dir(spark, "log-ingest")
    records = join_path(base, "records")
    logs.classify_logs(table(spark, tables_dir, "log_lines")).write.mode("error").partitionBy("status").parquet(records)
    return _records(spark, base).where("status = 'parsed'").select(*LOG_COLUMNS)


def log_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The quarantined lines of a :func:`log_ingest` run."""
    return _records(spark, base).where("status = 'quarantined'").select("line_id", "raw")


def log_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.stream_counts(logs.log_table(table(spark, tables_dir, "log_lines")))


# Reference SQL (DuckDB, over the raw tables as views) used to test parse_log_lines.
PARSE_LOG_LINES_SQL = """
SELECT line_id,
  CASE WHEN json_type(raw, '$.log.log') = 'VARCHAR' THEN json_extract_string(raw, '$.log.log') END AS message,
  CASE WHEN json_type(raw, '$.stream') = 'VARCHAR' THEN json_extract_string(raw, '$.stream') END AS stream,
  CASE WHEN json_type(raw, '$.time') = 'VARCHAR' THEN json_extract_string(raw, '$.time') END AS time
FROM log_lines WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM log_lines WHERE NOT json_valid(raw) OR json_type(CASE WHEN json_valid(raw) THEN raw ELSE '0' END) <> 'OBJECT'
"""
