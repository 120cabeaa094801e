"""Container JSON log records: ``{"log": {"log": "..."}, "stream": "stdout|stderr", "time": "...Z"}``.

Records are parsed into VARIANTs so that a field is taken only when it holds a JSON string, and
unparsable lines are told apart from records with missing fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.once import only_where, with_column_once
from kgframe.functions.json_checks import field, is_object, is_string, parse, string_at

# ISO-8601 UTC times: date, time, optional fraction, and Z or +00:00.
ISO_UTC = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|\+00:00)\z"


def iso_utc_timestamp(text: Column) -> Column:
    """A UTC time string as a timestamp, the fraction cut to microseconds; null when the text is not
    an ISO-8601 date-time ending in ``Z`` or ``+00:00`` or not a real time."""
    frac = F.regexp_extract(text, ISO_UTC, 3)
    rebuilt = F.concat(
        F.regexp_extract(text, ISO_UTC, 1), F.lit("T"), F.regexp_extract(text, ISO_UTC, 2),
        F.substring(frac, 1, 7), F.lit("Z"),
    )
    return F.when(text.rlike(ISO_UTC), rebuilt.try_cast("timestamp"))


def _parsed(logs: DataFrame, raw_col: str) -> DataFrame:
    return with_column_once(logs, "__doc", parse(F.col(raw_col)))


def _fields(keep: list[str]) -> list:
    doc = F.col("__doc")
    return [
        *keep,
        string_at(doc, "$.log.log").alias("message"),
        string_at(doc, "$.stream").alias("stream"),
        string_at(doc, "$.time").alias("time"),
    ]


def parse_log_lines(logs: DataFrame, raw_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """``message`` (``log.log``), ``stream`` and ``time`` of each record, each null when the record is
    not a complete JSON object or the field is absent or not a string."""
    return _parsed(logs, raw_col).select(*_fields(keep or []))


def _accepted(doc: Column) -> Column:
    inner = field(doc, "$.log")
    return is_object(doc) & is_object(inner) & is_string(field(inner, "$.log"))


def accepted_log_record(raw: Column) -> Column:
    """True when ``raw`` is a JSON object whose ``log`` is an object holding a string ``log``."""
    return _accepted(parse(raw))


def log_table(logs: DataFrame, raw_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Accepted records as ``message, stream, time, ts`` (``ts`` the parsed UTC time or null).
    Each record is parsed once."""
    keep = keep if keep is not None else [c for c in ("line_id", "source") if c in logs.columns]
    accepted = only_where(_parsed(logs, raw_col), _accepted(F.col("__doc")))
    return accepted.select(*_fields(keep)).withColumn("ts", iso_utc_timestamp(F.col("time")))


def classify_logs(logs: DataFrame, raw_col: str = "raw", keep: list[str] | None = None) -> DataFrame:
    """Every record once, with ``status`` ``parsed`` (the log-table columns filled) or
    ``quarantined`` (only ``raw`` kept), so one pass feeds both the log table and the quarantine."""
    keep = keep if keep is not None else [c for c in ("line_id", "source") if c in logs.columns]
    parsed = _parsed(logs, raw_col)
    ok = _accepted(F.col("__doc"))
    fields = parsed.select(*_fields(keep), ok.alias("__ok"), F.col(raw_col).alias("__raw"))
    return fields.select(
        *keep,
        *[F.when(F.col("__ok"), F.col(c)).alias(c) for c in ("message", "stream", "time")],
        F.when(F.col("__ok"), iso_utc_timestamp(F.col("time"))).alias("ts"),
        F.when(~F.col("__ok"), F.col("__raw")).alias("raw"),
        F.when(F.col("__ok"), F.lit("parsed")).otherwise(F.lit("quarantined")).alias("status"),
    )


def unparsable_logs(logs: DataFrame, raw_col: str = "raw") -> DataFrame:
    """Records that are not JSON objects with a string ``log.log``."""
    return only_where(_parsed(logs, raw_col), ~_accepted(F.col("__doc"))).drop("__doc")


def stream_counts(table: DataFrame) -> DataFrame:
    """Hourly lines and error lines (third space-separated token exactly ``ERROR``) per stream.
    Hours are UTC hours computed from the epoch, so the session time zone does not shift them."""
    third = F.try_element_at(F.split(F.col("message"), " ", -1), F.lit(3))
    return (
        table.where(F.col("ts").isNotNull())
        .groupBy("stream", F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / F.lit(3600)) * F.lit(3600)).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.when(third == F.lit("ERROR"), 1).otherwise(0)).cast("bigint").alias("n_error"),
        )
    )
