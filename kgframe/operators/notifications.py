"""Device notification messages: JSON ``{"imei", "metric", "data": [{"timestamp", "currentDischarge",
"currentCharge"}]}`` checked, unpacked into readings, counted by rejection reason and collapsed.

Every check is a column expression over a parsed VARIANT, so validation, unpacking and rejection
counting are one pass over the messages in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.functions.once import only_where, with_column_once
from kgframe.functions.json_checks import field, is_array, is_integer, is_number, is_object, is_string, parse

# Rejection reasons, in the order payloads are checked.
REASONS = ("malformed_json", "missing_imei", "missing_metric", "missing_data", "bad_element")


def _good_element(e: Column) -> Column:
    return (
        is_object(e)
        & is_integer(field(e, "$.timestamp"))
        & is_number(field(e, "$.currentDischarge"))
        & is_number(field(e, "$.currentCharge"))
    )


def checked_messages(msgs: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Messages with ``__doc`` (the parsed payload), ``__data`` and ``reason``, the first rule the
    payload breaks (null when accepted). Each payload is parsed once."""
    parsed = with_column_once(msgs, "__doc", parse(F.col(payload_col)))
    with_data = parsed.select("*", F.try_variant_get("__doc", "$.data", "array<variant>").alias("__data"))
    doc, data = F.col("__doc"), F.col("__data")
    reason = (
        F.when(~is_object(doc), F.lit("malformed_json"))
        .when(~is_string(field(doc, "$.imei")), F.lit("missing_imei"))
        .when(~is_string(field(doc, "$.metric")), F.lit("missing_metric"))
        .when(~is_array(field(doc, "$.data")), F.lit("missing_data"))
        .when(~F.forall(data, _good_element), F.lit("bad_element"))
    )
    return with_data.select("*", reason.alias("reason"))


def decode_notifications(msgs: DataFrame, payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """One row per data element of each accepted message: ``pos`` (0-based), ``imei``, ``metric``,
    ``ts``, ``current_discharge``, ``current_charge``. Rejected messages and empty data give none."""
    keep = keep if keep is not None else [c for c in ("msg_id", "received_at") if c in msgs.columns]
    checked = checked_messages(msgs, payload_col)
    elements = checked.select(
        *keep,
        F.try_variant_get("__doc", "$.imei", "string").alias("imei"),
        F.try_variant_get("__doc", "$.metric", "string").alias("metric"),
        F.posexplode(F.when(F.col("reason").isNull(), F.col("__data"))).alias("pos", "__e"),
    )
    return elements.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "imei",
        "metric",
        F.try_variant_get("__e", "$.timestamp", "bigint").alias("ts"),
        F.try_variant_get("__e", "$.currentDischarge", "double").alias("current_discharge"),
        F.try_variant_get("__e", "$.currentCharge", "double").alias("current_charge"),
    )


ELEMENT = "struct<pos:int,ts:bigint,current_discharge:double,current_charge:double>"


def classify_messages(msgs: DataFrame, payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Every message once: ``status`` ``accepted`` (``imei``, ``metric`` and its ``readings`` array
    filled) or ``rejected`` (``reason`` and ``payload`` kept), so one parse feeds both the readings
    table and the quarantine."""
    keep = keep if keep is not None else [c for c in ("msg_id", "received_at") if c in msgs.columns]
    checked = checked_messages(msgs, payload_col)
    ok = F.col("reason").isNull()
    readings = F.transform(
        F.col("__data"),
        lambda e, i: F.struct(
            i.cast("int").alias("pos"),
            F.try_variant_get(e, "$.timestamp", "bigint").alias("ts"),
            F.try_variant_get(e, "$.currentDischarge", "double").alias("current_discharge"),
            F.try_variant_get(e, "$.currentCharge", "double").alias("current_charge"),
        ),
    )
    return checked.select(
        *keep,
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        "reason",
        F.when(~ok, F.col(payload_col)).alias("payload"),
        F.when(ok, F.try_variant_get("__doc", "$.imei", "string")).alias("imei"),
        F.when(ok, F.try_variant_get("__doc", "$.metric", "string")).alias("metric"),
        F.when(ok, readings).cast(f"array<{ELEMENT}>").alias("readings"),
    )


def readings_of(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per reading of the accepted messages of :func:`classify_messages`."""
    keep = keep if keep is not None else [c for c in ("msg_id", "received_at") if c in classified.columns]
    return classified.select(*keep, "imei", "metric", F.inline(F.col("readings"))).select(
        *keep, "pos", "imei", "metric", "ts", "current_discharge", "current_charge"
    )


def rejected_messages(msgs: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Messages that break a rule, with the first ``reason``."""
    return only_where(checked_messages(msgs, payload_col), F.col("reason").isNotNull()).drop("__doc", "__data")


def rejection_counts(msgs: DataFrame, payload_col: str = "payload", id_col: str = "msg_id") -> DataFrame:
    """Per reason that occurs: rejected messages and the smallest message id with it."""
    return rejected_messages(msgs, payload_col).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_messages"), F.min(id_col).alias("first_msg_id")
    )


def collapse_readings(decoded: DataFrame) -> DataFrame:
    """One reading per ``(imei, metric, ts)``: the currents of the latest received message, then the
    larger message id, then the later position. Redelivered messages add no rows."""
    order = F.struct("received_at", "msg_id", "pos")
    return decoded.groupBy("imei", "metric", "ts").agg(
        F.max_by(F.struct("current_discharge", "current_charge"), order).alias("__w")
    ).select("imei", "metric", "ts", "__w.current_discharge", "__w.current_charge")


def json_line_summary(parsed: DataFrame, variant_col: str = "v") -> DataFrame:
    """``imei``, ``metric`` (strings or null) and ``n_elements`` (length of an array ``data``) of
    JSON lines read as one VARIANT column; malformed lines give three nulls."""
    v = F.col(variant_col)
    data = field(v, "$.data")
    return parsed.select(
        F.when(is_string(field(v, "$.imei")), F.try_variant_get(v, "$.imei", "string")).alias("imei"),
        F.when(is_string(field(v, "$.metric")), F.try_variant_get(v, "$.metric", "string")).alias("metric"),
        F.when(is_array(data), F.size(F.try_variant_get(v, "$.data", "array<variant>"))).cast("int").alias("n_elements"),
    )
