"""Structured Streaming jobs: graph statistics, windowed discharge, late-reading audit, log parsing
and notification ingest, each restart-safe.

Every job checkpoints its progress (and state, where it keeps any) under ``checkpoint``. Jobs that
write through ``foreachBatch`` give each micro-batch its own output folder ``.../batch=<id>`` and
overwrite it: Spark replays a batch with the same id and the same rows after a restart, so a replay
replaces its earlier partial output instead of adding to it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from kgframe.functions.terms import OBJECT_COLUMNS, SUBJECT_COLUMNS, TRIPLE_COLUMNS
from kgframe.operators.logs import classify_logs
from kgframe.operators.notifications import classify_messages, readings_of
from kgframe.operators.readings import TS_LIMIT, usable, valid_discharge
from kgframe.session import join_path
from kgframe.sinks.published import publish, published_versions, read_published
from kgframe.sources.files import read_parquet
from kgframe.sources.ntriples import parse_ntriples

STAT_KINDS = ["n_rows", "n_triples", "n_subjects", "n_predicates", "n_objects"]


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_folder(base: str, batch_id: int) -> str:
    return join_path(base, f"batch={batch_id}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_parquet(spark, path)
    except AnalysisException:
        return None


# ---------------------------------------------------------------------------------------------
# Graph statistics over arriving N-Triples lines


STAT_KEYS = "kind string, key string, n long"


def graph_stat_keys(lines: DataFrame) -> DataFrame:
    """The distinct ``(kind, key)`` pairs behind the graph statistics, with how often each occurs: whole
    triples, subjects, predicates and objects, and one empty key for all statements."""
    g = parse_ntriples(lines, "line", [])
    pairs = F.array(
        F.struct(F.lit("n_rows").alias("kind"), F.lit("").alias("key")),
        F.struct(F.lit("n_triples").alias("kind"), F.to_json(F.struct(*TRIPLE_COLUMNS)).alias("key")),
        F.struct(F.lit("n_subjects").alias("kind"), F.to_json(F.struct(*SUBJECT_COLUMNS)).alias("key")),
        F.struct(F.lit("n_predicates").alias("kind"), F.col("p").alias("key")),
        F.struct(F.lit("n_objects").alias("kind"), F.to_json(F.struct(*OBJECT_COLUMNS)).alias("key")),
    )
    return g.select(F.inline(pairs)).groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n"))


def start_graph_stats(lines: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Keep graph statistics of a stream of N-Triples lines (``line``) current in ``output``.

    Each batch leaves its distinct keys in files of its own, which the reader merges. So nothing is kept in
    the state store, however large the graph grows, and a batch replayed after a restart replaces its
    earlier files instead of being counted again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        graph_stat_keys(batch).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def graph_stats_result(spark: SparkSession, output: str) -> DataFrame:
    """The one-row statistics of everything that :func:`start_graph_stats` has read so far."""
    keys = spark.read.schema(STAT_KEYS).parquet(output)
    counts = keys.groupBy("kind", "key").agg(F.sum("n").alias("n")).groupBy("kind").agg(F.count(F.lit(1)).alias("keys"), F.sum("n").alias("n"))
    value = F.first(F.when(F.col("kind") == "n_rows", F.col("n")).otherwise(F.col("keys")))
    return counts.groupBy().pivot("kind", STAT_KINDS).agg(value).select(
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in STAT_KINDS]
    )


# ---------------------------------------------------------------------------------------------
# Hourly discharge averages that keep counting late readings


def start_windowed_discharge(readings: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Hourly (epoch-aligned, by ``ts``) discharge partial sums per device and metric, one partial
    table per batch. However late a reading arrives, its batch adds it to its window, and no state
    grows in the state store."""

    def write(batch: DataFrame, batch_id: int) -> None:
        start = (F.floor(F.col("ts") / F.lit(3600)) * F.lit(3600)).cast("long")
        partial = batch.where(valid_discharge()).groupBy("imei", "metric", start.alias("window_seconds")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("current_discharge").alias("total")
        )
        partial.write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return _start(readings.writeStream.foreachBatch(write), checkpoint, available_now)


def windowed_discharge_result(spark: SparkSession, output: str) -> DataFrame:
    """Current hourly averages: the partials of all batches summed per window."""
    parts = read_parquet(spark, output)
    return parts.groupBy("imei", "metric", "window_seconds").agg(
        F.sum("n").alias("n_readings"), F.sum("total").alias("total")
    ).select(
        "imei", "metric", F.timestamp_seconds("window_seconds").alias("window_start"), "n_readings",
        (F.col("total") / F.col("n_readings")).alias("avg_discharge"),
    )


def start_windowed_discharge_watermarked(readings: DataFrame, checkpoint: str, output: str, lateness: str = "1 day",
                                         available_now: bool = True) -> StreamingQuery:
    """Hourly discharge averages with Structured Streaming's own windowed aggregation.

    The event time is ``ts``; a watermark of ``lateness`` behind the latest event time lets Spark
    drop the state of old windows, so state stays bounded, at the price of ignoring readings that
    arrive later than that (use :func:`start_windowed_discharge` to count every reading). Updated
    windows are written per batch, and readers take each window's latest update.
    """
    events = readings.where(valid_discharge()).withColumn("event_time", F.timestamp_seconds("ts"))
    windows = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"), "imei", "metric")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.avg("current_discharge").alias("avg_discharge"))
        .select("imei", "metric", F.col("w.start").alias("window_start"), "n_readings", "avg_discharge")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(_batch_folder(output, batch_id))

    return _start(windows.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def windowed_discharge_watermarked_result(spark: SparkSession, output: str) -> DataFrame:
    """Each window's latest update written by :func:`start_windowed_discharge_watermarked`."""
    updates = read_parquet(spark, output)
    latest = F.max_by(F.struct("n_readings", "avg_discharge"), F.col("batch"))
    return updates.groupBy("imei", "metric", "window_start").agg(latest.alias("__w")).select(
        "imei", "metric", "window_start", "__w.n_readings", "__w.avg_discharge"
    )


# ---------------------------------------------------------------------------------------------
# Late readings behind a watermark


def _late_flags(rows: DataFrame, carried: dict, lateness: int, chunk_seconds: int = 60) -> DataFrame:
    """Flag rows whose ts is below (greatest ts of rows received strictly earlier) - lateness.

    The running maximum is split in two: the maximum of earlier arrival chunks (one small row per
    minute of arrivals, ordered in one window) and the running maximum inside the row's own chunk
    (a window per minute of arrivals), so no task sorts the whole batch. ``carried`` tells what came
    in earlier batches: the ``last`` arrival, the greatest ts ``upto`` and ``before`` it, so that rows
    arriving at the same time are never earlier than each other, however they are cut into batches.
    """
    micros = F.unix_micros(F.col("received_at"))
    chunked = rows.withColumn("__micros", micros).withColumn("__chunk", F.floor(micros / F.lit(chunk_seconds * 1_000_000)))
    chunk_max = chunked.groupBy("__chunk").agg(F.max("ts").alias("__cmax"))
    before = chunk_max.withColumn(
        "__before", F.max("__cmax").over(Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("__chunk", "__before")
    inside = Window.partitionBy("__chunk").orderBy("__micros").rangeBetween(Window.unboundedPreceding, -1)
    flagged = chunked.join(before, "__chunk").withColumn("__within", F.max("ts").over(inside))
    at_last = F.coalesce(F.col("__micros") == F.lit(carried["last"]), F.lit(False))
    known = F.when(at_last, F.lit(carried["before"])).otherwise(F.lit(carried["upto"])).cast("long")
    earlier = F.greatest(known, F.col("__before"), F.col("__within"))
    return flagged.withColumn("late", F.coalesce(F.col("ts") < earlier - F.lit(lateness), F.lit(False))).drop(
        "__micros", "__chunk", "__before", "__within"
    )


def start_late_audit(readings: DataFrame, checkpoint: str, output: str, lateness: int = 3600,
                     available_now: bool = True) -> StreamingQuery:
    """Audit readings arriving in ``received_at`` order against a watermark of the greatest ``ts`` seen
    so far minus ``lateness``: late rows go to ``output/late``, per-device counts to
    ``output/counts``. What later batches need to know is carried in ``output/state``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = _read_or_none(spark, join_path(output, "state"))
        carried = {"last": None, "before": None, "upto": None}
        if state is not None:
            latest = state.where((F.col("batch") < batch_id) & F.col("last").isNotNull()).orderBy(F.desc("batch")).first()
            carried = latest.asDict() if latest else carried
        rows = batch.where(usable())
        flagged = _late_flags(rows, carried, lateness).persist()
        flagged.where("late").drop("late").write.mode("overwrite").parquet(_batch_folder(join_path(output, "late"), batch_id))
        flagged.groupBy("imei").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("late")).alias("n_late")
        ).write.mode("overwrite").parquet(_batch_folder(join_path(output, "counts"), batch_id))
        arrivals = rows.groupBy(F.unix_micros("received_at").alias("last")).agg(F.max("ts").alias("ts"))
        before, upto, last = (F.lit(carried[k]).cast("long") for k in ("before", "upto", "last"))
        newest = arrivals.agg(F.greatest(F.max("last"), last).alias("newest"))
        arrivals.crossJoin(F.broadcast(newest)).agg(
            F.greatest(F.max("newest"), last).alias("last"),
            F.greatest(F.max(F.when(F.col("last") < F.col("newest"), F.col("ts"))), F.when(F.max("newest") > last, upto).otherwise(before)).alias("before"),
            F.greatest(F.max("ts"), upto).alias("upto"),
        ).write.mode("overwrite").parquet(
            _batch_folder(join_path(output, "state"), batch_id)
        )
        flagged.unpersist()

    return _start(readings.writeStream.foreachBatch(write), checkpoint, available_now)


def late_audit_result(spark: SparkSession, output: str) -> DataFrame:
    counts = read_parquet(spark, join_path(output, "counts"))
    return counts.groupBy("imei").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"))


# ---------------------------------------------------------------------------------------------
# Log records parsed as they arrive


def start_log_parse(logs: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Parse arriving log records into ``output/logs``; unparsable lines go to ``output/quarantine``.
    Each batch is parsed once and the classified records are reused for both outputs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        records = classify_logs(batch).persist()
        records.where(F.col("status") == "parsed").select("line_id", "source", "message", "stream", "time", "ts").write.mode(
            "overwrite"
        ).parquet(_batch_folder(join_path(output, "logs"), batch_id))
        records.where(F.col("status") == "quarantined").select("line_id", "raw").write.mode("overwrite").parquet(
            _batch_folder(join_path(output, "quarantine"), batch_id)
        )
        records.unpersist()

    return _start(logs.writeStream.foreachBatch(write), checkpoint, available_now)


def log_parse_result(spark: SparkSession, output: str) -> DataFrame:
    return read_parquet(spark, join_path(output, "logs")).drop("batch")


# ---------------------------------------------------------------------------------------------
# Notification messages upserted into the readings table


READING_KEY = ["imei", "metric", "ts"]
WINNER = ["received_at", "msg_id", "pos"]
CHANGES = "imei string, metric string, ts long, current_discharge double, current_charge double, received_at timestamp, msg_id long, pos int"
#: Partition of readings whose time lies before 1970 or after 2100; they may be of any day.
NO_DAY = -1


def _day() -> Column:
    """The partition of a reading: its day, counted from 1970."""
    ts = F.col("ts")
    return F.when((ts >= 0) & (ts < TS_LIMIT), F.floor(ts / 86400)).otherwise(NO_DAY).cast("long")


def _latest_readings(rows: DataFrame) -> DataFrame:
    winner = F.max_by(F.struct("current_discharge", "current_charge", *WINNER), F.struct(*WINNER))
    return rows.groupBy(*READING_KEY).agg(winner.alias("winner")).select(*READING_KEY, "winner.*")


def _open_changes(spark: SparkSession, output: str) -> dict[str, list[str]]:
    """The change folders of each day that are not compacted yet, from the file listing alone."""
    changes = join_path(output, "changes")
    compacted = published_versions(spark, join_path(output, "compacted"))
    found: dict[str, set[str]] = {}
    for file in spark.read.schema(CHANGES).parquet(changes).inputFiles():
        batch, day = re.search(r"/batch=(\d+)/day=(-?\d+)/", file).groups()
        if int(batch) >= compacted.get(day, 0):
            found.setdefault(day, set()).add(join_path(changes, f"batch={batch}", f"day={day}"))
    return {day: sorted(folders) for day, folders in found.items()}


def _readings_of_days(spark: SparkSession, output: str, changes: dict[str, list[str]], days: list[str] | None) -> DataFrame:
    """The latest readings of some days, or of all: what was compacted, merged with ``changes``."""
    schema = spark.createDataFrame([], CHANGES).schema
    rows = read_published(spark, join_path(output, "compacted"), schema, days)
    folders = [folder for some in changes.values() for folder in some]
    if folders:
        rows = rows.unionByName(spark.read.schema(schema).parquet(*folders))
    return _latest_readings(rows)


def compact_readings(spark: SparkSession, output: str, upto: int, least: int = 2) -> None:
    """Merge the change files of every day that has ``least`` or more of them, up to batch ``upto``."""
    changes = {day: folders for day, folders in _open_changes(spark, output).items() if len(folders) >= least}
    if changes:
        publish(_readings_of_days(spark, output, changes, list(changes)), join_path(output, "compacted"), _day(), upto + 1)


def start_notification_ingest(msgs: DataFrame, checkpoint: str, output: str, compact_every: int = 20,
                              available_now: bool = True) -> StreamingQuery:
    """Decode arriving messages and upsert their readings: per ``(imei, metric, ts)`` the reading of the
    latest received message wins (then the larger message id, then the later position). Rejected messages
    go to ``output/quarantine``.

    A batch writes only its own readings, as small files by day, and readers merge them. Every
    ``compact_every`` batches, the days with several such files are merged into one table. So a batch costs
    its own size, files of days without new readings stay as they are, and a replayed batch replaces its
    own files.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_messages(batch).persist()
        classified.where(F.col("status") == "rejected").select("msg_id", "reason").write.mode("overwrite").parquet(
            _batch_folder(join_path(output, "quarantine"), batch_id)
        )
        fresh = _latest_readings(readings_of(classified.where(F.col("status") == "accepted")))
        # Readings of one day meet in few files; a large day is still written by several tasks.
        by_day = fresh.withColumn("day", _day()).hint("rebalance", "day")
        by_day.write.mode("overwrite").partitionBy("day").parquet(_batch_folder(join_path(output, "changes"), batch_id))
        classified.unpersist()
        if (batch_id + 1) % compact_every == 0:
            compact_readings(batch.sparkSession, output, batch_id)

    return _start(msgs.writeStream.foreachBatch(write), checkpoint, available_now)


def notification_ingest_result(spark: SparkSession, output: str) -> DataFrame:
    """The current readings table; empty while no message has been accepted."""
    rows = _readings_of_days(spark, output, _open_changes(spark, output), None)
    return rows.select(*READING_KEY, "current_discharge", "current_charge")
