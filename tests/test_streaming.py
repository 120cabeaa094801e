"""Streaming jobs run over files arriving in two waves, with a stop in between, compared with the
batch computation over all rows."""

import glob
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kgframe.operators import notifications, readings, stats
from kgframe.sources.ntriples import parse_ntriples
from kgframe.streaming import jobs, publish


def _waves(spark, df, folder, n_files=4):
    """Write ``df`` as ``n_files`` Parquet files and return them in two halves."""
    df.repartition(n_files).write.parquet(folder)
    files = sorted(glob.glob(os.path.join(folder, "part-*.parquet")))
    return files[: len(files) // 2], files[len(files) // 2:]


def _run_twice(spark, df, tmp, start, **kwargs):
    first, second = _waves(spark, df, os.path.join(tmp, "cut"))
    inbox, checkpoint, output = (os.path.join(tmp, d) for d in ("inbox", "ckpt", "out"))
    os.makedirs(inbox)
    for wave in (first, second):
        for path in wave:
            os.link(path, os.path.join(inbox, os.path.basename(path)))
        source = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        start(source, checkpoint, output, **kwargs).awaitTermination()
    return output


# Notification messages made up for the test: a correction arriving later, a redelivery and a
# rejected payload.
T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)
MESSAGES = [
    (1, T0, '{"imei":"a","metric":"m","data":[{"timestamp":100,"currentDischarge":1.0,"currentCharge":2.0}]}'),
    (2, T0 + timedelta(hours=1), '{"imei":"a","metric":"m","data":[{"timestamp":100,"currentDischarge":5.0,"currentCharge":6.0},{"timestamp":200,"currentDischarge":1.5,"currentCharge":0.5}]}'),
    (3, T0 + timedelta(hours=2), '{"imei":"b","metric":"m","data":[{"timestamp":100,"currentDischarge":1.0,"currentCharge":1.0}]}'),
    (4, T0 + timedelta(hours=3), '{"imei":"b","metric":"m","data":[{"timestamp":100,"currentDischarge":1.0,"currentCharge":1.0}]}'),
    (5, T0 + timedelta(hours=4), '{"imei":"c","metric":"m","data":[{"timestamp":"100"}]}'),
    (6, T0 + timedelta(hours=5), '{"imei":"c","metric":"m","data":[{"timestamp":300,"currentDischarge":2,"currentCharge":3}]}'),
]


@pytest.mark.parametrize("compact_every", [1, 3, 100])
def test_notification_stream_upsert_equals_batch(spark, tmp_folder, compact_every):
    msgs = spark.createDataFrame(MESSAGES, "msg_id long, received_at timestamp, payload string")
    output = _run_twice(spark, msgs, tmp_folder, jobs.start_notification_ingest, compact_every=compact_every)
    got = sorted(map(tuple, jobs.notification_ingest_result(spark, output).collect()))
    want = sorted(map(tuple, notifications.collapse_readings(notifications.decode_notifications(msgs)).collect()))
    assert got == want
    assert ("a", "m", 100, 5.0, 6.0) in got


def test_a_batch_writes_one_file_for_each_day(spark, tmp_folder):
    # Messages made up for the test: forty devices that send at the start of three days.
    data = ",".join(f'{{"timestamp":{day * 86400},"currentDischarge":1,"currentCharge":2}}' for day in range(3))
    rows = [(i, T0, f'{{"imei":"{i}","metric":"m","data":[{data}]}}') for i in range(40)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # as if every shuffle partition were large
    try:
        output = _run_twice(spark, spark.createDataFrame(rows, "msg_id long, received_at timestamp, payload string"), tmp_folder, jobs.start_notification_ingest)
    finally:
        spark.conf.unset(merging)
    found = [os.path.dirname(path) for path in glob.glob(f"{output}/changes/*/*/*.parquet")]
    assert len(found) == len(set(found)) == 4 * 3
    assert jobs.notification_ingest_result(spark, output).count() == 120


def _files(folder):
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_a_batch_leaves_other_days_alone(spark, tmp_folder):
    # Made-up messages: two for the first day, then one for the second; one is of no real day.
    inbox, checkpoint, output = (os.path.join(tmp_folder, d) for d in ("inbox", "ckpt", "out"))
    payload = '{"imei":"a","metric":"m","data":[{"timestamp":%d,"currentDischarge":%d,"currentCharge":0}]}'
    seen = []
    for number, (ts, value) in enumerate([(100, 1), (100, 2), (90_000, 3), (10**15, 4)]):
        rows = spark.createDataFrame([(number, T0 + timedelta(hours=number), payload % (ts, value))], "msg_id long, received_at timestamp, payload string")
        rows.write.mode("append").parquet(inbox)
        jobs.start_notification_ingest(spark.readStream.schema(rows.schema).parquet(inbox), checkpoint, output, compact_every=2).awaitTermination()
        seen.append(_files(output))
    assert all(later.items() >= earlier.items() for earlier, later in zip(seen, seen[1:]))
    assert {path.split("part=")[1].split("/")[0] for path in seen[-1] if "/compacted/data" in path} == {"0"}
    assert sorted(r.current_discharge for r in jobs.notification_ingest_result(spark, output).collect()) == [2, 3, 4]


def test_rejected_messages_alone_give_an_empty_table(spark, tmp_folder):
    msgs = spark.createDataFrame([MESSAGES[4]], "msg_id long, received_at timestamp, payload string")
    output = _run_twice(spark, msgs, tmp_folder, jobs.start_notification_ingest, compact_every=1)
    result = jobs.notification_ingest_result(spark, output)
    assert result.columns == ["imei", "metric", "ts", "current_discharge", "current_charge"] and result.collect() == []


def test_graph_stats_stream_equals_batch(spark, tmp_folder, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/nt_lines.parquet")
    output = _run_twice(spark, lines, tmp_folder, jobs.start_graph_stats)
    got = tuple(jobs.graph_stats_result(spark, output).collect()[0])
    assert got == tuple(stats.graph_stats(parse_ntriples(lines)).collect()[0])
    assert not os.path.exists(os.path.join(tmp_folder, "ckpt", "state"))


def test_windowed_discharge_and_late_audit(spark, tmp_folder, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    out = _run_twice(spark, rows, os.path.join(tmp_folder, "w"), jobs.start_windowed_discharge)
    got = {(r.imei, r.metric, r.window_start): (r.n_readings, round(r.avg_discharge, 9))
           for r in jobs.windowed_discharge_result(spark, out).collect()}
    batch = (
        rows.where(readings.valid_discharge())
        .groupBy("imei", "metric", F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("current_discharge").alias("a"))
        .collect()
    )
    assert got == {(r.imei, r.metric, r.w): (r.n, round(r.a, 9)) for r in batch}

    ordered = rows.orderBy("received_at")
    audit = _run_twice(spark, ordered.coalesce(1), os.path.join(tmp_folder, "l"), jobs.start_late_audit)
    counts = {r.imei: r.n_rows for r in jobs.late_audit_result(spark, audit).collect()}
    usable = rows.where(readings.usable()).groupBy("imei").count().collect()
    assert counts == {r.imei: r["count"] for r in usable}


def test_publish_to_file_topic_survives_restart(spark, tmp_folder):
    messages = spark.createDataFrame([(f"d{i % 3}", f'{{"n":{i}}}') for i in range(20)], "imei string, message string")
    output = _run_twice(spark, messages, tmp_folder, publish.start_publish)
    got = sorted(map(tuple, publish.read_file_topic(spark, output).collect()))
    assert got == sorted(map(tuple, messages.select(F.col("imei").alias("key"), F.col("message").alias("value")).collect()))
    assert all(p.endswith(".gz") for p in glob.glob(os.path.join(output, "part-*")))


def test_watermarked_windows_equal_batch_when_nothing_is_too_late(spark, tmp_folder, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/readings.parquet")
    out = _run_twice(spark, rows, tmp_folder, jobs.start_windowed_discharge_watermarked, lateness="3650 days")
    got = {(r.imei, r.metric, r.window_start): (r.n_readings, round(r.avg_discharge, 9))
           for r in jobs.windowed_discharge_watermarked_result(spark, out).collect()}
    batch = (
        rows.where(readings.valid_discharge())
        .groupBy("imei", "metric", F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("current_discharge").alias("a"))
        .collect()
    )
    assert got == {(r.imei, r.metric, r.w): (r.n, round(r.a, 9)) for r in batch}


def test_late_audit_in_arrival_order_matches_brute_force(spark, tmp_folder, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/readings.parquet")
    cut = os.path.join(tmp_folder, "cut")
    rows.repartitionByRange(6, "received_at").sortWithinPartitions("received_at").write.parquet(cut)
    files = sorted(glob.glob(os.path.join(cut, "part-*.parquet")))
    base = time.time() - 100
    for i, path in enumerate(files):
        os.utime(path, (base + i, base + i))
    inbox, checkpoint, output = (os.path.join(tmp_folder, d) for d in ("inbox", "ckpt", "out"))
    os.makedirs(inbox)
    for wave in (files[:3], files[3:]):
        for path in wave:
            os.link(path, os.path.join(inbox, os.path.basename(path)))
        source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        jobs.start_late_audit(source, checkpoint, output).awaitTermination()
    got = {r.imei: (r.n_rows, r.n_late) for r in jobs.late_audit_result(spark, output).collect()}

    pdf = rows.where(readings.usable()).select("imei", "ts", "received_at").toPandas().sort_values("received_at")
    earlier = pdf.groupby("received_at").ts.max().sort_index().cummax().shift(1)
    pdf["late"] = (pdf.ts < pdf.received_at.map(earlier) - 3600).fillna(False)
    want = {k: (len(g), int(g.late.sum())) for k, g in pdf.groupby("imei")}
    assert got == want
