import statistics
from datetime import datetime, timezone

from pyspark.sql import functions as F

from kgframe.operators import anomalies, microblog
from kgframe.plans import graph_queries
from kgframe.plans.tables import statements


def test_language_classifier_held_out_accuracy(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    predicted = graph_queries.lang_tag_classifier(spark, sf)
    tweets = microblog.tweet_table(statements(spark, sf))
    held = tweets.where(
        (F.col("tweet_id").isNull() | (F.col("tweet_id") % 10 == 0))
        & F.col("lang").isNotNull()
        & (F.size(F.split(F.trim("text"), " +")) >= 3)
    )
    rows = predicted.join(held.select("tweet"), "tweet").collect()
    assert rows, "no held-out tweets"
    accuracy = sum(1 for r in rows if r.agrees) / len(rows)
    assert accuracy >= 0.9, accuracy


def test_discharge_anomalies_brute_force(spark):
    # Readings made up for the test: one device with a clear outlier, one too small to score.
    base = datetime(2025, 1, 1, tzinfo=timezone.utc)
    values = [1.0, 1.1, 0.9, 1.05, 0.95, 1.0, 1.02, 0.98, 1.01, 0.99, 9.0]
    rows = [("d1", "m", 1000 + i, v, 1.0, base) for i, v in enumerate(values)]
    rows += [("d2", "m", 1000, 50.0, 1.0, base), ("d2", "m", 1001, 1.0, 1.0, base)]
    df = spark.createDataFrame(rows, "imei string, metric string, ts long, current_discharge double, current_charge double, received_at timestamp")
    got = [(r.imei, r.ts) for r in anomalies.discharge_anomalies(df).collect()]
    med = statistics.median_low(values)
    mad = statistics.median_low([abs(v - med) for v in values])
    expected = [("d1", 1000 + i) for i, v in enumerate(values) if abs(0.6745 * (v - med) / mad) > 3.5]
    assert got == expected == [("d1", 1010)]
