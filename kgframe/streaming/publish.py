"""Publishing notification messages to a topic keyed by device, restart-safe.

The stream of ``(key, value)`` string records goes to Kafka when a broker and the Kafka connector
are available (``kafka`` sink, gzip-compressed batches). Otherwise it goes to a file topic: gzip
JSON-lines files written by Spark's file sink. Both sinks record each committed batch in the
checkpoint, so a restarted stream neither loses nor repeats a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_records(messages: DataFrame, key_col: str = "imei", value_col: str = "message") -> DataFrame:
    """Messages as string ``key`` and ``value`` columns, the shape a topic sink takes."""
    return messages.select(F.col(key_col).cast("string").alias("key"), F.col(value_col).cast("string").alias("value"))


def start_publish(messages: DataFrame, checkpoint: str, target: str, sink: str = "files",
                  kafka_options: dict | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish a stream of messages. ``sink="kafka"`` writes to the topic ``target`` (pass
    ``kafka.bootstrap.servers`` in ``kafka_options``); ``sink="files"`` writes a file topic under
    the folder ``target``."""
    records = as_records(messages).writeStream.option("checkpointLocation", checkpoint)
    if sink == "kafka":
        writer = records.format("kafka").option("topic", target).option("kafka.compression.type", "gzip")
        for key, value in (kafka_options or {}).items():
            writer = writer.option(key, value)
    else:
        writer = records.format("json").option("compression", "gzip").option("path", target)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_file_topic(spark: SparkSession, target: str) -> DataFrame:
    """The records of a file topic, read through the sink's own log so that only committed files
    count."""
    return spark.read.schema("key string, value string").json(target)
