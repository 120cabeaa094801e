"""Round trips through the file sources and sinks, each into a fresh folder below the checkpoint root.

They are the library's own proof that a format keeps every value: nulls, NaN, microseconds, white
space and repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgframe.operators import tables
from kgframe.plans.tables import table
from kgframe.session import work_dir
from kgframe.sinks.files import write_avro, write_parquet
from kgframe.sources.files import read_avro, read_parquet


def read_parquet_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = work_dir(spark, "readings-parquet")
    write_parquet(table(spark, tables_dir, "readings"), folder, "error")
    return read_parquet(spark, folder)


def read_avro_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = work_dir(spark, "readings-avro")
    write_avro(table(spark, tables_dir, "readings"), folder, "error")
    return read_avro(spark, folder)


def write_parquet_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite twice, then append once: every row ends up exactly twice."""
    folder = work_dir(spark, "readings-modes")
    rows = table(spark, tables_dir, "readings")
    write_parquet(rows, folder, "overwrite")
    write_parquet(rows, folder, "overwrite")
    write_parquet(rows, folder, "append")
    return read_parquet(spark, folder)


def write_avro_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write in mode error to a new path, then in mode ignore, which leaves it as it was."""
    folder = work_dir(spark, "readings-avro-modes")
    rows = table(spark, tables_dir, "readings")
    write_avro(rows, folder, "error")
    write_avro(rows, folder, "ignore")
    return read_avro(spark, folder)


def preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` notification messages by message id, all columns unchanged."""
    return tables.preview(table(spark, tables_dir, "notification_msgs"), n, ["msg_id"])
