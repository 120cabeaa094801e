"""A published table whose partitions are replaced one by one.

Each write puts the new partitions into a folder of its own, then adds one line per partition to a small
table of versions. Readers take every partition at its latest version. So a reader sees a write
completely or not at all, a failed write leaves nothing visible, and the files of partitions that a write
does not name stay as they are. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kgframe.session import join_path
from kgframe.sources.files import exists

_VERSIONS = "part string, version long, run string"


def _versions(spark: SparkSession, base: str) -> DataFrame:
    path = join_path(base, "versions")
    return spark.read.schema(_VERSIONS).parquet(path) if exists(spark, path) else spark.createDataFrame([], _VERSIONS)


def published_versions(spark: SparkSession, base: str) -> dict[str, int]:
    """The latest version of every partition."""
    return {row.part: row.version for row in _versions(spark, base).groupBy("part").agg(F.max("version").alias("version")).collect()}


def publish(rows: DataFrame, base: str, by: Column, version: int | None = None) -> int:
    """Replace the partitions of ``base`` that ``rows`` has, and add those that are new; the number of
    partitions written. ``by`` says which partition a row belongs to: a date or a number. Versions are
    counted from 1, unless the caller numbers them."""
    spark, run = rows.sparkSession, uuid.uuid4().hex
    folder = join_path(base, "data", f"run={run}")
    # Rows of one partition meet in few files; a large partition is still written by several tasks.
    rows.withColumn("part", by.cast("string")).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
    written = spark.read.schema(T.StructType([*rows.schema, T.StructField("part", T.StringType())])).parquet(folder).select("part").distinct()
    if version is None:
        version = max(published_versions(spark, base).values(), default=0) + 1
    lines = written.select("part", F.lit(version).cast("long").alias("version"), F.lit(run).alias("run")).collect()
    if lines:
        spark.createDataFrame(lines, _VERSIONS).coalesce(1).write.mode("append").parquet(join_path(base, "versions"))
    return len(lines)


def read_published(spark: SparkSession, base: str, schema: T.StructType, parts: list[str] | None = None) -> DataFrame:
    """The table at its latest version, or only the partitions named in ``parts``; empty if there are none.

    The list of partitions is read by the driver, so partition by something that grows with time and not
    with the rows.
    """
    versions = _versions(spark, base)
    if parts is not None:
        versions = versions.where(F.col("part").isin(parts))
    latest = versions.groupBy("part").agg(F.max_by("run", "version").alias("run")).collect()
    folders = [join_path(base, "data", f"run={row.run}", f"part={row.part}") for row in latest]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
