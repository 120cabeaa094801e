"""Columnar and semi-structured file sources: Parquet, Avro and JSON lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kgframe.functions.json_checks import parse
from kgframe.functions.once import with_column_once

# The Avro file format class, named directly so that reads and writes need no short-name lookup.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan without schema merging. A missing path raises instead of returning no rows."""
    return spark.read.option("mergeSchema", "false").parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        read_parquet(spark, path)
    except AnalysisException:
        return False
    return True


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Avro scan with the schema embedded in the files."""
    return spark.read.format(AVRO).load(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              variant_column: str | None = None, line_sep: str | None = None) -> DataFrame:
    """JSON-lines scan, one row per line. Malformed lines become rows of nulls (PERMISSIVE mode).

    Pass a schema in production: inference reads the data an extra time. With ``variant_column``,
    each line is kept whole as one VARIANT column, so that JSON types can be checked exactly (a
    quoted number stays a string) and lines with different shapes need no common schema; a line that
    is not exactly one JSON value is null. ``line_sep`` is for files whose records do not end in a line
    break.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    if variant_column:
        return with_column_once(reader.text(path), variant_column, parse(F.col("value"))).select(variant_column)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
