"""File sinks: Parquet, Avro and CSV in any save mode, run folders and per-entity JSON exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.session import join_path
from kgframe.sources.files import AVRO

#: Stands for an empty key in a folder name, where Spark would write and read it as null.
EMPTY_KEY = "\u0001"

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def _mode(mode: str) -> str:
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    return mode


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet. ``overwrite`` replaces earlier output, ``append`` adds to it, ``ignore`` leaves an
    existing path untouched and ``error`` raises on one."""
    df.write.mode(_mode(mode)).parquet(path)


def write_avro(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write Avro in any save mode; the schema travels in the files."""
    df.write.format(AVRO).mode(_mode(mode)).save(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write gzip-compressed CSV with a header line. Leading and trailing white space is kept and an
    empty string is written quoted, so it reads back as an empty string rather than null."""
    (
        df.write.mode(_mode(mode))
        .option("header", "true")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back with its header and an explicit schema.

    A quoted empty field is an empty string and an unquoted one is null: the null marker is set to
    a character that never occurs, because with the default both would read as null.
    """
    return (
        spark.read.option("header", "true")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("multiLine", "true")
        .schema(schema)
        .csv(path)
    )


def run_folder(base: str, step: str | None, period: str, run_ts: datetime) -> str:
    """``base/step/period/yyyyMMdd/HHmmss`` for a run time (taken in UTC); ``step`` may be omitted."""
    ts = run_ts.astimezone(timezone.utc) if run_ts.tzinfo else run_ts
    parts = [base] + ([step] if step else []) + [period, ts.strftime("%Y%m%d"), ts.strftime("%H%M%S")]
    return join_path(*parts)


def write_run(df: DataFrame, base: str, step: str, period: str, run_ts: datetime, mode: str = "error") -> str:
    """Store a result table as Parquet in its own run folder and return the folder. A run at another
    time writes a sibling folder, so earlier runs stay as they were."""
    folder = run_folder(base, step, period, run_ts)
    write_parquet(df, folder, mode)
    return folder


def write_entity_json(
    df: DataFrame, base: str, period: str, run_ts: datetime, metric_col: str = "metric", id_col: str = "imei",
    mode: str = "error", spread_by: tuple[str | Column, ...] = (),
) -> str:
    """Export rows as JSON under ``base/period/yyyyMMdd/HHmmss/metric=M/id=I/``, one folder per metric
    and entity. Rows are clustered by the two keys first, so each folder holds few files; the keys
    leave the rows and live in the folder names. ``spread_by`` gives further columns that share a
    folder's rows out over several tasks, each of which writes a file of its own there. They should be
    null, or the same, for all but the largest rows: a column that differs from row to row makes about
    as many files as rows."""
    folder = run_folder(base, None, period, run_ts)
    out = df.withColumnRenamed(metric_col, "metric").withColumnRenamed(id_col, "id")
    named = out.withColumns({key: F.when(F.col(key) == "", F.lit(EMPTY_KEY)).otherwise(F.col(key)) for key in ("metric", "id")})
    # Making a folder and its file takes longer than writing the rows, so the folders are dealt out to many tasks,
    # however few bytes they hold; without a number, adaptive execution would merge small tasks.
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named.repartition(n_tasks, "metric", "id", *spread_by).write.mode(_mode(mode)).partitionBy("metric", "id").json(folder)
    return folder


def read_entity_json(spark: SparkSession, folder: str, fields: str) -> DataFrame:
    """Rows written by :func:`write_entity_json`: ``fields`` (DDL), ``metric`` and ``id``, the keys as strings."""
    rows = spark.read.option("basePath", folder).schema(f"{fields}, metric string, id string").json(folder)
    return rows.withColumns({key: F.when(F.col(key) == EMPTY_KEY, F.lit("")).otherwise(F.col(key)) for key in ("metric", "id")})
