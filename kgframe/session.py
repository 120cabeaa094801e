"""Session settings and shared-folder helpers.

The library never builds a session behind the caller's back: every operator takes the DataFrames or
the session it works on. ``build_session`` is a convenience for command-line runs and tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that matter at scale: adaptive execution re-plans joins and coalesces small shuffle
# partitions at run time, and splits skewed join partitions (one hot device or subject may hold a
# large share of all rows).
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions: start from many and let adaptive execution merge them towards 128 MB,
    # so the same job sizes itself for a small sample and for a 100 TB dump.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.mergeSchema": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "kgframe", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    On a large cluster, also set ``spark.sql.shuffle.partitions`` to roughly the largest shuffle
    in bytes divided by 128 MB (adaptive execution coalesces smaller stages), and point
    ``spark.checkpoint.dir`` at a folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_SETTINGS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint directory. When neither is
    set, a ``_checkpoints`` folder under the SQL warehouse is used: the warehouse is where the
    cluster keeps managed tables, so it is shared by all executors. A machine-local temporary
    folder would not survive the loss of an executor, so it is never used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return root.rstrip("/")


def ensure_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`; returns the folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def store(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder of the shared work area and read back.

    Like a checkpoint, this cuts the lineage and survives lost executors. Later reads also skip the
    columns that they do not need, and Spark knows the table's size when it plans a join.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, number_col: str) -> DataFrame:
    """``rows`` with a number that only one row has, for decisions that are joined back to their row.

    The rows are written to the shared folder first, so that every later read sees the same numbers.
    """
    path = work_dir(rows.sparkSession, "rows")
    rows.withColumn(number_col, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def join_path(*parts: str) -> str:
    """Join path parts with exactly one slash between them, whatever their own slashes."""
    cleaned = [p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts) if p not in ("", None)]
    return "/".join(cleaned)
