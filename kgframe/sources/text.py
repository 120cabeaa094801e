"""Plain text files as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgframe.session import store

#: A block takes about 200 bytes, most of them its path, so that many take 100 MB in each executor.
BROADCAST_BLOCKS = 500_000


def read_text(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """One row per line of every file in or below ``path`` (file, folder or glob): ``file_name, value``.

    Lines keep their spaces, tabs and case; ``\\n``, ``\\r\\n`` and ``\\r`` terminators are removed. Texts
    written in parts, with a folder ``name_column=NAME`` for each, get their names from the folders.
    """
    if name_column:
        return spark.read.schema(f"value string, `{name_column}` string").text(path).select(F.col(name_column).alias("file_name"), "value")
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.select(F.col("_metadata.file_name").alias("file_name"), F.col("value"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with their 1-based number within the file: ``file_name, line_no, value``.

    Large files are read in parallel blocks. Within a block, rows keep file order, so a row's number
    is the lines of the file's earlier blocks plus its position in its own block. The files are read once to
    count the lines of each block. These counts, one small row per block, are then sent to the readers,
    so the lines themselves are never shuffled. Beyond ``BROADCAST_BLOCKS`` blocks, they are joined.

    Both times the files must be cut into the same blocks. Spark's choice depends on the number of cores,
    so a job on a cluster that grows meanwhile may fail with an error that names the setting to fix.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.spark_partition_id().alias("__task"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value"),
    )
    blocks = lines.groupBy("__path", "__block", "__task").agg(
        F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n")
    )
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")
    blocks = store(blocks.select("__path", "__block", "__task", before.alias("__before")), "blocks")
    if blocks.count() <= BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    moved = F.raise_error(F.lit("files were cut into other blocks than before; set spark.sql.files.minPartitionNum to a fixed number"))
    line_no = F.coalesce(F.col("__before") + F.col("__row") + F.lit(1), moved.cast("long"))
    return lines.join(blocks, ["__path", "__block", "__task"], "left").select(
        "file_name",
        line_no.cast("int").alias("line_no"),
        "value",
    )
