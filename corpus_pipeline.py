"""From raw documents to training tokens, in five steps.

Poor texts go, then lines that a source repeats, then near copies; sources are mixed to their target
weights, and what is left is encoded. ``run`` writes each step's result as Parquet to the shared
checkpoint folder and reads it back, so that a lost executor or a later step never repeats an earlier
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm import byte_bpe, line_dedup, mixing, quality, shingle_join
from kgframe.llm.queries import rank_file, table
from kgframe.session import number_rows, work_dir

#: Texts that score less are rejected; below one half, a text is likelier poor than good.
LEAST_QUALITY = 0.5

#: Spark's limit on the bytes that go to a Python worker at once.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def _send_small_batches(spark: SparkSession) -> None:
    """From now on, whole texts go to Python about two megabytes at a time.

    By default 10,000 rows go at once, and the JVM and the worker both hold several copies of them.
    The setting is read when a result is computed, so it stays; ``run`` puts back the old one.
    """
    spark.conf.set(BATCH_LIMIT, str(2**21))


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with another text and the length that goes with it."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    _send_small_batches(spark)
    network = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    return quality.score_quality(docs, network, score_col="__quality").where(F.col("__quality") >= LEAST_QUALITY).drop("__quality")


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that stand in a large share of a source's documents."""
    return _with_text(line_dedup.drop_frequent_lines(docs), F.col("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies (five-word shingles, 80 percent in common).

    The first is the one with the least id; ids may be missing or repeated.
    """
    _send_small_batches(spark)
    rows = number_rows(docs, "__row")
    found = shingle_join.similar_documents(rows, id_col="__row", size=5, percent=80)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col("__row").alias("row"))
    first = rows.select("__row", "doc_id").join(found, "__row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias("__row")), "__row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources have their target shares of words."""
    rows = number_rows(docs, "__row")
    mix = mixing.mix_sources(rows, row_col="__row").where("taken > 0").select("__row", F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    taken = rows.join(mix, "__row")
    texts = mixing.take_words(F.col("text"), F.col("__size"), F.col("__taken"))
    return _with_text(taken.withColumn("__text", F.explode(texts)), F.col("__text")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text."""
    _send_small_batches(spark)
    ranks = byte_bpe.read_ranks(spark, rank_file())
    return docs.select("doc_id", "source", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_site_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps on the ``documents`` table of ``sf_dir``: (doc_id, source, tokens)."""
    docs = table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    limit = spark.conf.get(BATCH_LIMIT, None)
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.unset(BATCH_LIMIT) if limit is None else spark.conf.set(BATCH_LIMIT, limit)
    return docs
