"""The operators of this package applied to the tables of a dataset folder.

Each function takes a session and a folder with one Parquet table per name, and returns one row per
document, page or result. Digests stand for texts and token lists that are too long to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.llm import byte_bpe, collocations, html_text, licenses, line_dedup, mixing, neighbours, quality, repeated_spans, shingle_join, topk_search
from kgframe.session import join_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding's 20 highest integer inner products with all others."""
    vectors = table(spark, tables_dir, "embeddings")
    return topk_search.top_k_products(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = quality.fit_quality(docs, table(spark, tables_dir, "labels"), ~held_out)
    scored = quality.score_quality(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    found = licenses.scan_licenses(table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_notices": "n_base", "notice_labels": "base_labels"})


def site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them its site repeats, and a digest of the text without those."""
    marked = line_dedup.mark_frequent_lines(table(spark, tables_dir, "documents"))
    return marked.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept_text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"))


def rank_file(folder: str | None = None) -> str:
    """The multilingual rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return join_path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document: their number, a digest of the ids and one of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, rank_file())
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every twentieth embedding's 20 nearest neighbours found by binary codes."""
    vectors = table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 85 percent common four-word shingles, as components."""
    return shingle_join.similar_documents(table(spark, tables_dir, "documents"), size=4, percent=85)


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document holds."""
    found = repeated_spans.remove_repeated(table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 phrases of two or three words that hold together best."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
