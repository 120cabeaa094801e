"""Language of a text from character trigrams: a multinomial naive Bayes model trained and applied
with DataFrame aggregations and joins.

Training counts trigrams per language (a grouped aggregate, combined map-side). Scoring joins each
text's trigram counts with the model on the trigram and sums log-probabilities per text and
language; trigrams a language never saw get its add-one smoothed floor. Only the label set and
the vocabulary size reach the driver; the trigram counts are checkpointed once, since the
vocabulary size, the totals and the model all read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgframe.session import ensure_checkpoints


def char_ngrams(text: Column, n: int = 3) -> Column:
    """Overlapping character n-grams of the lower-cased text padded with one space on each side."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    last = F.greatest(F.length(padded) - F.lit(n - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(padded, i, n))


def train_language_model(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", n: int = 3) -> tuple[DataFrame, DataFrame, list[str]]:
    """The model ``(gram, label, gain)``, per-label ``(label, prior, floor)`` and the sorted labels.

    ``gain`` is a trigram's smoothed log-probability above the label's floor for unseen trigrams."""
    ensure_checkpoints(labelled.sparkSession)
    grams = labelled.select(F.col(label_col).alias("label"), F.explode(char_ngrams(F.col(text_col), n)).alias("gram"))
    counts = grams.groupBy("label", "gram").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    vocab = counts.select("gram").distinct().count()
    docs = labelled.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("docs"))
    totals = counts.groupBy("label").agg(F.sum("c").alias("total")).join(docs, "label")
    n_docs = F.sum("docs").over(Window.partitionBy())  # one row per label: a tiny window
    per_label = totals.select(
        "label",
        F.log(F.col("docs") / n_docs).alias("prior"),
        F.log(F.lit(1.0) / (F.col("total") + F.lit(vocab))).alias("floor"),
        "total",
    )
    model = counts.join(per_label, "label").select(
        "gram", "label", (F.log((F.col("c") + F.lit(1.0)) / (F.col("total") + F.lit(vocab))) - F.col("floor")).alias("gain")
    )
    labels = [r.label for r in per_label.select("label").orderBy("label").collect()]
    return model, per_label.select("label", "prior", "floor"), labels


def predict_language(docs: DataFrame, model: DataFrame, per_label: DataFrame, labels: list[str], id_col: str,
                     text_col: str = "text", n: int = 3) -> DataFrame:
    """``(id, predicted)``: the label with the highest naive Bayes score for each text."""
    grams = docs.select(F.col(id_col).alias("__id"), F.explode(char_ngrams(F.col(text_col), n)).alias("gram"))
    per_doc = grams.groupBy("__id", "gram").agg(F.count(F.lit(1)).alias("c"))
    sizes = per_doc.groupBy("__id").agg(F.sum("c").alias("n_grams"))
    matched = per_doc.join(model, "gram").groupBy("__id", "label").agg(F.sum(F.col("c") * F.col("gain")).alias("gain"))
    candidates = sizes.select("__id", "n_grams", F.explode(F.array(*[F.lit(lbl) for lbl in labels])).alias("label"))
    scored = (
        candidates.join(per_label, "label")
        .join(matched, ["__id", "label"], "left")
        .select("__id", "label", (F.col("prior") + F.col("n_grams") * F.col("floor") + F.coalesce(F.col("gain"), F.lit(0.0))).alias("score"))
    )
    return scored.groupBy("__id").agg(F.max_by("label", "score").alias("predicted")).withColumnRenamed("__id", id_col)
