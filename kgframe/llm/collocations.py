"""Find phrases whose words stand together more often than their parts alone would suggest.

Counting phrases of every length by itself reads each word once per length. Here only the longest
windows are counted: every word with the words that follow it in its piece of text, padded at the end
of the piece. What the window starts with is a shorter phrase, so a ROLLUP over the counted windows gives
the counts of all shorter phrases, of single words and of whole languages.

Most windows stand in the texts once. So the pairs of neighbouring words are counted first, by hash, and
a window is cut before the first pair that is too rare for any phrase that holds it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kgframe.functions.once import only_where
from kgframe.session import store

#: Marks that no phrase crosses, and what separates words between them.
PIECE_ENDS = r"[.,;:!?\n\x0B\f\r]+"
WORD_GAPS = r"[ \t]+"
#: Hash values by which word pairs are counted. With few of them, rare pairs of a large corpus would share one
#: and seem frequent together.
PAIR_HASHES = 2**32
#: Places in the table of frequent pairs: one bit each, in rows of 64. A pair's place follows from its hash value.
PAIR_CELLS = 2**26
#: Exact products of three counts.
WIDE = "decimal(38, 0)"


def word_windows(docs: DataFrame, size: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every word with the ``size`` - 1 words after it: (lang, w1, w2, ...), empty past the piece's end."""
    lower = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    pieces = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.explode(F.split(lower, PIECE_ENDS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", WORD_GAPS), "").alias("words"))
    ahead = [F.slice("words", i + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{i + 1}") for i in range(size)]
    windows = words.select("lang", F.inline(F.arrays_zip(*ahead)))
    return windows.select("lang", *[F.coalesce(f"w{i + 1}", F.lit("")).alias(f"w{i + 1}") for i in range(size)])


def _pair_hash(first: str, second: str) -> Column:
    return F.pmod(F.xxhash64("lang", first, second), F.lit(PAIR_HASHES))


def frequent_pairs(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The places of word pairs that stand ``least`` or more times, as rows of 64 bits: (block, bits).

    No frequent pair is missing; a rare one may share its place with a frequent one. There are at most
    ``PAIR_CELLS`` / 64 rows, whatever the size of the corpus.
    """
    pairs = word_windows(docs, 2, text_col, lang_col).where("w2 <> ''").groupBy(_pair_hash("w1", "w2").alias("hash")).count()
    frequent = pairs.where(F.col("count") >= least).select((F.col("hash") % PAIR_CELLS).alias("cell"))
    bit = F.expr("shiftleft(1L, CAST(cell % 64 AS INT))")
    return frequent.groupBy(F.expr("cell DIV 64").alias("block")).agg(F.bit_or(bit).alias("bits"))


def phrase_counts(docs: DataFrame, size: int, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of up to ``size`` words stands in each language: (lang, phrase, n_words, n).

    Phrases below ``least`` are left out. A phrase of no words stands for all words of its language.
    """
    columns = [f"w{i + 1}" for i in range(size)]
    windows = word_windows(docs, size, text_col, lang_col)
    pairs = F.broadcast(store(frequent_pairs(docs, least, text_col, lang_col), "pairs"))
    for first, second in zip(columns, columns[1:]):
        # Once a window is cut, its next pair starts with no word and is cut as well.
        found = windows.withColumn("cell", _pair_hash(first, second) % PAIR_CELLS).join(pairs, F.expr("cell DIV 64") == F.col("block"), "left")
        frequent = (F.col(first) != "") & (F.getbit("bits", F.expr("CAST(cell % 64 AS INT)")) == 1)
        windows = found.withColumn(second, F.when(frequent, F.col(second)).otherwise("")).select("lang", *columns)
    # One string per window takes half the room of a column per word.
    window = F.rtrim(F.concat_ws(" ", *columns))
    counted = windows.groupBy("lang", window.alias("phrase")).agg(F.count(F.lit(1)).alias("n"))
    words = F.split("phrase", " ")
    # Tested above the counts, so that both uses of them share one count of the windows.
    longest = only_where(counted, F.size(words) == size).select("lang", "phrase", F.lit(size).alias("n_words"), "n")

    starts = [F.coalesce(F.get(words, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(columns[:-1])]
    summed = counted.select("lang", "n", *starts).rollup("lang", *columns[:-1]).agg(F.sum("n").alias("n"))
    n_words = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in columns[:-1]), F.lit(0))
    whole = (n_words == 0) | (F.coalesce(*reversed(columns[:-1])) != "")  # padding is at the end only
    shorter = summed.where(F.col("lang").isNotNull() & whole).select("lang", F.concat_ws(" ", *columns[:-1]).alias("phrase"), n_words.alias("n_words"), "n")
    return longest.union(shorter).where((F.col("n_words") == 0) | (F.col("n") >= least))


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, size: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The phrases of 2 to ``size`` words that hold together best, ``top`` for each language.

    Texts are taken with A-Z in lower case and cut at punctuation and line ends; a null language counts as
    ``und``. A phrase that stands ``a`` times (``least`` or more) is cut in two at every place. With ``l`` and
    ``r`` the counts of the two parts, a cut scores ``floor(1000000 * a * a / (l * r))``, exactly; the
    lowest score counts, the earliest cut on a tie. A phrase is dropped when a longer one holds it and
    stands at least ``covered_percent`` percent as often.

    Returns (lang, rank, phrase, a, l, r, n, score), with ``n`` all words of the language. Ranks go by score
    and ``a`` from the top, then by phrase. Texts that are null or have no words add nothing.
    """
    counts = store(phrase_counts(docs, size, least, text_col, lang_col), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("n_words >= 2").select("lang", "phrase", "n_words", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(words, 1, F.col("cut")).alias("left"), _part(words, F.col("cut") + 1, F.col("n_words")).alias("right")
    )
    parts = counts.where(F.col("n_words").between(1, size - 1))
    left = parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr(f"(CAST(1000000 AS {WIDE}) * CAST(a AS {WIDE}) * CAST(a AS {WIDE})) DIV (CAST(l AS {WIDE}) * CAST(r AS {WIDE}))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))

    # The largest count of a longer phrase, for every phrase inside one.
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), F.col("n_words") - 1), lambda n: F.transform(F.sequence(F.lit(1), F.col("n_words") - n + 1), lambda i: _part(words, i, n)))
    )
    covers = phrases.where("n_words >= 3").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(covered_percent) * F.col("best.a"))
    )

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", "phrase", "best.*").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
