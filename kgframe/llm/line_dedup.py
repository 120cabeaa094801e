"""Drop lines that a site repeats on many of its pages.

For every host, the share of its pages that hold a line is the line's frequency relative to the
site. Menus, notices and slogans stand on a large share of a site's pages; sentences of an article
do not. Neither should the lines of a page that was copied many times with small edits. So a page has a say
only if it holds text of its own: lines that are neither common on the host nor an edited form of such
a line. A page with a long menu and a short text counts, its thirtieth copy with another word does not.

Lines become hashes, which are counted per host with map-side partial sums. The few common ones of each
host go back to its pages in a join. A host's list of common lines is short whatever the number of pages: if
pages have ``m`` distinct lines on average, at most ``m / ratio`` lines can stand on more than ``ratio`` of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgframe.session import store

#: Words at either end of a line by which an edited form of it is known.
END_WORDS = 4
#: Share of a page's characters that must be its own for the page to count.
OWN_SHARE = 0.05


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _bare(line: Column) -> Column:
    """A line without surrounding white space."""
    return F.trim(F.regexp_replace(line, r"[\t\r\x0B\f]", " "))


def _key(line: Column) -> Column:
    """Hash of a line without surrounding white space; null for a blank line."""
    bare = _bare(line)
    return F.when(bare != "", F.xxhash64(bare))


def _ends(line: Column) -> Column:
    """Hashes of a line's first and last words."""
    bare = _bare(line)
    return F.array(F.xxhash64(F.substring_index(bare, " ", END_WORDS)), F.xxhash64(F.substring_index(bare, " ", -END_WORDS)))


def _common(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per host, the keys on more than ``ratio`` of its ``pages`` (host, page, keys): (host, common)."""
    # A null key per page stands for the page itself, so that totals and counts come from one aggregation.
    keys = F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys"))
    counts = pages.distinct().select("host", keys.alias("key")).groupBy("host", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    totals = counts.where("key IS NULL").select("host", F.col("n").alias("n_pages"))
    least = F.least(F.col("n_pages") / 2, F.greatest(ratio * F.col("n_pages"), F.lit(min_pages - 1)))
    return counts.where("key IS NOT NULL").join(totals, "host").where(F.col("n") > least).groupBy("host").agg(F.collect_list("key").alias("common"))


def frequent_lines(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """Per host, the hashes of lines standing on more than ``ratio`` of its pages: (host, frequent).

    Exact copies of a page count as one, and pages without text of their own do not count. On a host with few
    pages, a line must stand on ``min_pages`` of them or on more than half. Rows without text or host are not
    counted.
    """
    texts = docs.select(F.col(host_col).alias("host"), F.col(text_col).alias("text")).where("host IS NOT NULL AND text IS NOT NULL")
    page = F.xxhash64("text").alias("page")
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col("text")), _key)))
    common = store(_common(texts.select("host", page, keys.alias("keys")), ratio, min_pages), "common-lines")

    marked = texts.join(common, "host").select("host", page, "common", _lines(F.col("text")).alias("lines"))
    found = F.filter("lines", lambda line: F.array_contains("common", _key(line)))
    ends = marked.select("host", F.explode(F.flatten(F.transform(found, _ends))).alias("end")).distinct()
    ends = store(ends.groupBy("host").agg(F.collect_list("end").alias("ends")), "line-ends")

    def is_own(line: Column) -> Column:
        return (_bare(line) != "") & ~F.array_contains("common", _key(line)) & ~F.arrays_overlap("ends", _ends(line))

    def size(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0), lambda total, line: total + F.length(line))

    counted = marked.join(ends, "host").where(size(F.filter("lines", is_own)) > OWN_SHARE * size(F.col("lines")))
    shared = F.array_distinct(F.transform(F.filter("lines", lambda line: F.array_contains("common", _key(line))), _key))
    return _common(counted.select("host", "page", shared.alias("keys")), ratio, min_pages).withColumnRenamed("common", "frequent")


def mark_frequent_lines(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """``docs`` with ``kept_text`` (text without its site's frequent lines), ``n_lines`` and ``n_dropped``.

    Lines keep their order and form. A null text stays null with 0 lines; a text without a host is
    kept whole; repeated rows are all treated alike. An existing column of one of the three names
    is replaced.
    """
    out = ("kept_text", "n_lines", "n_dropped")
    frequent = store(frequent_lines(docs, text_col, host_col, ratio, min_pages), "frequent-lines").select(
        F.col("host").alias("__host"), F.col("frequent").alias("__frequent")
    )
    joined = docs.join(frequent, F.col(host_col) == F.col("__host"), "left")
    lines = _lines(F.col(text_col))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains(F.col("__frequent"), _key(line)), F.lit(False)))
    joined = joined.withColumn("__kept", F.when(F.col("__frequent").isNull(), lines).otherwise(kept))
    n_lines = F.when(F.col(text_col).isNull(), 0).otherwise(F.size(lines)).cast("long")
    return (
        joined.withColumns(
            {
                "__text": F.array_join("__kept", "\n"),
                "__n": n_lines,
                "__left": F.when(F.col(text_col).isNull(), 0).otherwise(F.size("__kept")).cast("long"),
            }
        )
        .select(
            *[F.col(c) for c in docs.columns if c not in out],
            F.col("__text").alias("kept_text"),
            F.col("__n").alias("n_lines"),
            (F.col("__n") - F.col("__left")).alias("n_dropped"),
        )
    )


def drop_frequent_lines(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """``docs`` with the frequent lines taken out of ``text_col``; columns and rows stay as they are."""
    marked = mark_frequent_lines(docs.select(*docs.columns), text_col, host_col, ratio, min_pages)
    return marked.select(*[F.col("kept_text").alias(c) if c == text_col else F.col(c) for c in docs.columns])
