"""Microblog views of a tweet graph: tweets, users, hashtags and coordinates as tables.

Property IRIs live under one ontology namespace, given as a parameter. Wide rows are built with a
single grouped aggregate per entity (conditional ``min`` per property), not one join per property,
so each entity table costs one shuffle of the statements that describe it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kgframe.functions.terms import BLANK, IRI, LITERAL, RDF_TYPE, SUBJECT_COLUMNS
from kgframe.functions.xsd import to_boolean, to_double, to_long, to_unsigned
from kgframe.operators.profile import top_k
from kgframe.operators.readings import TS_LIMIT
from kgframe.session import ensure_checkpoints

ONTOLOGY = "http://example.org/mb/ontology#"
RESOURCES = "http://example.org/mb/resource/"


def _least(cond: Column, value: Column | None = None) -> Column:
    """The least value (code-point order) among rows meeting ``cond``; null when there is none."""
    return F.min(F.when(cond, F.col("o") if value is None else value))


def _prop(ns: str, name: str) -> Column:
    return F.col("p") == F.lit(ns + name)


def _typed_as(ns: str, *classes: str) -> Column:
    return (F.col("p") == F.lit(RDF_TYPE)) & (F.col("o_kind") == F.lit(IRI)) & F.col("o").isin(*[ns + c for c in classes])


def tweet_table(g: DataFrame, ns: str = ONTOLOGY) -> DataFrame:
    """One row per IRI subject typed Tweet or Retweet, with its properties as columns.

    A single-valued column takes the least value when a tweet states several; conversions apply
    after choosing. ``hashtags`` holds the sorted distinct hashtag IRIs.
    """
    # Only the statements the table reads are shuffled (on a Parquet triple table the filter also
    # reaches the scan).
    used = [RDF_TYPE] + [ns + n for n in ("hasId", "hasText", "hasLang", "hasUser", "hasTimeStampMs", "hasHashtag")]
    iri_subjects = g.where((F.col("s_kind") == F.lit(IRI)) & F.col("p").isin(*used))
    rows = iri_subjects.groupBy(F.col("s").alias("tweet")).agg(
        F.max(_typed_as(ns, "Tweet", "Retweet")).alias("__tweet"),
        F.max(_typed_as(ns, "Retweet")).alias("is_retweet"),
        _least(_prop(ns, "hasId")).alias("__id"),
        _least(_prop(ns, "hasText")).alias("text"),
        _least(_prop(ns, "hasLang")).alias("lang"),
        _least(_prop(ns, "hasUser") & (F.col("o_kind") == F.lit(IRI))).alias("user_iri"),
        _least(_prop(ns, "hasTimeStampMs")).alias("__created"),
        F.array_sort(F.collect_set(F.when(_prop(ns, "hasHashtag") & (F.col("o_kind") == F.lit(IRI)), F.col("o")))).alias("hashtags"),
    )
    return rows.where(F.col("__tweet")).select(
        "tweet",
        "is_retweet",
        to_long(F.col("__id")).alias("tweet_id"),
        "text",
        "lang",
        "user_iri",
        to_unsigned(F.col("__created")).alias("created_ms"),
        "hashtags",
    )


def tweets_per_user(g: DataFrame, ns: str = ONTOLOGY) -> DataFrame:
    """Per author IRI: how many tweets link to it, and whether the graph describes it.

    One scan: a user link contributes the linking subject under the user's IRI, any IRI subject a
    description fact, and one aggregation per IRI answers both, instead of two scans joined."""
    link = _prop(ns, "hasUser") & (F.col("o_kind") == F.lit(IRI))
    facts = F.array(
        F.when(link, F.struct(F.col("o").alias("iri"), F.struct(*SUBJECT_COLUMNS).alias("linker"))),
        F.when(F.col("s_kind") == F.lit(IRI), F.struct(F.col("s").alias("iri"), F.lit(None).cast("struct<s:string,s_kind:string>").alias("linker"))),
    )
    per_iri = g.select(F.inline(F.array_compact(facts))).groupBy("iri").agg(
        F.count_distinct("linker").alias("n_tweets"),
        F.max(F.col("linker").isNull()).alias("described"),
    )
    return per_iri.where(F.col("n_tweets") > 0).select(F.col("iri").alias("user_iri"), "n_tweets", "described")


def user_table(g: DataFrame, ns: str = ONTOLOGY) -> DataFrame:
    """One row per IRI subject typed User or VerifiedUser, with its properties and tweet count.

    One scan: user statements are keyed by their subject and user links by their object, so one
    aggregation per IRI gathers the properties and counts the linking tweets."""
    used = [RDF_TYPE] + [ns + n for n in ("hasUserId", "hasName", "hasFollowersCount", "isVerified")]
    own = (F.col("s_kind") == F.lit(IRI)) & F.col("p").isin(*used)
    link = _prop(ns, "hasUser") & (F.col("o_kind") == F.lit(IRI))
    none = F.lit(None).cast("string")
    facts = F.array(
        F.when(own, F.struct(F.col("s").alias("iri"), F.col("p").alias("p"), F.col("o").alias("o"),
                             F.col("o_kind").alias("o_kind"), F.lit(None).cast("struct<s:string,s_kind:string>").alias("linker"))),
        F.when(link, F.struct(F.col("o").alias("iri"), none.alias("p"), none.alias("o"), none.alias("o_kind"),
                              F.struct(*SUBJECT_COLUMNS).alias("linker"))),
    )
    users = g.select(F.inline(F.array_compact(facts))).groupBy(F.col("iri").alias("user_iri")).agg(
        F.max(_typed_as(ns, "User", "VerifiedUser")).alias("__user"),
        _least(_prop(ns, "hasUserId")).alias("__id"),
        _least(_prop(ns, "hasName")).alias("name"),
        _least(_prop(ns, "hasFollowersCount")).alias("__followers"),
        _least(_prop(ns, "isVerified")).alias("__verified"),
        F.count_distinct("linker").alias("n_tweets"),
    )
    return users.where(F.col("__user")).select(
        "user_iri",
        to_long(F.col("__id")).alias("user_id"),
        "name",
        to_long(F.col("__followers")).alias("followers"),
        to_boolean(F.col("__verified")).alias("verified"),
        F.col("n_tweets").cast("bigint").alias("n_tweets"),
    )


def top_hashtags(g: DataFrame, k: int = 10, ns: str = ONTOLOGY) -> DataFrame:
    """The ``k`` hashtag IRIs attached to the most distinct IRI subjects; ties by IRI."""
    tags = g.where(_prop(ns, "hasHashtag") & (F.col("o_kind") == F.lit(IRI)) & (F.col("s_kind") == F.lit(IRI)))
    counts = tags.groupBy(F.col("o").alias("hashtag")).agg(F.count_distinct("s").alias("n_tweets"))
    return top_k(counts, k, [F.col("n_tweets").desc(), F.col("hashtag")]).select("rank", "hashtag", "n_tweets")


def hashtag_trends(tweets: DataFrame, seconds: int = 7 * 86400) -> DataFrame:
    """Per period, here a week, and hashtag: its tweets, those of the period before, the change and its rank.

    ``tweets`` is a :func:`tweet_table`. A hashtag's last period is followed by one with no tweets. Ranks go
    from the greatest change down, and equal changes share one. Few changes are distinct, so only these are
    put in order.
    """
    dated = tweets.where(F.col("created_ms") < TS_LIMIT * 1000)
    period = F.floor(F.col("created_ms") / (seconds * 1000)).cast("long")
    counts = dated.select(period.alias("period"), F.explode("hashtags").alias("hashtag")).groupBy("period", "hashtag").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("long")
    now = F.struct("period", F.col("n").alias("n_tweets"), none.alias("n_before"))
    later = F.struct((F.col("period") + 1).alias("period"), none.alias("n_tweets"), F.col("n").alias("n_before"))
    both = counts.select("hashtag", F.inline(F.array(now, later))).groupBy("period", "hashtag").agg(F.sum("n_tweets").alias("n_tweets"), F.sum("n_before").alias("n_before"))
    changes = both.withColumn("change", F.col("n_tweets") - F.col("n_before"))
    greater = Window.partitionBy("period").orderBy(F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = changes.groupBy("period", "change").agg(F.count(F.lit(1)).alias("n")).select("period", "change", (F.coalesce(F.sum("n").over(greater), F.lit(0)) + 1).alias("rank"))
    return changes.join(ranks, ["period", "change"]).select(
        F.timestamp_seconds(F.col("period") * seconds).alias("period_start"), "hashtag", "n_tweets", "n_before", "change", "rank"
    )


def hashtag_cooccurrence(g: DataFrame, ns: str = ONTOLOGY) -> DataFrame:
    """Unordered pairs of distinct hashtags found on the same tweet, with the number of such tweets.

    Each tweet's distinct hashtags are joined with themselves on the tweet; keeping ``tag_a < tag_b``
    emits each pair once per tweet. Pairs are counted with a map-side partial aggregate.
    """
    ensure_checkpoints(g.sparkSession)
    # Both sides of the self-join read this small distinct set from the checkpoint, so the
    # statements are scanned once.
    tags = (
        g.where(_prop(ns, "hasHashtag") & (F.col("o_kind") == F.lit(IRI)) & (F.col("s_kind") == F.lit(IRI)))
        .select(F.col("s").alias("tweet"), F.col("o").alias("tag"))
        .distinct()
        .checkpoint()
    )
    a = tags.select("tweet", F.col("tag").alias("tag_a"))
    b = tags.select("tweet", F.col("tag").alias("tag_b"))
    pairs = a.join(b, "tweet").where(F.col("tag_a") < F.col("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_tweets"))


def geo_tweets(g: DataFrame, ns: str = ONTOLOGY) -> DataFrame:
    """Tweets with the latitude and longitude of their coordinates node, joined within each file.

    A blank node is ``(file_name, label)``. Several values take the least text; text that is not a
    decimal or exponent number gives null.
    """
    ensure_checkpoints(g.sparkSession)
    # The three properties involved are a small slice of the graph: keep it once, then read both
    # the links and the positions from it instead of scanning the statements twice.
    g = g.where(_prop(ns, "hasCoordinates") | _prop(ns, "hasLatitude") | _prop(ns, "hasLongitude")).checkpoint()
    links = (
        g.where(_prop(ns, "hasCoordinates") & (F.col("s_kind") == F.lit(IRI)) & (F.col("o_kind") == F.lit(BLANK)))
        .select(F.col("s").alias("tweet"), "file_name", F.col("o").alias("node"))
        .distinct()
    )
    lit = F.col("o_kind") == F.lit(LITERAL)
    positions = (
        g.where((F.col("s_kind") == F.lit(BLANK)) & lit & (_prop(ns, "hasLatitude") | _prop(ns, "hasLongitude")))
        .groupBy("file_name", F.col("s").alias("node"))
        .agg(_least(_prop(ns, "hasLatitude")).alias("__lat"), _least(_prop(ns, "hasLongitude")).alias("__lon"))
    )
    return links.join(positions, ["file_name", "node"], "left").select(
        "tweet", "file_name", "node", to_double(F.col("__lat")).alias("latitude"), to_double(F.col("__lon")).alias("longitude")
    )
