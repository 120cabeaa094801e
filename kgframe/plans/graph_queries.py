"""Graph queries over a dataset's N-Triples dump lines, one function per query.

Each function takes the session and the dataset folder, parses the ``nt_lines`` table and returns
a lazy DataFrame. Parameters default to the microblog vocabulary; pass others to ask about other
resources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgframe.functions.terms import RDF_TYPE, TRIPLE_COLUMNS, is_iri, is_literal, is_variable, iri
from kgframe.operators import graph, inference, language, microblog, ontology, patterns, profile, quality, stats
from kgframe.operators.microblog import ONTOLOGY, RESOURCES
from kgframe.operators.patterns import Var
from kgframe.plans.tables import statements
from kgframe.session import ensure_checkpoints

LOCATED = ["file_name", "line_no", *TRIPLE_COLUMNS]

HOT_USER = RESOURCES + "User9000000000001"
FIRST_TWEET = RESOURCES + "Tweet1800000000000000000"
TRENDING = "<" + RESOURCES + "Hashtag_trending>"

#: Which hashtags verified users tweet.
VERIFIED_HASHTAGS = [
    (Var("tweet"), ONTOLOGY + "hasUser", Var("user")),
    (Var("user"), RDF_TYPE, ONTOLOGY + "VerifiedUser"),
    (Var("user"), ONTOLOGY + "hasName", Var("name")),
    (Var("tweet"), ONTOLOGY + "hasHashtag", Var("hashtag")),
    (Var("hashtag"), ONTOLOGY + "hasHashtagValue", Var("value")),
]


def read_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples of every statement line, with file name and line number, repeats kept."""
    return statements(spark, tables_dir).select(*LOCATED)


def subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.subjects(statements(spark, tables_dir), ["file_name", "line_no"])


def predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.predicates(statements(spark, tables_dir), ["file_name", "line_no"])


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_rows(statements(spark, tables_dir))


def count_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_triples(statements(spark, tables_dir))


def count_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_subjects(statements(spark, tables_dir))


def count_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_predicates(statements(spark, tables_dir))


def count_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.count_objects(statements(spark, tables_dir))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.graph_stats(statements(spark, tables_dir))


def approx_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_graph_stats(statements(spark, tables_dir))


def find_pattern(spark: SparkSession, tables_dir: str, s=None, p=ONTOLOGY + "hasHashtag", o=RESOURCES + "Hashtag_trending") -> DataFrame:
    return graph.find(statements(spark, tables_dir), s, p, o).select(*LOCATED)


def find_by_subject(spark: SparkSession, tables_dir: str, subject: str = HOT_USER) -> DataFrame:
    return graph.find_by_subject(statements(spark, tables_dir), iri(subject)).select(*LOCATED)


def find_by_predicate(spark: SparkSession, tables_dir: str, predicate: str = ONTOLOGY + "hasUser") -> DataFrame:
    return graph.find_by_predicate(statements(spark, tables_dir), iri(predicate)).select(*LOCATED)


def find_by_object(spark: SparkSession, tables_dir: str, obj: str = TRENDING) -> DataFrame:
    return graph.find_by_object(statements(spark, tables_dir), iri(obj)).select(*LOCATED)


def exclude_subject(spark: SparkSession, tables_dir: str, predicate: str = ONTOLOGY + "hasId", subject: str = FIRST_TWEET) -> DataFrame:
    g = graph.find_by_predicate(statements(spark, tables_dir), iri(predicate))
    return graph.exclude_subject(g, iri(subject)).select(*LOCATED)


def exclude_object(spark: SparkSession, tables_dir: str, predicate: str = ONTOLOGY + "hasUser", obj: str = HOT_USER) -> DataFrame:
    g = graph.find_by_predicate(statements(spark, tables_dir), iri(predicate))
    return graph.exclude_object(g, iri(obj)).select(*LOCATED)


def filter_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.filter_subjects(statements(spark, tables_dir), is_iri).select(*LOCATED)


def filter_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.filter_predicates(statements(spark, tables_dir), is_variable).select(*LOCATED)


def filter_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.filter_objects(statements(spark, tables_dir), is_literal).select(*LOCATED)


def distinct_matches(spark: SparkSession, tables_dir: str, predicate: str = ONTOLOGY + "hasHashtag") -> DataFrame:
    return graph.distinct_matches(statements(spark, tables_dir), p=iri(predicate))


def format_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.format_triples(statements(spark, tables_dir), ["file_name", "line_no"])


def predicate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.predicate_usage(statements(spark, tables_dir))


def class_instance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.class_instance_counts(statements(spark, tables_dir))


def literal_datatype_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.literal_datatype_profile(statements(spark, tables_dir))


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_statements(statements(spark, tables_dir))


def top_subjects_by_degree(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return profile.top_subjects_by_degree(statements(spark, tables_dir), k)


def untyped_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.untyped_subjects(statements(spark, tables_dir))


def dangling_objects(spark: SparkSession, tables_dir: str, namespace: str = RESOURCES) -> DataFrame:
    return profile.dangling_objects(statements(spark, tables_dir), namespace)


def orphan_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.orphan_nodes(statements(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return microblog.top_hashtags(statements(spark, tables_dir), k)


def tweets_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return microblog.tweets_per_user(statements(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return microblog.hashtag_cooccurrence(statements(spark, tables_dir))


def tweet_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return microblog.tweet_table(statements(spark, tables_dir))


def user_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return microblog.user_table(statements(spark, tables_dir))


def geo_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return microblog.geo_tweets(statements(spark, tables_dir))


def subclass_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontology.subclass_closure(statements(spark, tables_dir))


def inferred_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontology.inferred_types(statements(spark, tables_dir))


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontology.range_violations(statements(spark, tables_dir))


def literal_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontology.literal_validity(statements(spark, tables_dir))


def node_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ontology.node_components(statements(spark, tables_dir))


def lang_tag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tweet's language predicted from its text by a model trained on the other tweets' declared
    languages; tweets whose id is missing or ends in 0 are held out of training."""
    ensure_checkpoints(spark)
    # Training reads the tweets several times (vocabulary, labels, scoring): parse them once.
    tweets = microblog.tweet_table(statements(spark, tables_dir)).where(F.length("text") > 0).checkpoint()
    held_out = F.col("tweet_id").isNull() | (F.col("tweet_id") % 10 == 0)
    model, per_label, labels = language.train_language_model(tweets.where(~held_out & F.col("lang").isNotNull()))
    predicted = language.predict_language(tweets, model, per_label, labels, "tweet")
    return predicted.join(tweets.select("tweet", "lang"), "tweet").select(
        "tweet", F.col("predicted").alias("predicted_lang"), (F.col("predicted") == F.col("lang")).alias("agrees")
    )


def domain_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property with a declared domain: instances of the class and how many state the property."""
    return quality.domain_completeness(statements(spark, tables_dir))


def multi_valued_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: subjects using it and subjects stating several distinct values."""
    return quality.multi_valued_properties(statements(spark, tables_dir))


def rdfs_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples that follow from the graph's declarations but are not stated."""
    return inference.rdfs_inference(statements(spark, tables_dir))


def pattern_join(spark: SparkSession, tables_dir: str, query: list[patterns.Pattern] = VERIFIED_HASHTAGS,
                 columns: tuple[str, ...] = ("tweet", "user", "name", "hashtag", "value")) -> DataFrame:
    """The solutions of a graph query as text, by default the hashtags that verified users tweet."""
    solutions = patterns.match_patterns(statements(spark, tables_dir), query)
    return solutions.select(*[patterns.term_text(F.col(name)).alias(name) for name in columns])
