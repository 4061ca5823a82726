"""Cluster events into stories: connected components of events linked by shared articles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from moodwire.functions.tone import pooled_tone
from moodwire.operators.components import connected_components
from moodwire.operators.skew import HotKeys
from moodwire.plans.serving.event_tone import compute_event_tone_totals
from moodwire.sources.tables import read_mentions
from moodwire.workspace import checkpoint

EVENT = "global_event_id"
ARTICLE = "mention_identifier"


def build_event_edges(mentions: DataFrame) -> DataFrame:
    """Build an edge between each event in an article and the article's minimum event ID.

    This yields the same connected components as generating all pairs.
    """
    valid_mentions = mentions.filter(col(EVENT).isNotNull() & (col(ARTICLE) != ""))
    article_events = valid_mentions.select(ARTICLE, col(EVENT).alias("b"))
    hot_keys = HotKeys(article_events, ARTICLE)
    cold_rows, hot_rows = hot_keys.split(article_events)
    cold_edges = cold_rows.withColumn("a", F.min("b").over(Window.partitionBy(ARTICLE)))
    hot_edges = hot_keys.join(
        hot_rows, hot_rows.groupBy(ARTICLE).agg(F.min("b").alias("a"))
    )
    return cold_edges.unionByName(hot_edges).select("a", "b").distinct()


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mentioned event with its story's ID, event count, mention count and tone."""
    mentions = read_mentions(spark, data_dir)
    components = connected_components(build_event_edges(mentions)).withColumnRenamed(
        "node", EVENT
    )
    events = checkpoint(
        compute_event_tone_totals(mentions)
        .join(components, EVENT, "left")
        .withColumn("component", coalesce("component", EVENT))
    )
    stories = events.groupBy("component").agg(
        F.min(EVENT).alias("story_id"),
        count("*").alias("story_events"),
        F.sum("n_mentions").alias("story_mentions"),
        pooled_tone().alias("story_tone"),
    )
    members = events.select(EVENT, "component")
    return HotKeys(members, "component").join(members, stories).drop("component")
