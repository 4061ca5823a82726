"""Referential integrity checks across the typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from moodwire.functions.tone import total
from moodwire.operators.joins import union_all
from moodwire.operators.skew import HotKeys
from moodwire.sources.tables import read_events, read_gkg, read_mentions

DAY = "mention_time_date"
ARTICLE = "mention_identifier"
EVENT = "global_event_id"


def _count_rows_per_article(mentions: DataFrame) -> DataFrame:
    row_counts = mentions.groupBy(*mentions.columns).count()
    return row_counts.groupBy(ARTICLE, DAY).agg(
        F.sum("count").alias("count"), count("*").alias("n_different")
    )


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions per day that are duplicated, unmatched or subject to join fan-out.

    Both sides of each join are pre-aggregated, so the joined row count is computed by multiplying
    counts without materializing the matches.
    """
    mentions = read_mentions(spark, data_dir)
    crawl_counts = (
        read_gkg(spark, data_dir)
        .groupBy(col("document_identifier").alias(ARTICLE))
        .agg(count("*").alias("n_crawls"))
    )
    event_counts = (
        read_events(spark, data_dir).groupBy(EVENT).agg(count("*").alias("n_records"))
    )
    article_counts = HotKeys(mentions, ARTICLE).aggregate(
        mentions, _count_rows_per_article
    )
    missing_event_counts = (
        mentions.groupBy(EVENT, DAY)
        .agg(count("*").alias("n_no_event"))
        .join(event_counts, EVENT, "left")
        .filter(col("n_records").isNull())
    )

    def count_mentions_if(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        union_all(
            [article_counts.join(crawl_counts, ARTICLE, "left"), missing_event_counts]
        )
        .groupBy(DAY)
        .agg(
            total("count").alias("n_mentions"),
            (total("count") - total("n_different")).alias("n_repeats"),
            count_mentions_if(col("n_crawls").isNull()).alias("n_no_article"),
            count_mentions_if(col("n_crawls") > 1).alias("n_many_articles"),
            total(col("count") * col("n_crawls")).alias("n_joined"),
            total("n_no_event").alias("n_no_event"),
        )
    )
