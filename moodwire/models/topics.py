"""Broad topics learned from the theme lists of articles."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    sort_array,
    struct,
)

from moodwire.functions.tone import pooled_tone, tone_totals
from moodwire.models.allocation import fit_lda, with_topic_distribution
from moodwire.operators.joins import materialize_lookup_table
from moodwire.operators.theme_join import collect_theme_sets
from moodwire.operators.top import top_per_group
from moodwire.sources.folders import HadoopFolder
from moodwire.sources.tables import read_gkg, read_mentions
from moodwire.workspace import checkpoint

THEMES_PER_LABEL = 5
# How strongly a label discounts themes that are common in all topics (Sievert and Shirley, 2014).
COMMON_THEME_DISCOUNT = 0.4


def assign_topics(articles: DataFrame, model: pa.Table) -> DataFrame:
    """Add each article's dominant ``topic``, its ``topic_share`` and its ``leading_themes``."""
    distributions = with_topic_distribution(articles, model)
    topic_share = array_max("mix")
    topic = (array_position("mix", topic_share) - 1).cast("int").alias("topic")
    assignments = checkpoint(
        distributions.select(*articles.columns, topic, topic_share.alias("topic_share"))
    )
    return assignments.join(
        materialize_lookup_table(build_topic_labels(assignments)), "topic"
    ).drop("tokens")


def build_topic_labels(assignments: DataFrame) -> DataFrame:
    """Label each topic with the themes that best distinguish its articles from all others."""
    grouped = assignments.select("topic", explode("tokens").alias("theme")).groupBy(
        "topic", "theme"
    )
    theme_total = F.sum("count").over(Window.partitionBy("theme"))
    scored = grouped.count().withColumn(
        "relevance", col("count") / theme_total**COMMON_THEME_DISCOUNT
    )
    top_themes = top_per_group(
        scored, ["topic"], [desc("relevance"), "theme"], THEMES_PER_LABEL
    )
    sorted_themes = sort_array(collect_list(struct("rank", "theme")))
    return top_themes.groupBy("topic").agg(
        array_join(sorted_themes.theme, "; ").alias("leading_themes")
    )


def theme_topics(
    spark: SparkSession,
    data_dir: str,
    n_topics: int = 24,
    seed: int = 0,
    model_dir: str | None = None,
) -> DataFrame:
    """Reduce thousands of themes to a few dozen topics and compute their daily volume and tone.

    Each mention of an article with themes is counted once, under the article's dominant topic.
    ``avg_topic_share`` is that topic's mean proportion in those articles. The first run with a
    ``model_dir`` saves the topic model there, and later runs reuse it.
    """
    articles = collect_theme_sets(read_gkg(spark, data_dir)).withColumnRenamed(
        "themes", "tokens"
    )
    articles = checkpoint(articles)
    if model_dir and HadoopFolder(spark, model_dir).exists():
        model = spark.read.parquet(model_dir).toArrow()
    else:
        model = fit_lda(articles, n_topics, seed)
        if len(model) and model_dir:
            spark.createDataFrame(model).write.parquet(model_dir)
    return (
        read_mentions(spark, data_dir)
        .groupBy(
            col("mention_identifier").alias("document_identifier"), "mention_time_date"
        )
        .agg(*tone_totals())
        .join(assign_topics(articles, model), "document_identifier")
        .groupBy("topic", "leading_themes", "mention_time_date")
        .agg(
            count("*").alias("n_articles"),
            F.sum("n_mentions").alias("n_mentions"),
            pooled_tone().alias("avg_tone"),
            avg("topic_share").alias("avg_topic_share"),
        )
    )
