"""Period highlights: trending themes and each theme's most negative and most positive articles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    lit,
    unix_date,
    when,
)

from moodwire.functions.periods import month_start, week_start
from moodwire.operators.theme_join import (
    estimate_article_partitions,
    filter_by_allowlist,
    collect_theme_sets,
)
from moodwire.operators.top import top_per_group
from moodwire.plans.rankings.lists import THEMES
from moodwire.sources.tables import read_gkg, read_mentions

# Additive smoothing for both weeks' counts, so that an increase from 1 to 3 articles is not a trend.
GROWTH_SMOOTHING = 10


def trending_themes(
    spark: SparkSession, data_dir: str, per_week: int = 10
) -> DataFrame:
    """Return each week's top themes by week-over-week growth in distinct articles."""
    crawls = (
        read_gkg(spark, data_dir)
        .filter(col("gkg_date").isNotNull() & (col("document_identifier") != ""))
        .withColumn("week_start", week_start("gkg_date"))
    )
    weekly = (
        collect_theme_sets(crawls, by=["week_start"])
        .select("week_start", explode("themes").alias("theme"))
        .groupBy("week_start", "theme")
        .agg(count("*").alias("n_articles"))
    )
    theme_window = Window.partitionBy("theme").orderBy(unix_date("week_start"))
    previous_week = theme_window.rangeBetween(-7, -7)
    growth = (col("n_articles") + GROWTH_SMOOTHING) / (
        col("n_before") + GROWTH_SMOOTHING
    )
    first_week = crawls.agg(F.min("week_start").alias("week_start"))
    trending = (
        weekly.withColumn(
            "n_before", coalesce(F.sum("n_articles").over(previous_week), lit(0))
        )
        .filter(col("n_articles") > col("n_before"))
        .join(first_week, "week_start", "left_anti")
        .withColumn("growth", growth)
    )
    top = top_per_group(
        trending, ["week_start"], [desc("growth"), "theme"], per_week, "trend_rank"
    )
    return top.select(
        "week_start", "trend_rank", "theme", "n_articles", "n_before", "growth"
    )


def theme_extreme_articles(
    spark: SparkSession, data_dir: str, per_side: int = 3
) -> DataFrame:
    """Return the most negative and most positive articles for each top theme and month.

    Each task sorts two rows per article and theme, so the partition count scales with input size.
    """
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    n_partitions = estimate_article_partitions(mentions, gkg)
    tone = col("mention_doc_tone")
    extremes = create_map(lit("negative"), F.min(tone), lit("positive"), F.max(tone))
    articles = (
        mentions.filter(col("mention_time_date").isNotNull() & tone.isNotNull())
        .groupBy(
            "mention_identifier", month_start("mention_time_date").alias("month_start")
        )
        .agg(extremes.alias("extremes"))
        .repartition(n_partitions, "mention_identifier")
    )
    theme_sets = collect_theme_sets(gkg, keep_unnamed=True, partitions=n_partitions)
    theme_sets = theme_sets.toDF("mention_identifier", "themes")
    exploded = articles.join(theme_sets, "mention_identifier").withColumn(
        "theme", explode("themes")
    )
    candidates = filter_by_allowlist(exploded, THEMES.members(gkg)).select(
        "theme",
        "month_start",
        "mention_identifier",
        explode("extremes").alias("side", "tone"),
    )
    sort_key = when(col("side") == "negative", col("tone")).otherwise(-col("tone"))
    group_cols = ["theme", "month_start", "side"]
    top = top_per_group(
        candidates, group_cols, [sort_key, "mention_identifier"], per_side, "side_rank"
    )
    return top.select(*group_cols, "side_rank", "mention_identifier", "tone")
