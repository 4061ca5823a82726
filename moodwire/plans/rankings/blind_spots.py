"""Ranking diagnostics: coverage of the top-N lists and source names with multiple spellings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, lower, trim, when

from moodwire.functions.periods import month_start
from moodwire.functions.tone import pooled_tone, total
from moodwire.operators.theme_join import aggregate_theme_totals
from moodwire.plans.rankings.lists import SOURCES, THEMES, source_counts
from moodwire.sources.tables import read_gkg, read_mentions


def _with_membership_flag(
    df: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    return df.join(members.withColumn(flag_col, lit(True)), members.columns, "left")


def list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of theme rows in the top-N lists, with filtered and overall tone.

    The dashboard only sees the filtered rows, so this shows whether it is representative.
    """
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    monthly = _with_membership_flag(
        mentions, SOURCES.members(mentions), "top_source"
    ).withColumn("month_start", month_start("mention_time_date"))
    totals = aggregate_theme_totals(monthly, gkg, ["month_start", "top_source"])
    is_served = col("top_theme") & col("top_source")

    def mention_share(condition: Column) -> Column:
        return total(when(condition, col("n_mentions"))) / F.sum("n_mentions")

    return (
        _with_membership_flag(totals, THEMES.members(gkg), "top_theme")
        .groupBy("month_start")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            mention_share(col("top_theme")).alias("theme_share"),
            mention_share(col("top_source")).alias("source_share"),
            mention_share(is_served).alias("served_share"),
            pooled_tone().alias("avg_tone"),
            pooled_tone(is_served).alias("served_tone"),
        )
    )


def source_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source names that are ranked separately but differ only in case or surrounding spaces.

    ``usual_name`` is the most frequent variant and ``n_all_spellings`` the total across variants.
    """
    normalized_name = lower(trim(SOURCES.key))
    name_window = Window.partitionBy(normalized_name)
    variants = source_counts(spark, data_dir).withColumns(
        {
            "usual_name": first(SOURCES.key).over(name_window.orderBy(*SOURCES.order)),
            "n_all_spellings": F.sum(SOURCES.measure).over(name_window),
        }
    )
    return variants.filter(col("n_all_spellings") > col(SOURCES.measure))
