"""Volume, reach and tone with all subtotals, for drill-down."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from moodwire.functions.periods import month_start
from moodwire.functions.tone import pooled_mean_tone, sum_totals, tone_totals
from moodwire.operators.theme_join import (
    ARTICLE_KEY,
    estimate_article_partitions,
    explode_themes,
    partition_theme_lists,
    filter_by_allowlist,
)
from moodwire.plans.rankings.lists import SOURCES, THEMES
from moodwire.sources.tables import read_gkg, read_mentions

SOURCE = "mention_source_name"
MONTH = "month_start"
# The bit that each dimension sets in ``total_level`` when it is rolled up.
GROUPING_BITS = {"theme": 4, SOURCE: 2, MONTH: 1}


def _with_subtotals(df: DataFrame, level_col: str, levels: list[int]) -> DataFrame:
    """Replicate each row per grouping level, setting that level's rolled-up dimensions to null.

    Unlike grouping sets, this preserves the input partitioning.
    """
    masked_dimensions = {
        name: when(col(level_col).bitwiseAND(bit) == 0, col(name))
        for name, bit in GROUPING_BITS.items()
        if name in df.columns
    }
    return df.withColumn(level_col, explode(lit(levels))).withColumns(masked_dimensions)


def theme_source_month_cube(
    mentions: DataFrame, gkg: DataFrame, themes: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute all eight groupings of theme, source and month, with exact distinct article counts.

    ``total_level`` is a bitmask of rolled-up dimensions: 4 for theme, 2 for source, 1 for month.

    An article's cells are the cross product of its source-month pairs and its themes. Each side is
    rolled up per article before the join, which then yields each article once per cell, so a plain
    count replaces a distinct count over eight copies of all theme rows. Both roll-ups happen after
    the shuffle by article, so the replicated rows are never shuffled. The partition count scales
    with the input, which keeps the number of replicated rows per task bounded.
    """
    partitions = estimate_article_partitions(mentions, gkg)
    source_month_totals = (
        filter_by_allowlist(mentions, sources)
        .groupBy(ARTICLE_KEY, SOURCE, month_start("mention_time_date").alias(MONTH))
        .agg(*tone_totals())
        .repartition(partitions, ARTICLE_KEY)
    )
    by_source_month = (
        _with_subtotals(source_month_totals, "place_level", [0, 1, 2, 3])
        .groupBy(ARTICLE_KEY, "place_level", SOURCE, MONTH)
        .agg(*sum_totals())
    )
    occurrences = filter_by_allowlist(
        explode_themes(partition_theme_lists(gkg, partitions=partitions)), themes
    )
    by_theme = (
        _with_subtotals(occurrences, "theme_level", [0, 4])
        .groupBy(ARTICLE_KEY, "theme_level", "theme")
        .agg(F.sum("copies").alias("copies"))
    )
    grouping_id = (col("theme_level") + col("place_level")).alias("total_level")
    cells = (
        by_source_month.join(by_theme, ARTICLE_KEY)
        .groupBy(grouping_id, *GROUPING_BITS)
        .agg(*sum_totals(weight="copies"), count("*").alias("n_articles"))
    )
    return cells.withColumn("avg_tone", pooled_mean_tone()).drop("n_toned", "tone_sum")


def tone_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube for the top themes and top sources."""
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    return theme_source_month_cube(
        mentions, gkg, THEMES.members(gkg), SOURCES.members(mentions)
    )
