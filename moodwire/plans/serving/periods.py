"""Rankings and serving tables computed independently for each period."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, last_day, lit, trunc

from moodwire.functions.periods import Period
from moodwire.operators.joins import union_all
from moodwire.plans.rankings.lists import SOURCES, THEMES, Ranking
from moodwire.plans.serving.analysis import run_analysis
from moodwire.plans.serving.theme_tone import (
    EVENT_TABLE,
    THEME_SOURCE_TABLE,
    THEME_TABLE,
)
from moodwire.sources.feeds import GKG, MENTIONS
from moodwire.sources.tables import read_table, write_result
from moodwire.workspace import make_unique_path, run_concurrently

OVERVIEW_SCHEMA = (
    "period_start date, result_name string, theme string, mention_source_name string, "
    "mention_time_date date, global_event_id bigint, volume bigint, tone double"
)
# Result name -> (table in the period's directory, volume column, tone column).
RESULT_SPECS = {
    "top_themes": (THEMES.table, THEMES.measure, None),
    "top_sources": (SOURCES.table, SOURCES.measure, None),
    "theme_daily_tone": (THEME_TABLE, "n_mentions", "avg_tone"),
    "theme_source_daily_tone": (THEME_SOURCE_TABLE, "n_mentions", "avg_tone"),
    "top_events": (EVENT_TABLE, "num_mentions", "event_avg_tone"),
}


def list_covered_quarters(spark: SparkSession, data_dir: str) -> list[Period]:
    """Return the calendar quarters that contain at least one mention or crawl."""
    first_day = col("first_day")
    starts = union_all(
        read_table(spark, data_dir, feed).select(
            trunc(feed.date_column, "quarter").alias("first_day")
        )
        for feed in (MENTIONS, GKG)
    )
    quarters = (
        starts.dropna().distinct().select(first_day, last_day(add_months(first_day, 2)))
    )
    return sorted(Period(*bounds) for bounds in quarters.collect())


def analyse_period(
    spark: SparkSession, data_dir: str, output_dir: str, period: Period
) -> DataFrame:
    """Overwrite the period's two top-N lists and three serving tables, and return their union."""
    period_dir = f"{output_dir}/{period.first_day}_{period.last_day}"

    def publish_ranking(ranking: Ranking) -> None:
        counts = ranking.counts(read_table(spark, data_dir, ranking.feed, period))
        ranking.publish(counts, period_dir, edition=str(period.first_day))

    def read_overview(result_name: str) -> DataFrame:
        table, volume_col, tone_col = RESULT_SPECS[result_name]
        return spark.read.parquet(f"{period_dir}/{table}").withColumns(
            {
                "period_start": lit(str(period.first_day)).cast("date"),
                "result_name": lit(result_name),
                "volume": col(volume_col).cast("bigint"),
                "tone": col(tone_col) if tone_col else lit(None),
            }
        )

    run_concurrently(spark, publish_ranking, [THEMES, SOURCES])
    run_analysis(
        spark,
        data_dir,
        period_dir,
        partial(write_result, output_dir=period_dir),
        period,
    )
    return union_all(run_concurrently(spark, read_overview, RESULT_SPECS))


def period_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Rank and analyse each period using only that period's mentions and articles.

    On the command line a period is ``FIRST_DAY..LAST_DAY``; the default is one per calendar
    quarter. Each writes to its own subdirectory of ``output_dir``, so rerunning one does not affect
    the others. Events are not filtered by period, since they can predate their mentions.
    """
    analyse = partial(
        analyse_period,
        spark,
        data_dir,
        output_dir or make_unique_path(spark, "periods"),
    )
    results = run_concurrently(
        spark, analyse, set(periods or list_covered_quarters(spark, data_dir))
    )
    empty_overview = spark.createDataFrame([], OVERVIEW_SCHEMA).limit(0)
    return union_all([empty_overview, *results]).select(empty_overview.columns)
