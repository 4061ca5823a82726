"""Coverage overlap, reporting lag and influence of news sources."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moodwire.functions.periods import MINUTE, seconds_between
from moodwire.operators.cooccurrence import count_items, pair_counts, with_item_counts
from moodwire.operators.pagerank import pagerank
from moodwire.operators.quantiles import exact_quantiles
from moodwire.operators.theme_join import filter_by_allowlist
from moodwire.plans.rankings.lists import SOURCES
from moodwire.sources.archive import read_archive
from moodwire.sources.feeds import MENTIONS
from moodwire.sources.tables import read_mentions
from moodwire.workspace import checkpoint

EVENT = "global_event_id"
SOURCE = "mention_source_name"
LINKS_PER_TASK = 1_000_000


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared event count and Jaccard index of coverage for each pair of top sources."""
    mentions = read_mentions(spark, data_dir)
    valid_mentions = mentions.filter(col(EVENT).isNotNull() & (col(SOURCE) != ""))
    # The size of each collected set is bounded by the number of top sources.
    events = (
        filter_by_allowlist(valid_mentions, SOURCES.members(mentions))
        .groupBy(EVENT)
        .agg(collect_set(SOURCE).alias("sources"))
    )
    union_size = col("n_a") + col("n_b") - col("n_both")
    return with_item_counts(
        pair_counts(events, "sources"), count_items(events, "sources")
    ).select(
        col("item_a").alias("source_a"),
        col("item_b").alias("source_b"),
        "n_a",
        "n_b",
        col("n_both").alias("n_shared"),
        (col("n_both") / union_size).alias("jaccard"),
    )


def parse_timed_reports(lines: DataFrame) -> DataFrame:
    """Parse event, source and ``mention_time`` from mention lines, dropping rows missing any."""
    return MENTIONS.parse(lines, EVENT, SOURCE, "mention_time").filter(
        col(EVENT).isNotNull() & col("mention_time").isNotNull() & (col(SOURCE) != "")
    )


def compute_report_lags(lines: DataFrame) -> DataFrame:
    """Compute the ``lag`` in seconds from an event's earliest report to each source's first report.

    Each row also has the event's ``n_sources`` and ``n_leaders`` (sources with zero lag).
    """
    event_window = Window.partitionBy(EVENT)
    first_reports = (
        parse_timed_reports(lines)
        .groupBy(EVENT, SOURCE)
        .agg(F.min("mention_time").alias("time"))
    )
    lag = seconds_between(F.min("time").over(event_window), "time")
    return first_reports.select(EVENT, SOURCE, lag.alias("lag")).withColumns(
        {
            "n_sources": count("*").over(event_window),
            "n_leaders": count_if(col("lag") == 0).over(event_window),
        }
    )


def first_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each source reports first, and its median lag, on multi-source events."""
    multi_source_lags = compute_report_lags(
        read_archive(spark, data_dir, MENTIONS)
    ).filter(col("n_sources") > 1)
    is_first = col("lag") == 0
    lag_counts = checkpoint(
        multi_source_lags.groupBy(SOURCE, "lag").agg(
            count("*").alias("n"),
            count_if(is_first).alias("n_first"),
            count_if(is_first & (col("n_leaders") == 1)).alias("n_alone"),
        )
    )
    first_report_counts = lag_counts.groupBy(SOURCE).agg(
        *(F.sum(name).alias(name) for name in ("n_first", "n_alone"))
    )
    return first_report_counts.join(
        exact_quantiles(lag_counts, [SOURCE], "lag", {"median": 0.5}), SOURCE
    ).select(
        SOURCE,
        col("total").alias("n_events"),
        "n_first",
        "n_alone",
        (col("median") / MINUTE).alias("median_lag_minutes"),
    )


def build_follower_edges(
    lags: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Build edges from followers (``source``) to leaders (``target``), weighted by event count.

    Most events have one leader, but a large event with many tied leaders would skew the join. Its
    followers are salted and its leaders replicated per salt value to spread the work across tasks.
    """
    n_links = col("n_leaders") * (col("n_sources") - col("n_leaders"))
    followed_event_lags = lags.filter(n_links > 0).withColumn(
        "parts", ceil(n_links / links_per_task)
    )
    leaders = followed_event_lags.filter(col("lag") == 0).select(
        EVENT,
        col(SOURCE).alias("target"),
        explode(sequence(lit(0), col("parts") - 1)).alias("part"),
    )
    followers = followed_event_lags.filter(col("lag") > 0).select(
        EVENT,
        col(SOURCE).alias("source"),
        pmod(xxhash64(SOURCE), "parts").alias("part"),
    )
    links = followers.join(leaders, [EVENT, "part"])
    return links.groupBy("source", "target").agg(count("*").alias("weight"))


def source_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's agenda-setting influence with PageRank on the follower graph."""
    lags = checkpoint(compute_report_lags(read_archive(spark, data_dir, MENTIONS)))
    edges = checkpoint(build_follower_edges(lags))
    ranks = pagerank(lags.select(col(SOURCE).alias("node")).distinct(), edges)
    follower_counts = edges.groupBy(col("target").alias("node")).count()
    return ranks.join(follower_counts, "node", "left").select(
        col("node").alias(SOURCE),
        coalesce("count", lit(0)).alias("n_followers"),
        col("rank").alias("influence"),
    )
