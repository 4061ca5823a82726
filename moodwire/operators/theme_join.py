"""Joins between mentions and the themes of their articles.

A *theme row* is one mention with one occurrence of a theme in one crawl of its article. There are
about ten times as many theme rows as mentions, and a live page that is both mentioned and crawled
all day fans out to the product of the two. These rows are therefore counted, not materialised:
mentions are pre-aggregated per article, theme lists are shuffled as strings and split after the
join, and frequently crawled articles are compacted to one weighted row per theme and salted.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode,
    lit,
    trim,
)

from moodwire.functions.themes import SEPARATOR, distinct_items, split_entries
from moodwire.functions.tone import sum_totals, tone_totals
from moodwire.operators.skew import HotKeys, many_to_many_join

ARTICLE_KEY = "mention_identifier"

# Articles with more crawls than this are compacted. Up to this limit, at about eight themes per
# crawl, an article's combined lists are no longer than the full theme vocabulary.
MAX_CRAWLS = 256
# Target number of input mentions and crawls for a task that explodes articles by theme.
ROWS_PER_TASK = 400_000


def estimate_article_partitions(mentions: DataFrame, gkg: DataFrame) -> int:
    """Estimate how many partitions by article keep each task to about ``ROWS_PER_TASK`` rows.

    AQE sizes tasks by input bytes rather than output rows, and never plans more tasks than the
    session has shuffle partitions.
    """
    n_partitions = math.ceil((mentions.count() + gkg.count()) / ROWS_PER_TASK)
    return max(n_partitions, gkg.sparkSession.sparkContext.defaultParallelism)


def explode_themes(rows: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Explode the ``themes`` list into one row per trimmed ``theme``, keeping duplicates."""
    exploded = rows.withColumn("theme", explode(split_entries("themes"))).drop("themes")
    trimmed = exploded.withColumn("theme", trim("theme"))
    return trimmed if keep_blank else trimmed.filter(col("theme") != "")


def filter_by_allowlist(rows: DataFrame, allowlist: DataFrame | None) -> DataFrame:
    """Keep the rows that match the single-column ``allowlist``, or all rows if it is None."""
    return (
        rows
        if allowlist is None
        else rows.join(allowlist, allowlist.columns, "left_semi")
    )


def _select_crawls(gkg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    article_id = col("document_identifier")
    return gkg.filter(article_id.isNotNull()).select(
        article_id.alias(ARTICLE_KEY), *by, "themes"
    )


def _compact_crawls(
    crawls: DataFrame, hot_articles: HotKeys, themes: DataFrame | None = None
) -> DataFrame:
    """Return the non-empty theme lists in ``crawls``, each weighted by ``copies``.

    Hot articles are grouped by theme and the other columns, and filtered to ``themes`` if given.
    """
    crawls = crawls.filter(col("themes") != "")
    if not hot_articles:
        return crawls.withColumn("copies", lit(1))
    cold_crawls, hot_crawls = hot_articles.split(crawls)
    occurrences = filter_by_allowlist(
        explode_themes(hot_crawls, keep_blank=True), themes
    )
    compacted = (
        occurrences.withColumnRenamed("theme", "themes")
        .groupBy(*crawls.columns)
        .agg(count("*").alias("copies"))
    )
    return cold_crawls.withColumn("copies", lit(1)).unionByName(compacted)


def compact_theme_lists(gkg: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a bounded number of ``themes`` lists per article, each weighted by ``copies``."""
    crawls = _select_crawls(gkg, by)
    return _compact_crawls(crawls, HotKeys(crawls, ARTICLE_KEY, MAX_CRAWLS))


def partition_theme_lists(
    gkg: DataFrame, by: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """Repartition the compacted theme lists by article, into ``partitions`` partitions if given.

    Nearly every article has one crawl, so aggregating before this shuffle would be wasted work.
    """
    theme_lists = compact_theme_lists(gkg, by)
    partition_cols = [ARTICLE_KEY, *by]
    return (
        theme_lists.repartition(partitions, *partition_cols)
        if partitions
        else theme_lists.repartition(*partition_cols)
    )


def with_theme_lists(
    rows: DataFrame,
    gkg: DataFrame,
    themes: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join per-article ``rows`` with their ``themes`` lists, each weighted by ``copies``.

    The result also includes the crawl columns named in ``by``.
    """
    crawls = _select_crawls(gkg, by)
    hot_articles = HotKeys(crawls, ARTICLE_KEY, MAX_CRAWLS)
    return hot_articles.join(rows, _compact_crawls(crawls, hot_articles, themes))


def with_themes(
    rows: DataFrame,
    gkg: DataFrame,
    themes: DataFrame | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Join per-article ``rows`` with each ``theme`` of the article, weighted by ``copies``."""
    return filter_by_allowlist(
        explode_themes(with_theme_lists(rows, gkg, themes), keep_blank), themes
    )


def aggregate_theme_totals(
    mentions: DataFrame,
    gkg: DataFrame,
    by: Sequence[str],
    themes: DataFrame | None = None,
    sources: DataFrame | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Aggregate tone totals of the theme rows by ``theme`` and the mention columns in ``by``.

    ``themes`` and ``sources`` are optional allowlists. ``keep_blank`` counts blank entries as the
    theme ``''``.
    """
    per_article = filter_by_allowlist(mentions, sources).groupBy(ARTICLE_KEY, *by)
    article_themes = with_themes(
        per_article.agg(*tone_totals()), gkg, themes, keep_blank
    )
    return article_themes.groupBy("theme", *by).agg(*sum_totals(weight="copies"))


def theme_rows(
    mentions: DataFrame,
    gkg: DataFrame,
    themes: DataFrame | None = None,
    sources: DataFrame | None = None,
    keep_blank: bool = False,
) -> DataFrame:
    """Return the unaggregated theme rows, for exports."""
    crawls = _select_crawls(gkg).filter(col("themes") != "")
    joined = many_to_many_join(
        filter_by_allowlist(mentions, sources), crawls, ARTICLE_KEY
    )
    return filter_by_allowlist(explode_themes(joined, keep_blank), themes).select(
        "mention_time_date", "mention_source_name", "mention_doc_tone", "theme"
    )


def collect_theme_sets(
    gkg: DataFrame,
    by: Sequence[str] = (),
    keep_unnamed: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Collect the distinct ``themes`` across each article's crawls, omitting articles with none.

    Empty identifiers are dropped unless ``keep_unnamed`` is set. Crawls are compacted first, so the
    data collected per article stays bounded regardless of its crawl count.
    """
    articles = gkg if keep_unnamed else gkg.filter(col("document_identifier") != "")
    concatenated_themes = array_join(collect_list("themes"), SEPARATOR)
    return (
        partition_theme_lists(articles, by, partitions)
        .filter(btrim("themes", lit(f" {SEPARATOR}")) != "")
        .groupBy(col(ARTICLE_KEY).alias("document_identifier"), *by)
        .agg(distinct_items(concatenated_themes).alias("themes"))
    )
