"""Detail rows underlying the theme tables, for export and manual verification of aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, xxhash64

from moodwire.operators.joins import apply_bloom_filter
from moodwire.operators.sampling import sample_per_group
from moodwire.operators.skew import many_to_many_join
from moodwire.operators.theme_join import filter_by_allowlist, theme_rows, with_themes
from moodwire.plans.rankings.lists import SOURCES, THEMES
from moodwire.sources.tables import read_gkg, read_mentions, write_result
from moodwire.workspace import checkpoint

ARTICLE_KEY = "mention_identifier"
DETAIL_COLUMNS = ("mention_time_date", "mention_source_name", "mention_doc_tone")


def mentions_with_crawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mention to every crawl of its article."""
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    crawls = gkg.withColumnRenamed("document_identifier", ARTICLE_KEY)
    joined = many_to_many_join(mentions, crawls, ARTICLE_KEY)
    with_both_keys = joined.withColumn("document_identifier", col(ARTICLE_KEY))
    return with_both_keys.select(*mentions.columns, *gkg.columns)


def mention_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mention and theme of its article."""
    return theme_rows(read_mentions(spark, data_dir), read_gkg(spark, data_dir))


def legacy_mention_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mention and entry in its article's theme list, including blank entries."""
    return theme_rows(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir), keep_blank=True
    )


def mention_theme_filtered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Export the mention-theme rows, filtered to the top sources and top themes.

    Uses the top-N lists published in ``lists_dir``, if given.
    """
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    themes = THEMES.members(gkg, lists_dir)
    sources = SOURCES.members(mentions, lists_dir)
    return write_result(
        theme_rows(mentions, gkg, themes, sources), "mention_theme", output_dir
    )


def mention_theme_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of the export: ``size`` rows per theme, weighted to the full count.

    Two-stage sampling avoids materializing the detail rows. Articles are first sampled per theme,
    in proportion to their detail row counts. Each draw then takes the next mention from a random
    sample of that article's mentions, so a live page's mentions are not exploded by theme.
    """
    mentions = read_mentions(spark, data_dir)
    gkg = read_gkg(spark, data_dir)
    top_source_mentions = filter_by_allowlist(mentions, SOURCES.members(mentions))
    draws = checkpoint(_sample_articles(top_source_mentions, gkg, size, seed))
    candidates = apply_bloom_filter(
        top_source_mentions, [ARTICLE_KEY], draws.select(ARTICLE_KEY)
    )
    counts = candidates.groupBy(ARTICLE_KEY, *DETAIL_COLUMNS).agg(count("*").alias("n"))
    samples = sample_per_group(counts, [ARTICLE_KEY], size, seed)
    return draws.join(samples, [ARTICLE_KEY, "draw"]).select(
        "theme", *DETAIL_COLUMNS, "weight"
    )


def _sample_articles(
    mentions: DataFrame, gkg: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample articles per theme, each with a ``weight`` and a ``draw`` index into its mentions.

    The index wraps around the article's mention sample, so a mention is repeated no more often
    than the theme occurs in the article.
    """
    articles = mentions.groupBy(ARTICLE_KEY).agg(count("*").alias("n_mentions"))
    counts = (
        with_themes(articles, gkg, THEMES.members(gkg))
        .groupBy(ARTICLE_KEY, "n_mentions", "theme")
        .agg((col("n_mentions") * F.sum("copies")).alias("n"))
    )
    weights = counts.groupBy("theme").agg(
        greatest(F.sum("n") / size, lit(1.0)).alias("weight")
    )
    n_sampled = least("n_mentions", lit(size))
    offset = pmod(xxhash64(lit(seed), "theme", ARTICLE_KEY), n_sampled)
    return (
        sample_per_group(counts, ["theme"], size, seed)
        .join(weights, "theme")
        .select(
            "theme",
            "weight",
            ARTICLE_KEY,
            ((offset + col("nth")) % n_sampled + 1).alias("draw"),
        )
    )
