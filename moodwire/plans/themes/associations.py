"""Theme co-occurrence analysis. Each article counts once, with the union of its crawls' themes."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from moodwire.functions.themes import SEPARATOR, split_entries
from moodwire.operators.communities import detect_communities
from moodwire.operators.cooccurrence import count_items, pair_counts, with_item_counts
from moodwire.operators.joins import broadcast_if_small, union_all
from moodwire.operators.theme_join import collect_theme_sets
from moodwire.plans.rankings.lists import THEMES
from moodwire.sources.tables import read_gkg
from moodwire.workspace import checkpoint

# Maximum number of frequent themes sent to tasks as an allowlist for pruning infrequent ones.
MAX_THEME_FILTER = 50_000


def theme_cooccurrence(
    spark: SparkSession, data_dir: str, min_articles: int = 5
) -> DataFrame:
    """Return pairs of themes that co-occur in articles, with their counts and lift."""
    articles = checkpoint(
        collect_theme_sets(read_gkg(spark, data_dir)).select("themes")
    )
    pairs = pair_counts(articles, "themes").filter(col("n_both") >= min_articles)
    lift = col("n_both") / col("n_a") * articles.count() / col("n_b")
    return with_item_counts(pairs, count_items(articles, "themes")).select(
        col("item_a").alias("theme_a"),
        col("item_b").alias("theme_b"),
        "n_both",
        "n_a",
        "n_b",
        lift.alias("lift"),
    )


def find_frequent_theme_sets(articles: DataFrame, is_frequent: Column) -> DataFrame:
    """Find sorted itemsets of 1 to 3 ``themes`` whose article count ``n`` meets ``is_frequent``.

    Uses Apriori pruning: every subset of a frequent itemset must also be frequent. Capping the size
    at three prevents duplicates of one long theme list from yielding exponentially many itemsets.
    """
    singletons = checkpoint(count_items(articles, "themes").filter(is_frequent))
    items = [row.item for row in singletons.take(MAX_THEME_FILTER + 1)]
    candidates = pair_counts(
        articles, "themes", items if len(items) <= MAX_THEME_FILTER else None
    )
    frequent_pairs = candidates.withColumnRenamed("n_both", "n").filter(is_frequent)
    pairs = checkpoint(with_item_counts(frequent_pairs, singletons))
    return union_all(
        [
            singletons.select(array("item").alias("themes"), "n"),
            pairs.select(array("item_a", "item_b").alias("themes"), "n"),
            _count_triples(articles, pairs).filter(is_frequent),
        ]
    )


def _count_triples(articles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each triple once, as two frequent pairs that share its least frequent theme.

    Rare themes occur in few frequent pairs, so this is the cheapest of the three ways to count it.
    """
    a_is_rarer = col("n_a") <= col("n_b")
    rarer_item = when(a_is_rarer, col("item_a")).otherwise(col("item_b"))
    other_item = when(a_is_rarer, col("item_b")).otherwise(col("item_a"))
    partners = pairs.groupBy(rarer_item.alias("rarest")).agg(
        collect_list(other_item).alias("partners")
    )
    partners = broadcast_if_small(partners.filter(size("partners") > 1), pairs.count())
    article_pairs = transform(
        array_intersect("partners", "themes"),
        lambda partner: concat_ws(SEPARATOR, "rarest", partner),
    )
    baskets = (
        articles.withColumn("rarest", explode("themes"))
        .join(partners, "rarest")
        .select(article_pairs.alias("pairs"))
    )
    themes = sort_array(array_union(split_entries("item_a"), split_entries("item_b")))
    return pair_counts(baskets, "pairs").select(
        themes.alias("themes"), col("n_both").alias("n")
    )


def theme_rules(
    spark: SparkSession,
    data_dir: str,
    min_articles: int = 5,
    min_support: float = 0.005,
    min_confidence: float = 0.4,
) -> DataFrame:
    """Mine association rules from one or two themes to a single theme, for topic suggestions."""
    articles = checkpoint(
        collect_theme_sets(read_gkg(spark, data_dir)).select("themes")
    )
    n_total = articles.count()
    support_count = col("n")
    is_frequent = (support_count >= min_articles) & (
        support_count / n_total >= min_support
    )
    itemsets = checkpoint(find_frequent_theme_sets(articles, is_frequent))
    rules = (
        itemsets.withColumn("then_theme", explode("themes"))
        .withColumn("conclusion", array("then_theme"))
        .withColumn("given", array_except("themes", "conclusion"))
        .join(itemsets.toDF("given", "n_given"), "given")
        .join(itemsets.toDF("conclusion", "n_then"), "conclusion")
        .withColumn("confidence", support_count / col("n_given"))
    )
    return rules.filter(col("confidence") >= min_confidence).select(
        get("given", 0).alias("given_a"),
        get("given", 1).alias("given_b"),
        "then_theme",
        support_count.alias("n_articles"),
        "confidence",
        (col("confidence") * n_total / col("n_then")).alias("lift"),
    )


def theme_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the top themes into communities by co-occurrence, for use as a topic menu.

    Spark computes edge weights over all articles, but the graph contains only the top themes. The
    rest are filtered out before reaching Python, so the list length bounds the data per article.
    """
    gkg = read_gkg(spark, data_dir)
    top_theme_names = THEMES.names(gkg)
    nodes = F.filter("themes", lambda theme: theme.isin(top_theme_names)).alias("nodes")
    communities = detect_communities(
        pair_counts(collect_theme_sets(gkg).select(nodes), "nodes")
    )
    themes = spark.createDataFrame(
        pa.table({"node": pa.array(top_theme_names, pa.string())})
    )
    return themes.join(communities, "node", "left").select(
        col("node").alias("theme"),
        coalesce("strength", lit(0)).alias("strength"),
        coalesce("community", "node").alias("community"),
    )
