"""Cluster sources by the distribution of themes that they publish."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.theme_join import explode_themes
from moodwire.plans.rankings.lists import THEMES
from moodwire.sources.tables import read_gkg
from moodwire.workspace import checkpoint

SOURCE_COLUMN = "source_common_name"
# Fixed partitioning makes the seeded k-means initialisation reproducible across runs and clusters.
PROFILE_PARTITIONS = 8


def build_theme_profiles(gkg: DataFrame, min_occurrences: int) -> DataFrame:
    """Build each source's ``profile``: its relative frequency distribution over the top themes."""
    theme_ranks = THEMES.numbered(THEMES.counts(gkg)).select("theme", "rank")
    counts = (
        explode_themes(gkg.filter(col(SOURCE_COLUMN) != ""))
        .join(broadcast_if_small(theme_ranks, THEMES.length), "theme")
        .groupBy(SOURCE_COLUMN, "rank")
        .count()
        .groupBy(SOURCE_COLUMN)
        .agg(
            F.sum("count").alias("n_occurrences"),
            map_from_entries(collect_list(struct("rank", "count"))).alias("counts"),
        )
    )
    theme_shares = transform(
        sequence(lit(1), lit(THEMES.length)),
        lambda rank: coalesce(col("counts")[rank], lit(0)) / col("n_occurrences"),
    )
    active_sources = counts.filter(col("n_occurrences") >= min_occurrences)
    return active_sources.select(
        SOURCE_COLUMN, "n_occurrences", theme_shares.alias("profile")
    )


def segment_profiles(profiles: DataFrame, n_segments: int, seed: int) -> DataFrame:
    """Add a k-means ``segment`` and the ``distance`` to that segment's centroid.

    K-means can leave a segment empty. Each empty segment is reseeded with the profile furthest from
    its centroid, provided there are enough distinct profiles.
    """
    repartitioned = profiles.repartition(
        PROFILE_PARTITIONS, SOURCE_COLUMN
    ).sortWithinPartitions(SOURCE_COLUMN)
    profiles = checkpoint(
        repartitioned.withColumn("features", array_to_vector(col("profile")))
    )
    n_segments = profiles.select("profile").distinct().limit(n_segments).count()
    if n_segments < 2:
        return _with_distance(profiles.withColumn("segment", lit(0)))

    kmeans = KMeans(k=n_segments, seed=seed, maxIter=30, predictionCol="segment").fit(
        profiles
    )
    assignments = kmeans.transform(profiles)
    cluster_sizes = kmeans.summary.clusterSizes
    for segment in range(n_segments):
        if segment >= len(cluster_sizes) or not cluster_sizes[segment]:
            furthest = (
                _with_distance(assignments)
                .orderBy(desc("distance"), SOURCE_COLUMN)
                .first()
            )
            is_furthest_profile = col("profile") == lit(furthest.profile)
            updated_segment = when(is_furthest_profile, segment).otherwise(
                col("segment")
            )
            assignments = assignments.withColumn("segment", updated_segment)
    return _with_distance(assignments)


def _with_distance(assignments: DataFrame) -> DataFrame:
    centroid = vector_to_array(Summarizer.mean(col("features")))
    squared_diffs = zip_with("profile", "mean", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    centroids = assignments.groupBy("segment").agg(centroid.alias("mean"))
    return assignments.join(centroids, "segment").withColumn("distance", distance)


def source_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 8,
    min_occurrences: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Cluster sources by their top-theme distribution so that similar sources can be compared."""
    profiles = build_theme_profiles(read_gkg(spark, data_dir), min_occurrences)
    segmented = segment_profiles(profiles, n_segments, seed)
    return segmented.select(SOURCE_COLUMN, "n_occurrences", "segment", "distance")
