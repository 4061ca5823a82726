"""Matrix completion for the tone of top sources on top themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, format_string, when

from moodwire.functions.tone import pooled_mean_tone
from moodwire.models.ridge import fit_with_vocabulary
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.theme_join import aggregate_theme_totals
from moodwire.plans.rankings.lists import SOURCES, THEMES
from moodwire.sources.tables import read_gkg, read_mentions
from moodwire.workspace import checkpoint

# Regularization strength: a theme or source with about this many pairs has its weight halved.
PRIOR_PAIRS = 2


def build_tone_grid(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Cross join top themes and non-null top sources, with both ranks and any observed ``label``.

    The grid size is bounded by the lengths of the two rankings.
    """
    themes = checkpoint(
        THEMES.numbered(THEMES.counts(gkg), "theme_rank").drop(THEMES.measure)
    )
    sources = SOURCES.numbered(SOURCES.counts(mentions), "source_rank")
    sources = checkpoint(sources.drop(SOURCES.measure).dropna())
    observed = aggregate_theme_totals(
        mentions,
        gkg,
        by=[SOURCES.key],
        themes=broadcast_if_small(themes.select(THEMES.key), THEMES.length),
        sources=broadcast_if_small(sources.select(SOURCES.key), SOURCES.length),
    ).select(THEMES.key, SOURCES.key, pooled_mean_tone().alias("label"))
    grid = themes.crossJoin(broadcast_if_small(sources, SOURCES.length))
    return grid.join(observed, [THEMES.key, SOURCES.key], "left")


def source_theme_tone_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each top source's tone on each top theme from additive theme and source effects.

    Every fifth diagonal of the grid is held out as ``test``.
    """
    data_split = (
        when(col("label").isNull(), "unlabelled")
        .when((col("theme_rank") + col("source_rank")) % 5 == 0, "test")
        .otherwise("train")
    )
    tokens = array(
        format_string("theme %d", "theme_rank"),
        format_string("source %d", "source_rank"),
    )
    grid = build_tone_grid(read_mentions(spark, data_dir), read_gkg(spark, data_dir))
    grid = checkpoint(grid.withColumns({"data_split": data_split, "tokens": tokens}))
    train = grid.filter(col("data_split") == "train")
    vocabulary = [
        f"{axis.name} {n + 1}" for axis in (THEMES, SOURCES) for n in range(axis.length)
    ]
    model = fit_with_vocabulary(
        train, vocabulary, penalty=PRIOR_PAIRS / max(train.count(), 1)
    )
    return model.predict(grid).select(
        THEMES.key,
        SOURCES.key,
        "data_split",
        col("label").alias("actual_tone"),
        col("prediction").alias("predicted_tone"),
    )
