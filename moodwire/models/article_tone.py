"""Ridge regression models that predict an article's tone from its themes and source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    when,
)

from moodwire.functions.themes import SEPARATOR
from moodwire.models.ridge import fit_with_hashing, fit_with_vocabulary
from moodwire.operators.cooccurrence import count_items
from moodwire.operators.theme_join import collect_theme_sets
from moodwire.plans.rankings.lists import THEMES
from moodwire.sources.tables import read_gkg, read_mentions
from moodwire.workspace import checkpoint

# Regularization strength: a token seen in about this many articles has its weight shrunk by half.
PRIOR_ARTICLES = 10


def _source_token() -> Column:
    """Encode the source as an extra theme token. Cleaned themes have no ``_``, so none collide."""
    return concat(lit("source_"), F.hex(coalesce("source_common_name", lit(""))))


def build_labelled_articles(mentions: DataFrame, gkg: DataFrame) -> DataFrame:
    """Return ``tokens`` (themes and sources) and mean tone, if any, for each article with an id."""
    gkg_with_source = gkg.withColumn(
        "themes", concat_ws(SEPARATOR, "themes", _source_token())
    )
    labels = mentions.groupBy(
        col("mention_identifier").alias("document_identifier")
    ).agg(avg("mention_doc_tone").alias("label"))
    articles = collect_theme_sets(gkg_with_source).withColumnRenamed("themes", "tokens")
    return articles.join(labels, "document_identifier", "left")


def theme_tone_weights(
    spark: SparkSession, data_dir: str, penalty: float = 0.001
) -> DataFrame:
    """Estimate each top theme's effect on article tone, controlling for the other themes."""
    gkg = read_gkg(spark, data_dir)
    articles = build_labelled_articles(read_mentions(spark, data_dir), gkg)
    examples = checkpoint(
        articles.filter(col("label").isNotNull()).select("tokens", "label")
    )
    themes = THEMES.names(gkg)
    model = fit_with_vocabulary(examples, themes, penalty)
    coefficients = (
        model.regression.coefficients.toArray()
        if model.regression
        else [0] * len(themes)
    )
    weights = spark.createDataFrame(
        zip(themes, map(float, coefficients)), "item string, weight double"
    )
    return weights.join(count_items(examples, "tokens"), "item", "left").select(
        col("item").alias("theme"),
        coalesce("n", lit(0)).alias("n_articles"),
        "weight",
        lit(model.intercept).alias("intercept"),
    )


def article_tone_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each article's tone from its themes and source, including unlabelled articles.

    About one in five labelled articles is held out as ``test``, based on identifier length, so
    that prediction accuracy can be evaluated.
    """
    data_split = (
        when(col("label").isNull(), "unlabelled")
        .when(length("document_identifier") % 5 == 0, "test")
        .otherwise("train")
    )
    articles = build_labelled_articles(
        read_mentions(spark, data_dir), read_gkg(spark, data_dir)
    )
    articles = checkpoint(articles.withColumn("data_split", data_split))
    train = articles.filter(col("data_split") == "train")
    model = fit_with_hashing(train, penalty=PRIOR_ARTICLES / max(train.count(), 1))
    return model.predict(articles).select(
        "document_identifier",
        "data_split",
        col("label").alias("actual_tone"),
        col("prediction").alias("predicted_tone"),
    )
