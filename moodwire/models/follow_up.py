"""Prediction of an event's follow-up coverage from its first-day features."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lead,
    lit,
    log,
    row_number,
    when,
)

from moodwire.functions.tone import pooled_mean_tone, sum_totals, tone_totals
from moodwire.sources.tables import read_mentions
from moodwire.workspace import checkpoint

EVENT = "global_event_id"
DAY = "mention_time_date"


def build_first_day_features(mentions: DataFrame) -> DataFrame:
    """Return each event's ``first_day``, ``next_day``, ``last_day`` and first-day ``signals``."""
    daily_totals = (
        mentions.filter(col(EVENT).isNotNull() & col(DAY).isNotNull())
        .groupBy(EVENT, DAY, "mention_source_name")
        .agg(*tone_totals())
        .groupBy(EVENT, DAY)
        .agg(count("*").alias("n_sources"), *sum_totals())
    )
    event_window = Window.partitionBy(EVENT)
    tone = coalesce(pooled_mean_tone(), lit(0.0))
    features = array(
        log("n_mentions"),
        log("n_sources"),
        (col("n_sources") == 1).cast("double"),
        tone,
        F.abs(tone),
    )
    timeline = daily_totals.select(
        EVENT,
        col(DAY).alias("first_day"),
        lead(DAY).over(event_window.orderBy(DAY)).alias("next_day"),
        F.max(DAY).over(event_window).alias("last_day"),
        features.alias("signals"),
        row_number().over(event_window.orderBy(DAY)).alias("nth"),
    )
    return timeline.filter(col("nth") == 1).drop("nth")


def _with_probability(events: DataFrame) -> DataFrame:
    """Fit a logistic regression on the ``train`` split and score all events."""
    examples = events.withColumns(
        {
            "features": array_to_vector(col("signals")),
            "label": col("followed").cast("double"),
        }
    )
    train = examples.filter(col("data_split") == "train")
    n_train, n_positive = train.agg(count("*"), count_if("followed")).first()
    if n_positive in (0, n_train):
        return events.withColumn("probability", lit((n_positive + 1) / (n_train + 2)))
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train)
    return model.transform(examples).withColumn(
        "probability", vector_to_array(col("probability"))[1]
    )


def event_follow_up_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2018, 10, 1),
    horizon_days: int = 7,
) -> DataFrame:
    """Predict each event's probability of another mention within ``horizon_days`` of its first day.

    The model is trained on events first mentioned before ``test_from``. Events whose horizon has
    not yet elapsed are marked ``open``: they are scored but have no label.
    """
    events = checkpoint(build_first_day_features(read_mentions(spark, data_dir)))
    latest_date = events.agg(F.max("last_day")).first()[0] or date.max
    horizon_elapsed = col("first_day") <= latest_date - timedelta(days=horizon_days)
    has_follow_up = coalesce(
        datediff("next_day", "first_day") <= horizon_days, lit(False)
    )
    data_split = (
        when(~horizon_elapsed, "open")
        .when(col("first_day") < test_from, "train")
        .otherwise("test")
    )
    labelled = events.withColumns(
        {"data_split": data_split, "followed": when(horizon_elapsed, has_follow_up)}
    )
    scored = _with_probability(labelled)
    return scored.select(EVENT, "first_day", "data_split", "followed", "probability")
