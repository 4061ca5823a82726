"""Ridge regression on sets of tokens, such as an article's themes and its source.

Both fits minimise the mean squared error on ``label`` plus ``penalty`` times the squared weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit, stddev_pop

N_HASH_FEATURES = 2**17
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class TokenRidge:
    """A linear model that predicts an intercept plus the sum of the token weights.

    Predicts a constant if no regression was fitted, for example with an empty training set.
    """

    intercept: float
    encoder: Transformer | None = None
    regression: LinearRegressionModel | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column computed from the ``tokens`` array column."""
        if self.regression is None:
            return df.withColumn("prediction", lit(self.intercept))
        return self.regression.transform(self.encoder.transform(df)).drop("features")


def fit_with_vocabulary(
    training_data: DataFrame, vocabulary: Sequence[str], penalty: float
) -> TokenRidge:
    """Fit one weight per token, exactly and in one pass, for a vocabulary of a few hundred."""
    if not vocabulary:
        return _fit(training_data, None, penalty, solver="normal")
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features", binary=True
    )
    return _fit(training_data, encoder, penalty, solver="normal")


def fit_with_hashing(training_data: DataFrame, penalty: float) -> TokenRidge:
    """Fit any number of tokens iteratively with feature hashing; colliding tokens share a weight."""
    encoder = HashingTF(
        numFeatures=N_HASH_FEATURES,
        binary=True,
        inputCol="tokens",
        outputCol="features",
    )
    return _fit(training_data, encoder, penalty, solver="l-bfgs")


def _fit(
    training_data: DataFrame, encoder: Transformer | None, penalty: float, solver: str
) -> TokenRidge:
    label_mean, label_stddev = training_data.agg(
        avg("label"), stddev_pop("label")
    ).first()
    if encoder is None or not label_stddev:
        return TokenRidge(label_mean or 0.0)
    regression = LinearRegression(
        # Spark divides the penalty by the label's standard deviation.
        regParam=penalty * label_stddev,
        standardization=False,
        solver=solver,
        tol=1e-4,
        maxIter=MAX_ITERATIONS,
    ).fit(encoder.transform(training_data))
    if regression.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the regression did not converge in {MAX_ITERATIONS} iterations"
        )
    return TokenRidge(regression.intercept, encoder, regression)
