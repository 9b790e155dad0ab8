"""Shared utilities for ML jobs: the default cutoff, model fitting and model persistence."""

from datetime import date, timedelta

from pyspark.ml import Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cartwright.sources.scratch import materialize

DEFAULT_CUTOFF = date(2024, 6, 3)
HORIZON = timedelta(days=28)

# Round scores to this many decimals to hide differences from floating-point summation order.
SCORE_DECIMALS = 6


def with_feature_vector(df: DataFrame, features: list[str]) -> DataFrame:
    """Assemble the given columns into a ``features`` vector column."""
    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def fit_linear_model(
    examples: DataFrame, features: list[str], family: str, weight: Column | float = 1.0
) -> Model:
    """Fit a generalised linear model to predict ``label``, in a few passes over the examples.

    Two synthetic examples with all-zero features, labelled 0 and 1, act as a weak prior. They keep
    the fit well defined for a new shop with no history or only one observed outcome.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").alias("label"), *(lit(0.0).alias(name) for name in features)
    )
    training = materialize(examples.select("label", *features).unionByName(prior))
    glm = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=0.001, tol=0.001
    )
    return glm.fit(
        with_feature_vector(training, features).withColumn("weight", lit(weight))
    )


def save_and_reload(model: Model, path: str) -> Model:
    """Save and reload a model, so that scoring uses the same artifact as downstream consumers."""
    model.write().overwrite().save(path)
    return type(model).load(path)
