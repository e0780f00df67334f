"""Shared feature extraction, training and scoring helpers."""

import datetime
import json

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import ColumnOrName, casefold, text_key

# Rows on or after this date are held out of training.
TEST_START_DATE = datetime.date(2025, 1, 1)

TRAIN, TEST, OPEN = "train", "test", "open"

# Light L2 regularisation keeps rare tokens from getting extreme weights.
_REG_PARAM = 0.003


def words(text: ColumnOrName) -> Column:
    """Tokenise text into case-folded words; null input yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(casefold(text), F.lit("")), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def categorical_terms(*columns: str) -> Column:
    """Build a ``column=value`` term for each column, treating blanks as their own category."""
    return F.array(*[F.concat_ws("=", F.lit(name), text_key(name)) for name in columns])


def predict_probability(
    train_df: DataFrame, scoring_df: DataFrame, output_col: str
) -> DataFrame:
    """Fit a logistic regression on ``features`` and add P(``label`` = 1) to ``scoring_df``.

    If the training data does not contain both classes, every row gets its smoothed base rate.
    """
    total, positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return scoring_df.withColumn(output_col, F.lit((positives + 1) / (total + 2)))
    estimator = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(train_df)
    margin = (
        _dot_product(F.col("features"), model.coefficients.toArray().tolist())
        + model.intercept
    )
    return scoring_df.withColumn(output_col, 1 / (1 + F.exp(-margin)))


def _dot_product(vector: Column, weights: list[float]) -> Column:
    """Compute the dot product of a dense or sparse vector with fixed weights.

    ``model.transform`` would ship the model's training summary, and with it the session, to the
    tasks. Spark 4.1 cannot serialise a session in which an ``Observation`` has been used.
    """
    vector_struct = F.unwrap_udt(vector)
    weight_array = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    products = F.transform(
        vector_struct["values"],
        lambda value, i: value
        * weight_array[F.coalesce(vector_struct["indices"][i], i)],
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
