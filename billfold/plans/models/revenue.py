"""Line price estimation and market revenue forecasting."""

import datetime
import math
import statistics

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import NUMBER_LIMIT, SEQ, col, money_sum, text_key
from billfold.plans.models.learning import TEST, TEST_START_DATE, TRAIN
from billfold.plans.reports.jobs import join_line_markets
from billfold.publishers import CEDAR
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import EXPORT_DATE
from billfold.storage.scratch import materialize

_PRICE_SIZE_COLUMNS = ("hj_columns", "hj_depth")
_PRICE_CATEGORICAL_COLUMNS = ("title_name", "ad_color")
_PRICE_NUM_FEATURES = 512
_OUTLIER_FACTOR = 5
_MIN_PRICE = 0.0001

_PERIODS_PER_YEAR = 12
# Damp the historical growth trend by half, since it seldom persists.
_GROWTH_DAMPING = 0.5
# A market's level weights its periods by exponential decay with a one-year half-life.
_DECAY_FACTOR = 0.5 ** (1 / _PERIODS_PER_YEAR)


def expected_line_price(
    spark: SparkSession, input_dir: str, test_from: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Predict each Cedar insertion's price and flag outliers that are off fivefold or more.

    Rate cards multiply size, title and colour factors, so the model is linear in log price. On
    that scale a misplaced decimal point is only a mild outlier. The model is trained on charges
    exported before ``test_from``.
    """
    features = {
        name: F.coalesce(text_key(name), F.lit(""))
        for name in _PRICE_CATEGORICAL_COLUMNS
    }
    for name in _PRICE_SIZE_COLUMNS:
        features |= {f"log_{name}": F.log(name), f"no_{name}": F.log(name).isNull()}
    feed = Inputs(spark, input_dir, by_export=True).typed(CEDAR.feed)
    charges = feed.filter(col(CEDAR.amount) > 0)
    charges = charges.select(
        SEQ,
        col(CEDAR.amount).alias("price"),
        F.when(col(EXPORT_DATE) < test_from, TRAIN).otherwise(TEST).alias("data_split"),
        *[value.alias(name) for name, value in features.items()],
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_PRICE_NUM_FEATURES
    )
    charges = hasher.transform(materialize(charges, "charges"))
    train_df = charges.filter(col("data_split") == TRAIN).withColumn(
        "label", F.log("price")
    )

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        expected = F.exp(F.lit(min_label))
    else:
        charges = (
            LinearRegression(solver="normal", regParam=1e-4)
            .fit(train_df)
            .transform(charges)
        )
        clipped_prediction = F.greatest("prediction", F.lit(math.log(_MIN_PRICE)))
        expected = F.exp(F.least(clipped_prediction, F.lit(math.log(NUMBER_LIMIT))))
    price = col("price")
    is_outlier = (price >= expected * _OUTLIER_FACTOR) | (
        price <= expected / _OUTLIER_FACTOR
    )
    return charges.select(
        SEQ,
        "price",
        "data_split",
        expected.alias("expected_price"),
        is_outlier.eqNullSafe(True).alias("suspect"),
    )


def forecast_market_revenue(
    spark: SparkSession,
    input_dir: str,
    fiscal_year: int = 2025,
    closed_periods: int = 3,
    billed_periods: int = 9,
) -> DataFrame:
    """Forecast Alder's revenue per market for the year's periods after ``closed_periods``.

    The history starts two fiscal years earlier. Individual markets are noisy, so seasonality and
    growth are estimated across all markets, and each market contributes only its level: an
    exponentially weighted sum of its historical revenue. For backtesting, ``actual`` is
    populated up to ``billed_periods``, and ``last_year`` is the seasonal naive baseline.
    """
    # ``age`` counts periods back from the last closed one, which has age 0.
    age = (
        (fiscal_year - col("fiscal_year")) * _PERIODS_PER_YEAR
        + closed_periods
        - col("period_no")
    )
    period_revenue = (
        join_line_markets(Inputs(spark, input_dir))
        .groupBy("market", "fiscal_year", "period_no")
        .agg(money_sum("revenue").alias("revenue"))
    )
    period_revenue = (
        materialize(period_revenue, "periods")
        .filter(
            col("period_no").between(1, _PERIODS_PER_YEAR)
            & (col("fiscal_year") >= fiscal_year - 2)
        )
        .withColumn("age", age)
    )
    revenue_by_age = dict(
        period_revenue.filter(age >= 0)
        .groupBy("age")
        .agg(money_sum("revenue"))
        .collect()
    )
    history_ages = range(2 * _PERIODS_PER_YEAR + closed_periods)
    level_ratios = _forecast_level_ratios(
        [float(revenue_by_age.get(periods_ago, 0)) for periods_ago in history_ages]
    )

    horizon = col("target") - closed_periods
    is_billed = col("target") <= billed_periods
    target_periods = F.sequence(
        F.lit(closed_periods + 1).cast("bigint"), F.lit(_PERIODS_PER_YEAR)
    )
    level = F.sum(F.when(age >= 0, col("revenue") * F.pow(F.lit(_DECAY_FACTOR), age)))
    return (
        period_revenue.withColumn("target", F.explode(target_periods))
        .groupBy("market", "target")
        .agg(
            F.max(age >= 0).alias("has_history"),
            F.when(is_billed, money_sum("revenue", age == -horizon)).alias("actual"),
            money_sum("revenue", age == _PERIODS_PER_YEAR - horizon).alias("last_year"),
            (level * F.get(F.lit(level_ratios), (horizon - 1).cast("int"))).alias(
                "forecast"
            ),
        )
        .filter(col("has_history"))
        .select(
            "market",
            col("target").alias("period_no"),
            "actual",
            "last_year",
            "forecast",
        )
    )


def _forecast_level_ratios(revenues: list[float]) -> list[float]:
    """Forecast revenue for each of the next twelve periods as a ratio to the historical level.

    ``revenues`` is ordered newest first, from the last closed period. Growth is year over year.
    Each forecast is based on the growth-adjusted mean of the same period in earlier years.
    """
    level = sum(revenue * _DECAY_FACTOR**age for age, revenue in enumerate(revenues))
    if level <= 0:
        return [1 - _DECAY_FACTOR] * _PERIODS_PER_YEAR
    recent = revenues[:-_PERIODS_PER_YEAR]
    prior_year = revenues[_PERIODS_PER_YEAR:]
    if min(prior_year) <= 0 or sum(recent) <= 0:
        return [revenue / level for revenue in reversed(revenues[:_PERIODS_PER_YEAR])]
    growth = sum(recent) / sum(prior_year)
    adjusted_revenues = [
        revenue * growth ** (age // _PERIODS_PER_YEAR)
        for age, revenue in enumerate(revenues)
    ]
    seasonal_means = [
        statistics.fmean(adjusted_revenues[age::_PERIODS_PER_YEAR])
        for age in reversed(range(_PERIODS_PER_YEAR))
    ]
    return [
        growth**_GROWTH_DAMPING * seasonal_mean / level
        for seasonal_mean in seasonal_means
    ]
