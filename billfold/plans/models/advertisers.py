"""Churn prediction and segmentation for Alder's accounts."""

import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import col, id_key, money_sum
from billfold.plans.models.learning import predict_probability
from billfold.publishers import ALDER, CLOSE_DATE
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import EXPORT_DATE
from billfold.storage.scratch import materialize

CHURN_CUTOFF = datetime.date(2025, 4, 1)

_CHURN_WINDOW_MONTHS = 6


def advertiser_lapse_risk(
    spark: SparkSession, input_dir: str, cutoff: datetime.date = CHURN_CUTOFF
) -> DataFrame:
    """Score accounts active before ``cutoff`` by churn risk (no lines in the next six months).

    The model is trained with a cutoff six months earlier, so data exported on or after ``cutoff``
    cannot leak into ``risk``. ``lapsed`` is the observed outcome.
    """
    lines = Inputs(spark, input_dir, by_export=True).raw(ALDER.feed)
    activity = lines.groupBy(
        id_key(ALDER.account).alias("account"), EXPORT_DATE
    ).count()
    activity = materialize(activity, "activity").filter(col("account").isNotNull())
    train_cutoff = F.add_months(F.lit(cutoff), -_CHURN_WINDOW_MONTHS)
    train_df = _active_accounts(
        activity.filter(col(EXPORT_DATE) < cutoff), train_cutoff
    )
    train_df = materialize(
        train_df.withColumn("label", col("lapsed").cast("double")), "examples"
    )
    scoring_df = _active_accounts(activity, F.lit(cutoff))
    return predict_probability(train_df, scoring_df, "risk").select(
        "account", "lapsed", "risk"
    )


def advertiser_segments(
    spark: SparkSession,
    input_dir: str,
    as_of: datetime.date = CLOSE_DATE,
    segments: int = 6,
) -> DataFrame:
    """Cluster accounts by recency, job count and revenue (RFM) to find strategic candidates.

    Runs k-means on standardised features, with job count and revenue log-transformed. Segment
    numbers are arbitrary labels.
    """
    accounts = (
        Inputs(spark, input_dir, by_export=True)
        .typed(ALDER.feed)
        .groupBy(id_key(ALDER.account).alias("account"))
        .agg(
            F.datediff(F.lit(as_of), F.max(EXPORT_DATE)).alias("idle_days"),
            F.count_distinct("job_number").alias("job_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    accounts = materialize(accounts, "accounts").filter(col("account").isNotNull())
    features = [
        col("idle_days"),
        F.log1p("job_count"),
        F.log1p(F.greatest("revenue", F.lit(0))),
    ]
    feature_stats = accounts.agg(
        *[F.array(F.avg(x), F.stddev_pop(x)) for x in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return accounts.withColumn("segment", F.lit(0))

    scaled = [
        (x - mean) / (stddev or 1.0)
        for x, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = accounts.withColumn("features", array_to_vector(F.array(*scaled)))
    model = KMeans(
        k=segments, seed=1, tol=0.01, maxIter=40, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _active_accounts(activity: DataFrame, cutoff: Column) -> DataFrame:
    """Return accounts active in the six months before ``cutoff``, with point-in-time features."""
    export_date = col(EXPORT_DATE)
    is_past = export_date < cutoff
    is_recent = is_past & (export_date >= F.add_months(cutoff, -_CHURN_WINDOW_MONTHS))
    in_label_window = ~is_past & (
        export_date < F.add_months(cutoff, _CHURN_WINDOW_MONTHS)
    )
    features = [
        F.months_between(cutoff, F.max(F.when(is_past, export_date))),
        F.months_between(cutoff, F.min(F.when(is_past, export_date))),
        F.count_if(is_recent),
        F.count_if(is_past),
        F.sum(F.when(is_recent, col("count"))),
        F.sum(F.when(is_past, col("count"))),
    ]
    accounts = activity.groupBy("account").agg(
        F.bool_or(is_recent).alias("active"),
        (~F.bool_or(in_label_window)).alias("lapsed"),
        F.array(*map(F.log1p, features)).alias("features"),
    )
    return accounts.filter(col("active")).withColumn(
        "features", array_to_vector("features")
    )
