"""Models on the account feature table: churn classifier, survival-days regressor, segments, samples.

Training and scoring use Spark ML estimators, which fit with distributed
aggregations over the rows; features are assembled with built-in
expressions (log-scaled counts) and a ``VectorAssembler``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltwatch.functions.parsing import is_label_flag, whole_number
from tiltwatch.functions.vocabulary import TILT_COLUMNS
from tiltwatch.operators.distributions import running_totals

KEY = "actor_account_id"

# Feature columns of the account table used by the models (labels excluded).
FEATURE_COLUMNS: tuple[str, ...] = (
    *TILT_COLUMNS.values(),
    "minutes_played",
    "activity_count",
    "frequency_days",
    "frequency_months",
    "series_die",
    "series_leave",
)

# Accounts whose id ends in one of these characters are held out of training.
HOLDOUT_ENDINGS: tuple[str, ...] = ("0", "1", "2", "3")


def holdout_flag(key: str = KEY):
    return F.substring(F.col(key), -1, 1).isin(*HOLDOUT_ENDINGS)


def model_features(table: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add ``f_<col>`` = log(1 + col) for each feature plus scale-free ratios.

    The ratios (events per active day, share of recent deaths and exits, active
    days per day of span) carry over between logs of different lengths, which
    matters when a model trained on one log scores another delivery.
    """
    out = table
    for c in columns:
        out = out.withColumn(f"f_{c}", F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))))

    def num(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    per_day = num("activity_count") / F.greatest(num("frequency_days"), F.lit(1.0))
    recent = (num("series_die") + num("series_leave") + 1.0) / (num("activity_count") + 1.0)
    span_days = F.greatest(num("minutes_played") / 1440.0, F.lit(1.0))
    return (
        out.withColumn("f_rate", F.log1p(per_day))
        .withColumn("f_recent_share", F.log(recent))
        .withColumn("f_day_density", num("frequency_days") / span_days)
    )


def feature_names(columns: Sequence[str] = FEATURE_COLUMNS) -> list[str]:
    return [f"f_{c}" for c in columns] + ["f_rate", "f_recent_share", "f_day_density"]


def churn_training_rows(table: DataFrame) -> DataFrame:
    """Rows with a churn flag of '0' or '1' (blanks trimmed), with ``label`` and ``holdout``."""
    churned = is_label_flag("churn_yn", "1")
    stayed = is_label_flag("churn_yn", "0")
    rows = table.where(churned | stayed).withColumn("label", churned.cast("double"))
    return model_features(rows).withColumn("holdout", holdout_flag())


def fit_churn_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxDepth=3, maxIter=60, stepSize=0.1, seed=seed,
                        subsamplingRate=0.8)
    return Pipeline(stages=[assembler, gbt]).fit(train)


def churn_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``churn_probability``, the model's probability of class 1."""
    scored = model.transform(rows)
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])


def churn_classifier(table: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on non-holdout labelled rows, store the model, score one row per distinct account."""
    rows = churn_training_rows(table)
    model = fit_churn_model(rows.where(~F.col("holdout")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = churn_probability(model, rows)
    return scored.groupBy(KEY).agg(
        F.first("holdout").alias("holdout"), F.avg("churn_probability").alias("churn_probability")
    )


def churn_evaluation(table: DataFrame) -> DataFrame:
    """Train on non-holdout accounts and measure the predictions for the others, as (measure, accounts, churned, value).

    Each account counts once; accounts labelled both ways are left out. Measures
    are the area under the ROC curve (ties count half), the log-loss, and the
    mean prediction per tenth.
    """
    rows = churn_training_rows(table).groupBy(KEY).agg(
        *[F.first(c).alias(c) for c in feature_names()], F.min("label").alias("label"), F.max("label").alias("_other")
    ).where(F.col("label") == F.col("_other")).withColumn("holdout", holdout_flag())
    model = fit_churn_model(rows.where(~F.col("holdout")))
    scored = churn_probability(model, rows.where("holdout")).select("label", F.col("churn_probability").alias("p"))
    return prediction_measures(scored)


def prediction_measures(scored: DataFrame) -> DataFrame:
    """Ranking quality, log-loss and calibration of predictions ``p`` for a 0/1 ``label``."""
    size = F.count(F.lit(1)).alias("accounts"), F.sum("label").cast("long").alias("churned")
    counts = scored.groupBy("p").agg(F.sum("label").alias("c"), F.sum(1 - F.col("label")).alias("s"))
    ranked = running_totals(counts.withColumn("g", F.lit(0)), "g", "p", ["s"])
    below = F.col("c") * (F.col("s_upto") - F.col("s") / 2)
    pairs = F.nullif(F.sum("c") * F.sum("s"), F.lit(0.0))
    auc = ranked.agg(
        F.lit("auc").alias("measure"), F.coalesce(F.sum(F.col("c") + F.col("s")), F.lit(0)).cast("long").alias("accounts"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("churned"), (F.sum(below) / pairs).alias("value"),
    )
    kept = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = scored.agg(
        F.lit("log_loss").alias("measure"), size[0], F.coalesce(size[1], F.lit(0).cast("long")).alias("churned"),
        F.avg(-F.log(F.when(F.col("label") == 1, kept).otherwise(1 - kept))).alias("value"),
    )
    tenth = F.concat(F.lit("bucket_"), F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("string"))
    buckets = scored.groupBy(tenth.alias("measure")).agg(*size, F.avg("p").alias("value"))
    return auc.unionByName(loss).unionByName(buckets)


def survival_days_regression(table: DataFrame, seed: int = 7) -> DataFrame:
    """Predict survival days (1..64) from features; learns on non-holdout rows, absolute loss."""
    days = whole_number("survival_time")
    rows = table.where((days >= 1) & (days <= 64)).withColumn("label", days.cast("double"))
    rows = model_features(rows).withColumn("holdout", holdout_flag())
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="features")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", lossType="absolute", maxDepth=3, maxIter=60,
                       stepSize=0.1, seed=seed, subsamplingRate=0.8)
    model = Pipeline(stages=[assembler, gbt]).fit(rows.where(~F.col("holdout")))
    scored = model.transform(rows).withColumn(
        "predicted_days", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(64.0))
    )
    return scored.groupBy(KEY).agg(F.first("holdout").alias("holdout"), F.avg("predicted_days").alias("predicted_days"))


def player_segments(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments over standardised log features, one row per account."""
    rows = model_features(features)
    assembler = VectorAssembler(inputCols=feature_names(), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(rows)
    out = model.transform(rows)
    return out.select(
        KEY, F.col("segment").cast("int").alias("segment"), *[c for c in FEATURE_COLUMNS]
    )


def stratified_sample(pairs: DataFrame, fraction: float = 0.1, seed: int = 42, strata: str = "churn_yn") -> DataFrame:
    """Keep each row independently with probability ``fraction``, repeatably for a seed.

    The draw is a hash of (seed, row), so it does not depend on partitioning
    or row order; within every stratum the kept share is ``fraction`` in
    expectation.
    """
    mask = (1 << 53) - 1
    u = (F.xxhash64(F.lit(int(seed)), F.col(KEY), F.col(strata)).bitwiseAND(F.lit(mask))) / F.lit(float(1 << 53))
    return pairs.where(u < F.lit(float(fraction)))
