"""Spark ML models over measurements: a bootstrap-failure classifier and network clusters.

Training runs on Spark's distributed estimators; features are built with DataFrame
expressions and ML feature transformers, so nothing is gathered on the driver except the
fitted model parameters (bounded by the number of feature levels).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.time import utc_hour_of_day
from probelake.operators.dedup import latest_per_id
from probelake.operators.filters import filter_tests
from probelake.operators.tor_stats import TOR_FAMILY, normalized_error

FAILURE_FEATURES = ("country", "network", "platform", "software_version", "start_hour")


def failure_examples(m: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Vanilla Tor measurements with a known outcome, each id once, with features and a failure label."""
    latest = latest_per_id(
        filter_tests(m, ["vanilla_tor"]).where(F.col("test_keys.success").isNotNull()),
        [
            F.col("probe_cc").alias("country"),
            F.col("probe_asn").alias("network"),
            F.col("annotations.platform").alias("platform"),
            "software_version",
            utc_hour_of_day("measurement_start_time").alias("start_hour"),
            F.col("test_keys.success").alias("success"),
        ],
    )
    return labelled_examples(latest, holdout_percent)


def run_examples(runs: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """The same examples from a table of Vanilla Tor runs, one row per ``run_id``."""
    known = runs.where(F.col("success").isNotNull()).select(
        F.col("run_id").alias("id"),
        F.col("probe_cc").alias("country"),
        F.col("probe_asn").alias("network"),
        "platform",
        "software_version",
        utc_hour_of_day("measurement_start_time").alias("start_hour"),
        "success",
    )
    return labelled_examples(known, holdout_percent)


def labelled_examples(known: DataFrame, holdout_percent: int) -> DataFrame:
    """Features as text, the failure label, and a split by a hash of the id, which is the same on every run."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(100))
    return known.select(
        "id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in FAILURE_FEATURES],
        F.when(F.col("success"), 0.0).otherwise(1.0).alias("label"),
        F.when(bucket < holdout_percent, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def feature_encoder(features: Sequence[str] = FAILURE_FEATURES) -> Pipeline:
    """Index and one-hot encode the categorical features into one ``features`` vector."""
    idx = StringIndexer(
        inputCols=list(features), outputCols=[f"{c}_idx" for c in features], handleInvalid="keep"
    )
    enc = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in features], outputCols=[f"{c}_vec" for c in features], handleInvalid="keep"
    )
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in features], outputCol="features")
    return Pipeline(stages=[idx, enc, vec])


REG_GRID = (0.01, 0.1, 1.0)


def train_failure_model(
    examples: DataFrame, reg_grid: Sequence[float] = REG_GRID, seed: int = 11, first_rounds: int = 50
) -> PipelineModel:
    """Fit on the training split, choosing the regularisation by accuracy on a validation quarter.

    Many networks and versions are rare, so a weakly regularised model can fit noise; the
    validation split picks the strength that generalises, then the model is refit on all
    training rows. Features are encoded once and cached; only the regression is tuned, with
    the candidate fits running in parallel. A chosen fit that hasn't settled is repeated with
    twice the iterations.
    """
    train = examples.where(F.col("split") == F.lit("train"))
    encoder = feature_encoder().fit(train)
    encoded = encoder.transform(train).select("features", "label").cache()
    lr = LogisticRegression(featuresCol="features", labelCol="label")
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_grid)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy")
    rounds = first_rounds
    while True:
        tvs = TrainValidationSplit(
            estimator=lr.setMaxIter(rounds),
            estimatorParamMaps=grid,
            evaluator=evaluator,
            trainRatio=0.75,
            seed=seed,
            parallelism=len(grid),
        )
        best = tvs.fit(encoded).bestModel
        if best.summary.totalIterations < rounds:
            break
        rounds *= 2
    encoded.unpersist()
    return PipelineModel(stages=[*encoder.stages, best])


def score_failures(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Per measurement: features, label, split, predicted failure probability and class."""
    scored = model.transform(examples)
    return scored.select(
        "id",
        *FAILURE_FEATURES,
        "label",
        "split",
        F.get(vector_to_array("probability"), 1).alias("failure_probability"),
        F.col("prediction"),
    )


def network_profiles(m: DataFrame, top_errors: int = 6) -> tuple[DataFrame, list[str]]:
    """Per network with a known outcome over Tor-family tests: volume, success rate, mean log runtime and error shares.

    Returns the profiles and the error texts behind ``error_share_0``, ``error_share_1``, ...

    The error profile uses the ``top_errors`` most frequent normalised error texts overall
    (found with a distributed top-k); each becomes the share of the network's failures, and
    ``error_share_other`` holds the share of all remaining failures (other or missing text).
    """
    rows = filter_tests(m, TOR_FAMILY).where(F.col("probe_asn").isNotNull()).select(
        "probe_asn",
        F.col("test_keys.success").alias("success"),
        "test_runtime",
        normalized_error(F.col("test_keys.error")).alias("error"),
    )
    common = (
        rows.where(F.col("error").isNotNull() & (F.col("success") == F.lit(False)))
        .groupBy("error")
        .count()
        .orderBy(F.desc("count"), F.asc("error"))
        .limit(top_errors)
        .collect()
    )
    errors = [r["error"] for r in common]
    failed = F.col("success") == F.lit(False)
    aggs = [
        F.count(F.lit(1)).alias("measurements"),
        F.count("success").alias("known"),
        F.count_if(F.col("success")).alias("successes"),
        F.count_if(failed).alias("failures"),
        F.avg(F.log1p(F.greatest(F.col("test_runtime"), F.lit(0.0)))).alias("log_runtime"),
    ]
    aggs += [F.count_if(failed & (F.col("error") == F.lit(e))).alias(f"_err{i}") for i, e in enumerate(errors)]
    common_error = F.col("error").isin(errors) if errors else F.lit(False)
    aggs.append(F.count_if(failed & ~F.coalesce(common_error, F.lit(False))).alias("_err_other"))
    per = rows.groupBy("probe_asn").agg(*aggs)

    def share(c: str):
        return F.when(F.col("failures") > 0, F.col(c) / F.col("failures")).otherwise(F.lit(0.0))

    return per.where(F.col("known") > 0).select(
        "probe_asn",
        "measurements",
        (F.col("successes") / F.col("known")).alias("success_rate"),
        F.coalesce(F.col("log_runtime"), F.lit(0.0)).alias("log_runtime"),
        *[share(f"_err{i}").alias(f"error_share_{i}") for i in range(len(errors))],
        share("_err_other").alias("error_share_other"),
    ), errors


def cluster_networks(profiles: DataFrame, feature_cols: Sequence[str], k: int = 4, seed: int = 7) -> DataFrame:
    """K-means (iterated to convergence) over standardised network features; adds ``cluster``."""
    vec = VectorAssembler(inputCols=list(feature_cols), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    rounds = 100
    while True:
        km = KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=rounds, tol=1e-6)
        model = Pipeline(stages=[vec, scaler, km]).fit(profiles)
        if model.stages[-1].summary.numIter < rounds:
            break
        rounds *= 2
    return model.transform(profiles).drop("_raw", "_features")
