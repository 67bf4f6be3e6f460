"""Model jobs: Vanilla Tor failure prediction and clustering of network behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelake.operators import models
from probelake.plans.common import Warehouse
from probelake.sources.tables import read_table


def tor_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a failure classifier on 80% of the known Vanilla Tor outcomes and score every one of them.

    Features: country, network, platform, software version and UTC start hour. The ``split``
    column tells training rows from the held-out fifth used to judge the model.
    """
    examples = models.failure_examples(Warehouse(spark, folder).measurements).cache()
    model = models.train_failure_model(examples)
    return models.score_failures(model, examples)


def tor_run_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    """The same classifier trained on the table of Vanilla Tor runs, each run scored."""
    examples = models.run_examples(read_table(spark, folder, "tor_runs")).cache()
    return models.score_failures(models.train_failure_model(examples), examples)


def network_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster networks by Tor-family success rate, runtime and error profile with k-means."""
    profiles, errors = models.network_profiles(Warehouse(spark, folder).measurements)
    features = ["success_rate", "log_runtime", *[f"error_share_{i}" for i in range(len(errors))], "error_share_other"]
    return models.cluster_networks(profiles, features, k=4)
