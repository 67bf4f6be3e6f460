"""Session helpers: the shared work folder, unique run folders and the cluster settings."""

from __future__ import annotations

from probelake.session import CLUSTER_CONF, RECOMMENDED_CONF, run_dir, work_dir


def test_run_folders_are_unique_and_under_the_checkpoint_folder(spark):
    base = work_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir()
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/") + "/job/run-")


def test_cluster_settings_extend_the_recommended_ones():
    for k, v in RECOMMENDED_CONF.items():
        assert CLUSTER_CONF[k] == v
    assert CLUSTER_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "RocksDB" in CLUSTER_CONF["spark.sql.streaming.stateStore.providerClass"]
