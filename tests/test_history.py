"""The history table holds one version per id and batch, and any earlier state can be read from it."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import folder
from probelake.operators.dedup import latest_per_id
from probelake.operators.history import as_of, load_versions
from probelake.sources import tables


def rows(df):
    return sorted(map(repr, df.select("id", "version", "valid_from", "valid_to", "test_keys").collect()))


def test_batches_close_the_versions_they_replace(spark, tmp_path):
    m = tables.measurements(spark, folder("odd"))
    whole = rows(load_versions(m, str(tmp_path / "at_once")))
    path = str(tmp_path / "in_steps")
    load_versions(m.where("batch_id < 10"), path)
    load_versions(m.where("batch_id >= 10"), path)
    again = load_versions(m.where("batch_id = 12"), path)
    assert rows(again) == whole


def test_any_batch_can_be_reproduced(spark, tmp_path):
    m = tables.measurements(spark, folder("sf0.001"))
    history = load_versions(m, str(tmp_path / "history"))
    for batch in (0, 7, 19):
        then = latest_per_id(m.where(F.col("batch_id") <= batch), ["batch_id", "bucket_date"])
        got = as_of(history, batch).select("id", "batch_id", "bucket_date")
        assert sorted(map(repr, got.collect())) == sorted(map(repr, then.collect()))
