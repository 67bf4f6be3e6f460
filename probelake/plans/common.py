"""Shared inputs of the jobs: the warehouse tables of one folder and the configured names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from probelake.sources import tables


@dataclass
class Warehouse:
    """Lazy handles on the tables of one warehouse folder."""

    spark: SparkSession
    folder: str

    @cached_property
    def measurements(self) -> DataFrame:
        return tables.measurements(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        return tables.measurement_lines(self.spark, self.folder)

    @cached_property
    def listing(self) -> DataFrame:
        return tables.archive_objects(self.spark, self.folder)

    @cached_property
    def manifests(self) -> DataFrame:
        return tables.key_manifests(self.spark, self.folder)

    @cached_property
    def tor_runs(self) -> DataFrame:
        return tables.read_table(self.spark, self.folder, "tor_runs")

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.test_catalog(self.spark, self.folder)

    @cached_property
    def shards(self) -> DataFrame:
        return tables.prefix_shards(self.spark, self.folder)

    @cached_property
    def wanted(self) -> list[str]:
        return tables.wanted_test_names(self.catalog)

    @cached_property
    def keywords(self) -> list[str]:
        return tables.glob_keywords(self.catalog)
