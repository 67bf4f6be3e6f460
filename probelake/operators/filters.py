"""Row filters on keys, test names and countries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelake.functions.keys import key_names_wanted_test
from probelake.schemas import ARCHIVE_ROOT


def filter_keys(df: DataFrame, test_names: Iterable[str], key: str = "key", root: str = ARCHIVE_ROOT) -> DataFrame:
    """Keep keys under ``root`` whose relative text contains any test name (literal, case-sensitive).

    The match is deliberately loose: ``tor`` also keeps ``vanilla_tor`` keys and keys whose
    random report id contains ``tor``. An empty name list keeps every key under the root.
    On a listing read from Parquet the predicate is pushed into the scan.
    """
    return df.where(key_names_wanted_test(F.col(key), list(test_names), root))


def filter_tests(df: DataFrame, test_names: Iterable[str], column: str = "test_name") -> DataFrame:
    """Keep rows whose test name equals one of ``test_names`` exactly; NULL never matches."""
    names = sorted({n for n in test_names if n is not None})
    if not names:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(names))


def filter_countries(df: DataFrame, countries: Iterable[str] | None = None, column: str = "country") -> DataFrame:
    """Optional exact country filter; ``None`` keeps every row."""
    if countries is None:
        return df
    return df.where(F.col(column).isin(sorted(set(countries))))


def vanilla_tor_rows(measurements: DataFrame) -> DataFrame:
    """Measurement rows of the Vanilla Tor test (exact name)."""
    return measurements.where(F.col("test_name") == F.lit("vanilla_tor"))
