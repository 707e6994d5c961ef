"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from normwright.operators import joins, ordering, skew
from normwright.session import build_session
from tests.awkward_data import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    """Return a directory of the smallest test tables plus synthetic null, blank, padded and duplicate keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark) -> Iterator:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, configure) -> None:
    """Force large-scale code paths on small inputs: salted joins, tiling and sliced scans, with no broadcasts."""
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 1)
    monkeypatch.setattr(skew, "SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(skew, "HOT_ROWS", 3)
    monkeypatch.setattr(joins, "ROWS_PER_TILE", 9)
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 2)
    monkeypatch.setattr(ordering, "VERSIONS_PER_JOIN", 4)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
