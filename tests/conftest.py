"""Shared fixtures: a local Spark session and landing directories with test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from playmart.operators.skew import ROWS_PER_SALT_BUCKET
from tests import made_up
from tests.comparing import assert_plan_scales


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a DST time zone that is neither UTC nor the service's. Results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_tables(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Simulate large tables: disable auto-broadcast and partition coalescing, and lower the salting threshold.

    Every Parquet write during the test, including intermediate tables, must pass `assert_plan_scales`.
    """
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(ROWS_PER_SALT_BUCKET, 10)
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, *args: object, **kwargs: object) -> None:
        assert_plan_scales(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_landing(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_landing(data_root: Path) -> str:
    """Provide a dataset with enough listeners and plays to evaluate a model or an estimate."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_landing(
        tmp_path_factory.mktemp("odd"), **made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_landing(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_landing(tmp_path_factory.mktemp("empty"))
