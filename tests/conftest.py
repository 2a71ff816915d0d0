"""Spark session and shared input fixtures. All names, addresses and texts in tests are synthetic."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from notesift.models.encoders import WordVectorEncoder
from notesift.schemas import WORD_VECTORS
from notesift.session import build_session
from notesift.sources.readers import create_local_df
from tests.odd_inputs import make_edge_case_tables
from tests.support import get_data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "3g",
            # Hundreds of tiny jobs run fastest with a small young generation and small pages.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Denver",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def compass(spark) -> WordVectorEncoder:
    """A two-dimensional encoder whose embeddings are easy to verify by hand."""
    word_vectors = [("east", [2.0, 0.0]), ("north", [0.0, 2.0]), ("west", [-2.0, 0.0])]
    return WordVectorEncoder(create_local_df(spark, word_vectors, WORD_VECTORS), dim=2)


@pytest.fixture(scope="session")
def small() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    return write_inputs(
        spark, tmp_path_factory.mktemp("odd"), **make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    config_tables = {
        name: make_edge_case_tables()[name] for name in ("rulesets", "word_vectors")
    }
    return write_inputs(spark, tmp_path_factory.mktemp("empty"), **config_tables)
