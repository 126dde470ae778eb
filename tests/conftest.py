"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from claimbook import filesystem
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, to expose any dependence on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Above this limit Spark evicts skipped stages first, even recent ones whose metrics have not been read yet.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-input code paths on small inputs: no broadcasts, and many partitions, salts, blocks and slices."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr("claimbook.operators.joins.ROWS_PER_SALT", 2)
    monkeypatch.setattr("claimbook.operators.joins.HOT_KEY_ROWS", 2)
    monkeypatch.setattr("claimbook.sources.delimited.BLOCK_BYTES", 16)
    monkeypatch.setattr("claimbook.operators.ordering.ROWS_PER_RUN", 10)
    monkeypatch.setattr("claimbook.analytics.lookups.SHELF_ROWS", 4)
    monkeypatch.setattr("claimbook.models.cost_index.MAX_COLLECTED_PERIODS", 0)


@pytest.fixture
def stop_before_publishing():
    """Inject a failure between writing and publishing an output whose path contains the given name."""
    create_marker = filesystem.create_marker

    @contextmanager
    def inject_failure(output_name):
        def create_marker_or_fail(spark, path):
            if f"{output_name}/_published/" in path:
                raise RuntimeError("stopped by the test")
            create_marker(spark, path)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "create_marker", create_marker_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates, ties and extreme values."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory of empty input tables."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(awkward.tables(), ())
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over all data directories. The edge-case data runs through the large-input code paths."""
    return _folder(request)


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request):
    """Like ``data_dir``, without the empty tables."""
    return _folder(request)


def _folder(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
