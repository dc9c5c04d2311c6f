"""Shared fixtures for the Spark session and test data exports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import hypothesis
import pytest

from cardvigil.session import start_session
from cardvigil.sources.export import Export
from tests import hostile, support
from tests.sql_warehouse import SqlWarehouse

# Tests run many tiny plans, for which the JVM's optimising compiler never pays off.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# Disable timing checks, because background queries make per-example timings unreliable.
hypothesis.settings.register_profile(
    "busy", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("busy")


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("runs_ahead") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # DST starts on 31 March 2024 in this zone, which exposes unintended time zone conversions.
    timezone = "Europe/Berlin"
    session = start_session(
        "cardvigil-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={timezone} {FAST_STARTUP_JVM_OPTIONS}",
            "spark.sql.session.timeZone": timezone,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def dirty_export(tmp_path_factory) -> str:
    """Export the smallest dataset with edge-case rows added to every table."""
    return hostile.write_mixed_export(
        tmp_path_factory.mktemp("dirty"), support.data_dir("sf0.001")
    )


@pytest.fixture(scope="session", autouse=True)
def runs_ahead(request):
    """Run each ``runs_ahead`` test's ``query`` in the background, using the marker's settings.

    Tiny Spark jobs leave most cores idle, so other tests run meanwhile and marked tests run last.
    """
    markers = {
        item: item.get_closest_marker("runs_ahead") for item in request.session.items
    }
    test_settings = {item: marker.args[0] for item, marker in markers.items() if marker}
    fixtures = [
        request.getfixturevalue(name)
        for name in ("spark", "dirty_export")
        if test_settings
    ]

    def run_query(query, settings, spark, folder):
        session = spark.newSession()
        with support.settings(session, settings):
            return query(session, folder).toArrow()

    pool = ThreadPoolExecutor(max_workers=3)
    yield {
        i: pool.submit(
            run_query, i.callspec.params["query"], test_settings[i], *fixtures
        )
        for i in test_settings
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, runs_ahead):
    return runs_ahead[request.node].result()


@pytest.fixture
def dirty_database(dirty_export):
    return support.open_database(dirty_export)


@pytest.fixture
def export(spark, dirty_export) -> Export:
    return Export(spark, dirty_export)


@pytest.fixture
def expected(dirty_database) -> SqlWarehouse:
    return SqlWarehouse(dirty_database)
