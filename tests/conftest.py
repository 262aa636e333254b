import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from featuresweep.learners import sharding
from featuresweep.session import start_session
from tests.tables import empty_tables, edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run thousands of tiny plans once each, so the JVM's optimising JIT is not worth its cost.
    jvm_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmx4g"
    os.environ.setdefault("_JAVA_OPTIONS", jvm_options)
    settings = {
        # Retry failed tasks once, since a cluster would also retry them.
        "spark.master": "local[*,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Reduce overhead: tiny tables don't need large memory pages, and the plan history is unused.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = start_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run ``check(name)`` concurrently for a test's selected cases and report this case's outcome.

    Jobs on tiny tables mostly wait on Spark planning and scheduling, so several can share the cores.
    """

    def run(check):
        cases = [item for item in request.session.items if item.obj is request.function]
        if request.node not in finished_cases:
            with ThreadPoolExecutor(4) as pool:
                for case in cases:
                    finished_cases[case] = pool.submit(
                        check, case.callspec.params["name"]
                    )
        finished_cases[request.node].result()

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Simulate large tables: small shards, no auto-broadcast joins, no partition coalescing."""
    monkeypatch.setattr(sharding, "SHARD_CELLS", 300)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), empty_tables())
