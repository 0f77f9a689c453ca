import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST and a half-hour offset to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("tillhouse tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="module")
def _pool():
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def with_other_cases(request, spark, _pool):
    """Run ``check(session, **parameters)`` for this case of a parametrized test.

    Small jobs leave most cores idle, so the first case launches all selected cases concurrently in separate sessions.
    """
    pool, futures = _pool

    def run(check):
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        futures[request.node.nodeid].result()

    return run


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample shop dataset at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))
