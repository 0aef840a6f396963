from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyard import build_session
from tests import odd_data
from tests.support import get_test_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with task retries and a daylight saving time zone to expose time zone bugs."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    return get_test_data_dir()


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write_dataset(
        tmp_path_factory.mktemp("odd"), odd_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def scratch_folder(tmp_path, settings) -> Path:
    """Create an empty checkpoint directory for this test's scratch tables."""
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path / "scratch")})
    (tmp_path / "scratch").mkdir()
    return tmp_path / "scratch"


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes the next matching call of a method fail, simulating a job crash."""

    def inject_failure(
        owner: type, method: str, when=lambda *_: True, after: bool = False
    ) -> None:
        original = getattr(owner, method)
        failure_pending = [True]

        def fail_once(*args, **kwargs):
            if not (failure_pending and when(*args)):
                return original(*args, **kwargs)
            failure_pending.clear()
            if after:
                original(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(owner, method, fail_once)

    return inject_failure
