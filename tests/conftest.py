"""Fixtures for the shared Spark session, the sample tables and a register of dirty data."""

import os
from contextlib import contextmanager
from itertools import count

import pytest

from loanloom import build_session
from loanloom.settings import BROADCAST_BYTES, GROUP_ROWS_PER_TASK
from loanloom.sources import folders
from tests.made_up import generate_dirty_tables, write_tables

pytest.register_assert_rewrite("tests.comparing")

# Settings that force a few hundred rows through the code paths intended for billions.
CLUSTER_LIKE_CONF = {
    BROADCAST_BYTES.name: "-1",
    GROUP_ROWS_PER_TASK.name: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Plan compilation and file creation dominate the runtime on small inputs.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the end of the test."""
    overridden_keys = set()

    def set_conf(settings):
        overridden_keys.update(settings)
        for name, value in settings.items():
            spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable size-based broadcasts and partition coalescing, and split groups across tasks."""
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(params=["small", "as_on_a_cluster"])
def either_scale(request):
    if request.param != "small":
        request.getfixturevalue(request.param)


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), files=3, **generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stopped(monkeypatch):
    """Return a context manager that fails the job after a given number of directory publishes."""

    @contextmanager
    def inject_failure(after_publishing):
        original_publish = folders.publish
        call_counter = count(1)

        def publish_then_fail(*args):
            call_number = next(call_counter)
            if call_number <= after_publishing:
                original_publish(*args)
            if call_number >= after_publishing:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(folders, "publish", publish_then_fail)
            yield

    return inject_failure
