"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from bomcast.session import build_session
from bomcast.sources import files
from tests.tables import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A zone with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        # The test tables are too small for the optimizing JIT compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("bomcast-tests", "local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=7)
    )


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes rows as tables in a temp directory; omitted tables are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture(scope="module")
def together(request):
    """Compute all selected cases of a parametrized test concurrently, caching each case's result.

    Queries on small tables spend most of their time waiting on short, sequential Spark jobs.
    """
    futures = {}

    def get_result(test, compute):
        if test not in futures:
            with ThreadPoolExecutor(4) as pool:
                for case in request.session.items:
                    if case.function is test.function:
                        futures[case] = pool.submit(compute, **case.callspec.params)
        return futures[test].result()

    return get_result


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns the physical plan of a DataFrame as text."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored_sizes(spark, monkeypatch):
    """Record the row count of every subsequent DataFrame checkpoint."""
    row_counts = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    return row_counts


@pytest.fixture
def separate_partitions(spark):
    """Disable AQE coalescing so small shuffle partitions stay separate, as they would at scale."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a job just before it writes a matching marker file."""

    @contextmanager
    def inject_failure(path_substring: str):
        original_touch = files.touch

        def failing_touch(spark, location):
            if path_substring in location:
                raise InterruptedError(location)
            original_touch(spark, location)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "touch", failing_touch)
            yield

    return inject_failure
