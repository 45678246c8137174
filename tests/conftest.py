"""Shared fixtures: the Spark session and the three input datasets used to test queries."""

import itertools
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from firmtrail.session import get_session
from firmtrail.storage.tables import Transaction
from tests.support import made_up, messy


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # Use an unusual time zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("messy"), messy.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    """Yield a result lookup for the module's `QUERIES` on `data_dir`, run in parallel for speed."""
    with ThreadPoolExecutor(6) as pool:
        futures = {
            query: pool.submit(query, spark, data_dir)
            for query in request.module.QUERIES
        }
        yield lambda query: futures[query].result()


@pytest.fixture
def settings(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Simulate a crash by raising `Stopped` just before or after the nth upcoming commit."""

    def inject_failure(number=1, after=False):
        original_commit = Transaction.commit
        call_counter = itertools.count(1)

        def commit_or_fail(transaction, **metadata):
            if next(call_counter) != number:
                return original_commit(transaction, **metadata)
            if after:
                original_commit(transaction, **metadata)
            raise made_up.Stopped

        monkeypatch.setattr(Transaction, "commit", commit_or_fail)

    return inject_failure
