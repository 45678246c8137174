"""Tests for atomic table commits and single-writer concurrency control."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from threading import Barrier

import pytest

from firmtrail.storage.folder import JsonLog
from firmtrail.storage.lease import writer_lease
from firmtrail.storage.scratch import (
    CHECKPOINT_DIR,
    create_scratch_folder,
    get_shared_folder,
)
from firmtrail.storage.tables import ConcurrentWriteError, TableGroup
from tests.support.compare import collect_sorted_values
from tests.support.made_up import Stopped


@pytest.fixture
def tables(spark, tmp_path):
    return TableGroup(spark, str(tmp_path))


def test_changes_are_visible_only_after_commit(spark, tables):
    first_txn = tables.change()
    first_txn.replace("a", spark.range(1))
    first_txn.append("b", spark.range(1))
    old_version = first_txn.commit(through=1)

    second_txn = tables.change()
    second_txn.replace("a", spark.range(5, 6))
    second_txn.append("b", spark.range(5, 6))
    assert collect_sorted_values(tables.current().read("a")) == [(0,)]

    second_txn.commit()
    assert collect_sorted_values(tables.current().read("a")) == [(5,)]
    assert collect_sorted_values(tables.current().read("b")) == [(0,), (5,)]
    assert tables.current().notes == {"through": 1}
    assert collect_sorted_values(old_version.read("a")) == [(0,)]


def test_uncommitted_writes_are_never_read(spark, tables):
    tables.change().append("a", spark.range(3))
    retry_txn = tables.change()
    retry_txn.append("a", spark.range(1))
    retry_txn.commit()
    assert collect_sorted_values(tables.current().read("a")) == [(0,)]


def test_second_concurrent_commit_is_rejected(tables):
    first_txn = tables.change()
    second_txn = tables.change()
    first_txn.commit(writer="one")
    with pytest.raises(ConcurrentWriteError):
        second_txn.commit(writer="other")
    assert tables.current().notes == {"writer": "one"}


def test_exactly_one_concurrent_writer_claims_each_log_entry(spark, tmp_path):
    entry_numbers = range(1, 101)
    barrier = Barrier(2, timeout=60)

    def claim_entries(writer):
        log, claims = JsonLog(spark, str(tmp_path)), []
        for number in entry_numbers:
            barrier.wait()
            if log.claim(number, {"writer": writer}):
                claims.append((number, log.read(number) == {"writer": writer}))
        return claims

    with ThreadPoolExecutor(2) as pool:
        first_claims, second_claims = pool.map(claim_entries, ["one", "other"])
    assert sorted(first_claims + second_claims) == [
        (number, True) for number in entry_numbers
    ]


def test_repeated_appends_are_compacted(spark, tables, monkeypatch):
    monkeypatch.setattr("firmtrail.storage.tables.FOLD_EVERY", 3)
    folder_counts = []
    for i in range(10):
        txn = tables.change()
        txn.accumulate("a", spark.range(i, i + 1, numPartitions=1))
        folder_counts.append(len(txn.commit().folders("a")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_sorted_values(tables.current().read("a")) == [
        (i,) for i in range(10)
    ]


def test_current_returns_latest_version(tables):
    for version in range(1, 20):
        tables.change().commit(last=version)
        assert (tables.current().number, tables.current().notes["last"]) == (
            version,
            version,
        )


def test_unused_folders_excludes_retained_versions_and_pending_writes(spark, tables):
    txn_paths = []
    for write_mode, is_committed in [
        ("append", True),
        ("replace", True),
        ("replace", False),
        ("replace", True),
    ]:
        txn = tables.change()
        getattr(txn, write_mode)(write_mode, spark.range(1))
        txn_paths.append(txn.path_of("").rstrip("/"))
        if is_committed:
            txn.commit()
    tables.change().replace("still being written", spark.range(1))

    _, replaced_path, aborted_path, _ = txn_paths
    assert tables.unused_folders(keep_versions=2) == [aborted_path]
    assert tables.unused_folders(keep_versions=1) == [replaced_path, aborted_path]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tables):
    first_txn = tables.change()
    first_txn.replace_parts("a", spark.range(6), "id div 2", replaced=[])
    old_version = first_txn.commit()
    second_txn = tables.change()
    second_txn.replace_parts("a", spark.range(2, 3), "id div 2", replaced=["1", "2"])
    new_version = second_txn.commit()

    assert collect_sorted_values(new_version.read("a")) == [(0,), (1,), (2,)]
    assert new_version.folders("a", ["0"]) == old_version.folders("a", ["0"])
    assert new_version.get("a", ["2"]) is None
    assert tables.unused_folders(1) == [
        f"{first_txn.path_of('a')}/part={partition}" for partition in (1, 2)
    ]


def test_reading_missing_table(tables):
    assert tables.current().get("a") is None
    assert tables.current().read("a", "id bigint").collect() == []
    with pytest.raises(LookupError):
        tables.current().read("a")


def test_lease_is_exclusive_and_released_on_error(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(Stopped), writer_lease(spark, root):
        with pytest.raises(ConcurrentWriteError), writer_lease(spark, root):
            pass
        raise Stopped
    with writer_lease(spark, root):
        pass


def test_unreleased_lease_expires_or_can_be_taken_over(spark, tmp_path):
    root = str(tmp_path)
    with writer_lease(spark, root, duration=timedelta(0)), writer_lease(spark, root):
        with writer_lease(spark, root, take_over=True):
            pass


def test_writer_can_wait_for_lease(spark, tmp_path):
    root = str(tmp_path)
    with writer_lease(spark, root, duration=timedelta(seconds=2)):
        with writer_lease(spark, root, wait=True):
            assert JsonLog(spark, f"{root}/_leases").newest()[0] == 2


def test_scratch_folders_are_created_under_checkpoint_dir(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    first_path = create_scratch_folder(session, "work")
    second_path = create_scratch_folder(session, "work")
    assert first_path != second_path
    assert Path(first_path.removeprefix("file:")).parent == tmp_path
