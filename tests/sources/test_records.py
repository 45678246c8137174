"""Tests for reading records from files stored in DataFrame rows, with bounded Python memory."""

import pyarrow as pa
import pytest

from firmtrail.sources import records
from tests.support.compare import get_final_plan


def test_repartitioned_records_skip_python_after_shuffle(spark):
    def read_file(file):
        values = pa.array(
            [f"{file['id']}/{n}" for n in range(file["id"] % 3)], pa.string()
        )
        return [pa.table({"code": values, "added": values}), pa.table({"code": values})]

    files_df = spark.range(600, numPartitions=2)
    repartitioned_df, direct_df = (
        records.read_records(
            files_df, read_file, ["id"], ["code", "lacking"], {}, repartition
        )
        for repartition in (True, False)
    )
    after_shuffle, shuffle, _ = get_final_plan(repartitioned_df).partition("Exchange")
    assert shuffle and "MapInArrow" not in after_shuffle
    assert repartitioned_df.dtypes == direct_df.dtypes
    expected = [
        (
            file_id,
            part * (file_id % 3) + n + 1,
            text,
            None,
            None if part else {"added": text},
        )
        for file_id in range(600)
        for part in range(2)
        for n in range(file_id % 3)
        for text in [f"{file_id}/{n}"]
    ]
    assert sorted(repartitioned_df.collect()) == sorted(direct_df.collect()) == expected


@pytest.mark.parametrize(
    ("n_files", "file_bytes", "most"),
    [(1000, 1, 256), (10, 500_000, 4), (3, 3_000_000, 1)],
)
def test_slice_batches_limits_slice_size_and_preserves_all_files(
    n_files, file_bytes, most
):
    batch = pa.record_batch(
        {"id": range(n_files), "content": [bytes(file_bytes)] * n_files}
    )
    slices = list(records._slice_batches([batch, batch.slice(0, 0)]))
    assert max(map(len, slices)) == most
    assert pa.Table.from_batches(slices) == pa.table(batch)
