"""Tests for stored tables: idempotent writes, failed writes, merging and compaction."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tallygrid.settings import OPEN_PARTS
from tallygrid.sources import stores
from tallygrid.streaming.deliveries import DeliveryLedger
from tests.comparison import frame, rows

SCHEMA = "key string, n long"


def test_writes_are_idempotent_and_earlier_versions_stay_readable(spark, tmp_path):
    table = stores.AppendTable(spark, str(tmp_path), SCHEMA)
    assert rows(table.read()) == []
    for batch_id, key in [(0, "a"), (1, "b"), (1, "again")]:
        table.write(frame(spark, SCHEMA, [(key, batch_id)]), batch_id)
    assert rows(table.read()) == [("a", 0), ("b", 1)]
    assert rows(table.read(before=1)) == [("a", 0)]


def test_failed_write_exposes_no_partial_data(spark, tmp_path):
    table = stores.AppendTable(spark, str(tmp_path), "id long")
    with pytest.raises(PySparkException):
        table.write(spark.range(100).filter(assert_true(col("id") < 99).isNull()), 0)
    assert table.numbers() == []
    table.write(spark.range(2), 0)
    assert rows(table.read()) == [(0,), (1,)]


def test_writer_removes_only_its_own_superseded_snapshots(spark, tmp_path):
    stores.SnapshotTable(spark, str(tmp_path), "id long").write(spark.range(1), 0)
    table = stores.SnapshotTable(spark, str(tmp_path), "id long")
    for batch_id in (1, 2, 3):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.numbers() == [0, 2, 3]
    assert (rows(table.read()), rows(table.read(before=3))) == ([(3,)], [(2,)])


@pytest.mark.parametrize("open_parts", [1, 2])
def test_compaction_preserves_sums(spark, tmp_path, open_parts):
    session = spark.newSession()
    session.conf.set(OPEN_PARTS.key, open_parts)
    table = stores.MergeTable(session, str(tmp_path), SCHEMA, {"n": F.sum("n")})
    for batch_id in range(-1, 7):
        for _ in range(2):
            table.write(
                frame(spark, SCHEMA, [("all", 1), (str(batch_id % 2), 1)]), batch_id
            )
    assert rows(table.read()) == [("0", 4), ("1", 4), ("all", 8)]
    assert rows(table.read(before=6)) == [("0", 3), ("1", 4), ("all", 7)]
    assert len(table.numbers()) < 5


@pytest.mark.parametrize("open_parts", [1, 2])
def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, open_parts):
    session = spark.newSession()
    session.conf.set(OPEN_PARTS.key, open_parts)
    table = stores.UpsertTable(session, str(tmp_path), SCHEMA, ["key"])
    steps = [
        ([("a", 1), ("b", 1), ("c", 1)], "", [("a", 1), ("b", 1), ("c", 1)]),
        ([("a", None)], "ab", [("a", None), ("c", 1)]),
        ([], "c", [("a", None)]),
        ([("b", 2)], "", [("a", None), ("b", 2)]),
        ([("a", 3)], "z", [("a", 3), ("b", 2)]),
    ]
    for batch_id, (upserts, deleted_keys, expected) in enumerate(steps):
        deletes_df = frame(spark, "key string", zip(deleted_keys))
        table.write(frame(spark, SCHEMA, upserts), batch_id, deletes_df)
        assert rows(table.read()) == expected


def test_append_table_compaction_bounds_directory_count_and_preserves_rows(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set(OPEN_PARTS.key, 2)
    for batch_id in range(17):
        if batch_id in (0, 5):
            table = stores.AppendTable(session, str(tmp_path), "id long")
        table.write(spark.range(1000 * batch_id, 1000 * (batch_id + 1), 1, 1), batch_id)
    assert rows(table.read()) == rows(spark.range(17_000))
    assert table.read(before=16).count() == 16_000
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 5


def test_versioned_output_publishes_atomically(spark, tmp_path):
    output = stores.VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("report")
    output.write(report=spark.range(1))
    with pytest.raises(InterruptedError), output.publish() as staging_dir:
        spark.range(5).write.parquet(f"{staging_dir}/report")
        raise InterruptedError
    assert output.read("report").count() == 1
    output.write(report=spark.range(2))
    assert output.read("report").count() == 2


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_ledger_deduplicates_keys_within_and_across_batches(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    ledger = DeliveryLedger(spark, str(tmp_path), "seq")

    def deduplicate_batch(batch_id, keys):
        deduplicated_df = ledger.first_deliveries(
            frame(spark, "seq long", zip(keys)), batch_id
        )
        return [seq for (seq,) in rows(deduplicated_df)]

    assert deduplicate_batch(0, [63, 63, 0, -1, -(2**63)]) == [-(2**63), -1, 0, 63]
    assert deduplicate_batch(1, []) == []
    for _ in range(2):
        assert deduplicate_batch(2, [62, 63, 64, -1, -65, -(2**63), 2**63 - 1]) == [
            -65,
            62,
            64,
            2**63 - 1,
        ]
