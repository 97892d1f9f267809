"""Test that task size stays bounded when merging the parts of a large stored table."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallygrid.settings import OPEN_PARTS
from tallygrid.sources.feeds import read_text_stream
from tallygrid.sources.stores import MergeTable, UpsertTable
from tallygrid.streaming.distinct import DistinctStatistics
from tests.comparison import rows
from tests.loads import measured, make_constrained_session


def test_task_size_is_bounded_when_merging_long_text_stream(spark, tmp_path, folder):
    session = make_constrained_session(spark, task_rows=1_000)
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for hour, values in enumerate([range(4_000), range(2_000, 6_000)], start=1):
        file = input_dir / f"{hour}.txt"
        file.write_text("".join(f"{value}\n" for value in values))
        os.utime(file, (3_600 * hour, 3_600 * hour))
    job = DistinctStatistics(session, folder, threshold=8_000)
    job.run(read_text_stream(session, str(input_dir), files_per_batch=1))

    with measured(session) as metrics:
        batch_stats = rows(
            job.batches().select("n_items", "n_distinct", "largest_item")
        )
    assert batch_stats == [(4_000, 4_000, 3_999), (8_000, 6_000, 5_999)]
    assert metrics.rows_per_task <= 1_000


@pytest.mark.parametrize(("kind", "amount"), [("summed", 6), ("replaced", 3)])
def test_task_size_is_bounded_when_compacting_large_table(spark, folder, kind, amount):
    session = make_constrained_session(spark, task_rows=1_000)
    schema = "id long, amount long"
    session.conf.set(OPEN_PARTS.key, 2)
    if kind == "summed":
        table = MergeTable(session, folder, schema, {"amount": F.sum("amount")})
    else:
        table = UpsertTable(session, folder, schema, ["id"])
    parts = [
        session.range(4_000).withColumn("amount", lit(value)) for value in (1, 2, 3)
    ]

    with measured(session) as metrics:
        for part_id, part_df in enumerate(parts):
            table.write(part_df, part_id)
    assert rows(table.read()) == [(key, amount) for key in range(4_000)]
    assert 0 < metrics.rows_per_task <= 1_000
