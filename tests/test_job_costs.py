"""Test that jobs avoid redundant work and unnecessary blocking. All records and exports are synthetic."""

import re
import threading
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from reportsync import Warehouse
from reportsync.plans import outbox
from reportsync.session import run_concurrently, temporary_settings
from reportsync.sources import records
from reportsync.sources.journal import Journal, Run
from reportsync.sources.warehouse import Table
from reportsync.specs import GOODS, TICKETS
from tests.support.compare import collect_sorted_rows

NOW = datetime(2024, 4, 6, 15, 30)


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def set_and_get_property(name):
        sc.setLocalProperty("name", name)
        barrier.wait()
        return sc.getLocalProperty("name")

    assert run_concurrently(
        spark, [partial(set_and_get_property, "a"), partial(set_and_get_property, "b")]
    ) == ["a", "b"]


def test_categories_are_enqueued_concurrently(spark, warehouse, monkeypatch):
    barrier = threading.Barrier(2, timeout=10)
    arrivals = []
    monkeypatch.setattr(
        outbox, "queue_change", lambda *_: arrivals.append(barrier.wait())
    )
    enqueue = outbox.build_outbox_warehouse(
        Journal(warehouse, Run("daily", NOW))
    ).watcher
    run_concurrently(
        spark,
        [partial(enqueue, records.RecordChange(spec)) for spec in (TICKETS, GOODS)],
    )
    assert sorted(arrivals) == [0, 1]


@pytest.mark.parametrize("chosen, limit", [(None, "8000"), ("65535", "65535")])
def test_huge_method_limit_defaults_to_jit_limit_unless_overridden(
    spark, tmp_path, chosen, limit
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.codegen.hugeMethodLimit", chosen)
    Warehouse(session, str(tmp_path / "warehouse"))
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == limit


def test_file_sizes_counts_split_files_once_with_a_single_shuffle(
    spark, warehouse, tmp_path, capsys
):
    table = Table(warehouse, "things", "id string, day int", "day")
    with temporary_settings(
        spark,
        {"parquet.block.size": "4096", "spark.sql.files.maxPartitionBytes": "16k"},
    ):
        table.append_in_place(
            spark.range(3000, numPartitions=2).selectExpr(
                "md5(string(id)) AS id", "1 AS day"
            )
        )
        files = list(tmp_path.rglob("*.parquet"))
        sizes_df = table.file_sizes()
        sizes_df.explain()
        assert capsys.readouterr().out.count("Exchange") == 1
        assert all(pq.read_metadata(path).num_row_groups > 1 for path in files)
        assert collect_sorted_rows(sizes_df) == [
            (1, 2, sum(path.stat().st_size for path in files))
        ]


def test_compaction_distributes_rows_by_id_hash_and_starts_with_largest_partition(
    spark, warehouse, monkeypatch, capsys
):
    table = Table(
        warehouse, "things", "id string, note string, day int", "day", id_column="id"
    )
    written_dfs = []
    day_expr = "int(if(id % 100 < 4, id % 100, 2)) AS day"
    table.append_in_place(
        spark.range(2000, numPartitions=2).selectExpr(
            "md5(string(id)) AS id", "'x' AS note", day_expr
        )
    )
    monkeypatch.setattr(table, "_write_over", written_dfs.append)
    table.compact()
    written_dfs[0].explain()
    assert re.search(r"xxhash64\(id#\d+, 42\)", capsys.readouterr().out)
    assert written_dfs[0].collect()[0].day == 2
