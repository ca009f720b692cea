"""Test warehouse tables, run logs and the scratch directory."""

import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from reportsync import Warehouse
from reportsync.errors import InvalidConfiguration, SchemaMismatch
from reportsync.functions.literals import small_frame
from reportsync.queries import sync
from reportsync.scratch import materialize, scratch_scope, get_scratch_root
from reportsync.sources.journal import Journal, Run, get_log_table
from reportsync.sources.warehouse import Table
from tests.support import plain
from tests.support.compare import assert_same_rows, list_data_files, collect_sorted_rows
from tests.support.faults import (
    reopen_warehouse,
    crash_before_write,
    stopped_inside_commit,
)

SCHEMA = "id int, day date"
FIRST = date(2024, 1, 1)
SECOND = date(2024, 1, 2)
THIRD = date(2024, 1, 3)


@pytest.fixture
def table(spark, warehouse):
    table = Table(warehouse, "things", SCHEMA, "day")
    table.append(
        small_frame(
            spark, [(1, FIRST), (2, SECOND), (3, SECOND), (4, THIRD), (5, None)], SCHEMA
        )
    )
    return table


def ids(spark, *values):
    return small_frame(spark, [(value,) for value in values], "id int")


def test_delete_rewrites_only_affected_partitions_and_drops_empty_ones(spark, table):
    files_before = list_data_files(table)
    assert table.delete(ids(spark, 2, 4, 5, 99)) == 3
    files_after = list_data_files(table)
    assert collect_sorted_rows(table.read()) == [(1, FIRST), (3, SECOND)]
    assert set(files_after) == {"2024-01-01", "2024-01-02"}
    assert files_after["2024-01-01"] == files_before["2024-01-01"]


def test_replace_rejects_rows_outside_target_partitions_and_leaves_table_unchanged(
    spark, table
):
    files_before = list_data_files(table)
    with pytest.raises(Exception, match="outside the partitions"):
        table.replace([FIRST], ids(spark, 1), small_frame(spark, [(9, SECOND)], SCHEMA))
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("moved", [0, 1])
def test_crash_during_partition_swap_loses_no_rows(spark, warehouse, table, moved):
    with stopped_inside_commit("things", moved):
        table.replace(
            [SECOND, THIRD, None],
            ids(spark, 2, 4),
            small_frame(spark, [(6, None)], SCHEMA),
        )
    assert len(list_data_files(table)) == 1 + moved

    reader_warehouse = Warehouse(
        spark, warehouse.folder, database=f"{warehouse.database}_reader", recover=False
    )
    Table(reader_warehouse, "things", SCHEMA, "day").read().collect()
    assert len(list_data_files(table)) == 1 + moved

    reopened_table = Table(reopen_warehouse(warehouse), "things", SCHEMA, "day")
    with stopped_inside_commit("things"):
        reopened_table.read()
    assert collect_sorted_rows(reopened_table.read()) == [
        (1, FIRST),
        (3, SECOND),
        (5, None),
        (6, None),
    ]
    reopened_table.delete(ids(spark, 6))
    assert (
        len(
            collect_sorted_rows(
                Table(
                    reopen_warehouse(reopen_warehouse(warehouse)),
                    "things",
                    SCHEMA,
                    "day",
                ).read()
            )
        )
        == 3
    )


def test_recovery_completes_partial_move_without_duplicates(spark, tmp_path):
    folder = tmp_path / "a [b] {c}"
    warehouse = Warehouse(spark, str(folder))
    table = Table(warehouse, "things", SCHEMA, "day")
    with stopped_inside_commit("things"):
        table.overwrite_partition(
            FIRST, spark.range(6, numPartitions=3).selectExpr("int(id) AS id")
        )
    (folder / "things/day=2024-01-01").mkdir()
    shutil.copy(
        next(folder.glob("_staged/things/*/rows/*/*.parquet")),
        folder / "things/day=2024-01-01",
    )
    assert collect_sorted_rows(
        Table(reopen_warehouse(warehouse), "things", SCHEMA, "day").read(), "id"
    ) == [(n,) for n in range(6)]


def test_compaction_interrupted_mid_commit_recovers_with_evenly_sized_files(
    spark, warehouse
):
    table = Table(warehouse, "things", "id bigint, day date", "day")
    table.append_in_place(
        spark.range(240_000, numPartitions=30).selectExpr(
            "xxhash64(id) AS id", "date'2024' AS day"
        )
    )
    checksum_before = table.read().selectExpr("count(*)", "bit_xor(id)").first()
    target_bytes = table.file_sizes().first().bytes // 12 + 1
    with stopped_inside_commit("things"):
        table.compact(target_bytes=target_bytes)
    assert not list_data_files(table)
    reopened_table = Table(
        reopen_warehouse(warehouse), "things", "id bigint, day date", "day"
    )
    sizes = [
        size
        for _, size in reopened_table.read()
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
        .collect()
    ]
    assert len(sizes) == 12 and all(
        0.9 * target_bytes < size < 1.1 * target_bytes for size in sizes
    )
    assert (
        reopened_table.read().selectExpr("count(*)", "bit_xor(id)").first()
        == checksum_before
    )


def test_selective_id_lookup_skips_non_matching_row_groups(spark, warehouse):
    table = Table(warehouse, "things", "id string, day int", "day", id_column="id")
    table.overwrite_all(
        spark.range(4000)
        .selectExpr("md5(string(id)) AS id", "int(id % 4) AS day")
        .filter("day < 2")
    )
    table.append(
        spark.range(4000)
        .selectExpr("md5(string(id)) AS id", "int(id % 4) AS day")
        .filter("day >= 2")
    )
    for path in Path(warehouse.path("things").removeprefix("file:")).glob(
        "day=[123]/*.parquet"
    ):
        # Corrupt the first page so reading it fails. Its IDs span the same range, so min/max statistics cannot skip it.
        with path.open("r+b") as stream:
            stream.write(b"PAR1" + bytes(200))
    delete_ids_df = spark.range(0, 100, 4).selectExpr("md5(string(id)) AS id")
    assert table.delete(delete_ids_df) == 25 and table.read([0]).count() == 975
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read([1]).collect()


def test_overwrite_all_drops_stale_partitions(spark, table):
    table.overwrite_all(small_frame(spark, [(7, SECOND)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(7, SECOND)]
    assert set(list_data_files(table)) == {"2024-01-02"}


def test_compaction_merges_files_in_selected_partitions_only(spark, table):
    for row_id in (6, 7):
        table.append(small_frame(spark, [(row_id, FIRST), (row_id, THIRD)], SCHEMA))
    rows_before = collect_sorted_rows(table.read())
    table.compact([FIRST])
    assert collect_sorted_rows(table.read()) == rows_before
    assert [
        len(list_data_files(table)[day]) for day in ("2024-01-01", "2024-01-03")
    ] == [1, 3]


def test_compaction_respects_target_size_and_recovers_from_crash(spark, table):
    for row_id in range(6, 10):
        table.append(small_frame(spark, [(row_id, None)], SCHEMA))
    rows_before = collect_sorted_rows(table.read())
    files_before = list_data_files(table)
    [(file_count, total_bytes)] = collect_sorted_rows(
        table.file_sizes([None]), "files", "bytes"
    )
    with crash_before_write("things"):
        table.compact(target_bytes=total_bytes // 2 + 1)
    assert file_count == 5 and table.compact(target_bytes=total_bytes // 2 + 1) == {
        None
    }
    assert (
        table.file_sizes([None]).first().files <= 2
        and collect_sorted_rows(table.read()) == rows_before
    )
    assert list_data_files(table)["2024-01-02"] == files_before["2024-01-02"]


def test_ticket_table_compaction_preserves_records(spark, data_root):
    folder = str(data_root / "sf0.01")
    records = sync.compact_days(spark, folder).collect()
    source_records = plain.tables(folder).records("C01")
    expected = [
        (r.record_id, r.cinema_id, r.table_label, r.loaded_at, r.day, r.text)
        for r in source_records
    ]
    assert_same_rows([record[:6] for record in records], expected)
    row_counts = Counter(record.business_date for record in records)
    assert all(
        r.files_after == 1
        and (r.files_before >= 8 or row_counts[r.business_date] < 100)
        for r in records
    )


def test_rejects_mismatched_schema(spark, warehouse, table):
    with pytest.raises(SchemaMismatch):
        table.append(ids(spark, 1))
    with pytest.raises(SchemaMismatch):
        Table(warehouse, "things", "name string, day date", "day")


def test_new_catalog_discovers_existing_tables(warehouse, table):
    reopened_table = Table(reopen_warehouse(warehouse), "things", SCHEMA, "day")
    assert collect_sorted_rows(reopened_table.read()) == collect_sorted_rows(
        table.read()
    )
    reopened_table.drop([FIRST])
    assert "2024-01-01" not in list_data_files(table)


def test_run_overwrites_only_its_own_log_rows(spark, warehouse):
    morning_journal, noon_journal = (
        Journal(warehouse, Run("job", datetime(2024, 1, 1, hour))) for hour in (8, 12)
    )
    morning_journal.write("log", ids(spark, 1))
    noon_journal.write("log", ids(spark, 2))
    noon_journal.write("log", ids(spark, 3))
    assert collect_sorted_rows(
        noon_journal.write_once("log", lambda: ids(spark, 4))
    ) == [(3,)]
    assert collect_sorted_rows(get_log_table(warehouse, "log").read(), "id") == [
        (1,),
        (3,),
    ]
    noon_journal.write("log", ids(spark))
    assert collect_sorted_rows(get_log_table(warehouse, "log").read(), "id") == [(1,)]


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_scratch_dir(materialize(spark.range(1)))
    with scratch_scope(spark):
        inner_dir = get_scratch_dir(materialize(spark.range(1)))
    assert inner_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_session_requires_shared_scratch_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(InvalidConfiguration):
        get_scratch_root(cluster_session)
