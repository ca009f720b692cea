"""Test that memory use and shuffles stay bounded as tables grow. All records and responses are synthetic."""

import json
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reportsync import jvm
from reportsync.analytics.shows import find_hall_conflicts
from reportsync.functions import csv_text
from reportsync.operators import changes, ordering
from reportsync.operators.batching import InsertOrder, build_change_batches
from reportsync.operators.joins import skew_join
from reportsync.plans.outbox import queue_table
from reportsync.scratch import materialize
from reportsync.session import temporary_settings
from reportsync.sources.exports import good
from reportsync.sources.warehouse import Table
from reportsync.specs import TICKETS
from tests.support.compare import collect_sorted_rows


@pytest.mark.parametrize("window_rows", [ordering.MAX_WINDOW_ROWS, 0])
def test_batches_are_built_in_order_without_collect_list(
    spark, monkeypatch, capsys, window_rows
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", window_rows)
    spec = replace(TICKETS, header_names=["号", "注"], cells=["number", "note"])
    records_df = spark.range(2300, numPartitions=2).selectExpr(
        *(
            "1L AS cinema_id",
            "'tickets' AS table_label",
            "string(id) AS record_id",
            "concat('h', id) AS hosted_id",
        ),
        *(
            "'2024-04-06' AS period",
            "0 AS file_no",
            "id AS row_no",
            "array(string(id), NULL) AS cells",
        ),
    )
    tables_df = records_df.selectExpr(
        "cinema_id", "table_label", "4 AS batch_no", "cells AS header"
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "334"}
    ):
        batches_df = build_change_batches(
            spec, tables_df, records_df.filter("row_no < 2"), records_df, InsertOrder()
        )
        delete_batch, *insert_batches = collect_sorted_rows(
            batches_df, "batch_no", "item_count", "record_ids", "items"
        )
    assert delete_batch == (5, 2, ["0", "1"], ["h0", "h1"])
    assert [batch[:2] for batch in insert_batches] == [(6, 1000), (7, 1000), (8, 300)]
    inserted = [
        pair
        for *_, ids, items in insert_batches
        for pair in zip(ids, map(json.loads, items), strict=True)
    ]
    assert inserted == [
        (str(i), {"fields": {"号": str(i), "注": None}}) for i in range(2300)
    ]
    batches_df.explain()
    assert "collect_list" not in capsys.readouterr().out


def test_row_group_size_is_bounded_when_large_rows_follow_a_small_first_row(
    spark, warehouse, tmp_path
):
    digests_expr = "transform(sequence(0, if(id = 0, 0, 4000)), place -> sha2(string(id * 5000 + place), 256))"
    df = spark.range(80, numPartitions=1).selectExpr(
        f"array_join({digests_expr}, '') AS payload", "'only' AS run"
    )
    Table(
        warehouse, "payloads", "payload string, run string", "run", bulky=True
    ).append_in_place(df)
    [metadata] = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert metadata.num_rows == 80
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 6 << 20
    )


def test_large_highly_compressed_input_is_not_broadcast(spark, capsys):
    left_df = materialize(
        spark.range(50_000, numPartitions=1).selectExpr(
            "id div 50 AS key", "string(id) AS cell"
        )
    )
    right_df = spark.range(50_000, numPartitions=1).selectExpr("id AS key")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        assert jvm.will_broadcast(left_df.select("key")) and not jvm.will_broadcast(
            right_df
        )
        joined_df = skew_join(left_df, right_df, ["key"], spread_by="key").select("key")
        joined_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert joined_df.count() == 50_000


def test_unquoted_lines_bypass_cell_regex(spark, monkeypatch):
    monkeypatch.setattr(csv_text, "_CELL", "(never)")
    records = csv_text.group_csv_records(
        csv_text.report_lines(F.lit("a,,影\r\n\n#note\n,b,\n"))
    )
    [cells] = spark.range(1).select(F.transform(records, csv_text.csv_cells)).first()
    assert cells == [["a", None, "影"], [None, "b", None]]


def test_csv_fast_paths_match_regex_parser_on_all_short_inputs(spark):
    chars_expr = "transform(sequence(0, 6), place -> get(alphabet, int(id div int(pow(5, place)) % 5)))"
    inputs_df = spark.range(5**7).withColumn(
        "alphabet", F.lit(["", "a", ",", '"', "\n"])
    )
    lines_df = inputs_df.select(
        csv_text.report_lines(F.array_join(F.expr(chars_expr), "")).alias("lines")
    )
    regex_records = F.regexp_extract_all(
        F.array_join("lines", "\n"), F.lit(csv_text._RECORD_PATTERN), 0
    )

    def cells_match(record):
        expected_cells = F.transform(
            csv_text.csv_names(record), lambda name: F.when(name != "", name)
        )
        return csv_text.csv_cells(record).eqNullSafe(expected_cells)

    parsers_match = csv_text.group_csv_records("lines").eqNullSafe(
        regex_records
    ) & F.forall(regex_records, cells_match)
    assert lines_df.filter(parsers_match).count() == 5**7


def test_fully_matched_keys_are_filtered_before_join(spread_spark, monkeypatch):
    join_input_counts = []

    def skew_join_spy(df, *args, **kwargs):
        join_input_counts.append(df.count())
        return skew_join(df, *args, **kwargs)

    monkeypatch.setattr(changes, "skew_join", skew_join_spy)
    df = spread_spark.range(2001).selectExpr(
        "id", "least(id div 2, 999) AS key", "id % 2 = 0 AS stored"
    )
    assert collect_sorted_rows(
        changes.find_unmatched_rows(df, ["key"], "stored", ["id"]), "id"
    ) == [(2000,)]
    assert join_input_counts == [3]
