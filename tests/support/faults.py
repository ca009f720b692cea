"""Fault injection helpers for simulating mid-job crashes and process restarts."""

from contextlib import contextmanager
from itertools import count

import pytest

from reportsync import Warehouse, jvm
from reportsync.sources.warehouse import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_before_write(table_name, spared=0):
    """Inject and expect a crash just before a partial table overwrite, letting the first ``spared`` succeed."""
    return _inject_crash(table_name, written=False, spared=spared)


def crash_after_write(table_name):
    """Inject and expect a crash immediately after a partial table overwrite."""
    return _inject_crash(table_name, written=True)


@contextmanager
def _inject_crash(table_name, written, spared=0):
    original_write = Table._write_over
    write_counter = count()

    def failing_write(table, *args):
        if not table.name.endswith(f"`{table_name}`") or next(write_counter) < spared:
            return original_write(table, *args)
        if written:
            original_write(table, *args)
        raise SimulatedCrash("the application stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write_over", failing_write)
        with pytest.raises(Exception, match="the application stopped"):
            yield


@contextmanager
def stopped_inside_commit(table_name, moved=0):
    """Inject and expect a mid-commit crash, with old partitions removed and only ``moved`` new ones in place."""
    original_rename = jvm.rename
    rename_counter = count()

    def failing_rename(spark, source, target):
        if (
            f"/_staged/{table_name}/" in source
            and "/_staged/" not in target
            and next(rename_counter) >= moved
        ):
            raise SimulatedCrash("the application stopped")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jvm, "rename", failing_rename)
        with pytest.raises(Exception, match="the application stopped"):
            yield


@contextmanager
def stopped_before_receipts():
    """Inject and expect a crash after the service is called but before any receipts are persisted."""

    def failing_append(table, receipts_df):
        receipts_df.collect()
        raise SimulatedCrash("the application stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "append_in_place", failing_append)
        yield


def reopen_warehouse(warehouse):
    """Reopen the warehouse directory under a new database with no registered tables."""
    return Warehouse(
        warehouse.spark, warehouse.folder, database=f"{warehouse.database}_again"
    )
