"""Dead-letter handling: summarize the delivery backlog and abandon batches that keep failing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.operators.batching import CREATE, DELETE, INSERT
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.sources.journal import Journal, Run
from reportsync.sources.outbox import BATCH_KEY, CANCEL, Outbox
from reportsync.sources.records import REGISTRY_KEY, table_name
from reportsync.sources.service import is_transient
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import ReportSpec

ABANDONED_TABLE = "abandoned_batches"
MAX_ATTEMPTS = 2


def summarize_backlog(outbox: Outbox) -> DataFrame:
    """Return one row per hosted table with a backlog, with its pending counts and its next batch's failure counts.

    ``cause`` is ``refused`` if the service rejected that batch, which requires manual intervention,
    ``unavailable`` if it hit only timeouts, rate limits and server errors, and ``untried`` if it was never sent.
    """
    item_counts = {
        action: F.sum(F.when(F.col("action") == action, F.col("item_count")))
        for action in (DELETE, INSERT)
    }
    backlog = (
        outbox.unsent()
        .groupBy(*REGISTRY_KEY)
        .agg(
            F.count("*").alias("pending_batches"),
            or_zero(item_counts[DELETE]).alias("pending_deletes"),
            or_zero(item_counts[INSERT]).alias("pending_inserts"),
            F.min("batch_no").alias("batch_no"),
            F.min_by("action", "batch_no").alias("next_action"),
        )
    )
    cause = (
        F.when(F.col("refused"), "refused")
        .when(~F.col("refused"), "unavailable")
        .otherwise("untried")
    )
    return backlog.join(_aggregate_failures(outbox), BATCH_KEY, "left").select(
        *(*REGISTRY_KEY, "pending_batches", "pending_deletes", "pending_inserts"),
        F.col("batch_no").alias("next_batch_no"),
        "next_action",
        *(or_zero(name).alias(name) for name in ("failed_attempts", "failed_calls")),
        cause.alias("cause"),
    )


def abandon_failed_batches(
    warehouse: Warehouse,
    spec: ReportSpec,
    now: datetime,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Abandon batches that have failed at least ``max_attempts`` deliveries, unblocking the batches after them.

    Returns the abandoned batches. Their payloads remain in the dead letters, and their records remain
    ``insert_pending`` or ``delete_pending`` in :func:`reportsync.plans.mirror.record_states`, because the hosted
    table never received those changes. Table creation batches are never abandoned, since later batches need them.

    The abandoned batches are logged before the outbox is updated, so a rerun with the same ``now`` only
    resumes the first call.
    """
    if max_attempts < 1:
        raise InvalidRequest(f"a batch gets at least one attempt, not {max_attempts}")
    outbox = Outbox(warehouse, [spec])
    journal = Journal(warehouse, Run("abandon", now, spec.category))
    outbox.in_flight.require_none()

    def find_exhausted_batches() -> DataFrame:
        failures = _aggregate_failures(outbox).filter(
            F.col("failed_attempts") >= max_attempts
        )
        batches = (
            outbox.unsent().filter(F.col("action") != CREATE).join(failures, BATCH_KEY)
        )
        return batches.select(
            *BATCH_KEY, "action", "item_count", "failed_attempts", "failed_calls"
        )

    def build_cancellations() -> DataFrame:
        unsent = outbox.unsent().join(abandoned, BATCH_KEY, "left_semi")
        return outbox.with_contents(
            unsent, outbox.receipts.partitions_of(unsent)
        ).select(
            *(
                *HOSTED_TABLE_KEY,
                "batch_no",
                F.lit(CANCEL).alias("action"),
                "item_count",
                "record_ids",
            ),
            F.lit(None).cast("array<string>").alias("items"),
        )

    abandoned = journal.write_once(ABANDONED_TABLE, find_exhausted_batches)
    journal.write_once(table_name(spec, "outbox"), build_cancellations, bulky=True)
    return abandoned


def _aggregate_failures(outbox: Outbox) -> DataFrame:
    failed_receipts = outbox.receipts.read().filter(~F.col("accepted"))
    return failed_receipts.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("failed_attempts"),
        F.sum(F.array_size("statuses")).alias("failed_calls"),
        F.bool_or(~F.forall("statuses", is_transient)).alias("refused"),
    )
