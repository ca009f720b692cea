"""In-memory reference model of the stored and hosted tables, synced one API call at a time."""

import json
import re
from collections import defaultdict
from datetime import time, timedelta
from types import SimpleNamespace

from tests.support.plain import RECORD_TABLES, group_by, nulls_first_key

DAY = timedelta(days=1)
MAX_CALLS = 3


def batched(items, size):
    return [items[start : start + size] for start in range(0, len(items), size)]


def serialize_payload(body):
    """Serialize to compact JSON with upper-case hex digits in Unicode escapes."""
    text = json.dumps(body, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(?:u(....)|.)",
        lambda escape: escape[0][:2] + (escape[1] or "").upper(),
        text,
    )


def _make_record(table, row, hosted_id=None, added_at=None, position=None, day=None):
    metadata = {
        "table": table,
        "hosted_id": hosted_id,
        "added_at": added_at,
        "position": position,
    }
    return SimpleNamespace(**metadata, time=row.time, day=day or row.day, text=row.text)


class HostedTables:
    """Simulate syncing to the hosted tables. ``stored`` and ``only_hosted`` map (category, cinema) to records."""

    def __init__(self, input_tables):
        self.t, self.blocked = input_tables, set()
        self.stored = defaultdict(list)
        self.only_hosted = defaultdict(list)
        replies = sorted(
            input_tables.read("service_replies"), key=lambda reply: reply.reply_id
        )
        self.replies = group_by(
            replies, lambda reply: (reply.cinema_id, reply.table_label)
        )
        for category in RECORD_TABLES:
            for r in input_tables.records(category):
                self.stored[category, r.cinema_id].append(
                    _make_record((r.cinema_id, r.table_label), r, r.record_id)
                )

    def call(self, table):
        """Send one batch with retries. Return its ID prefix (None unless accepted) and each attempt's HTTP status."""
        statuses = []
        while table not in self.blocked:
            reply = self.replies[table].pop(0) if self.replies[table] else None
            statuses.append(status := reply and reply.http_status)
            if status in range(200, 300):
                return reply.id_prefix, statuses
            if len(statuses) == MAX_CALLS or status not in (
                None,
                429,
                *range(500, 600),
            ):
                self.blocked.add(table)
        return None, statuses

    def change(
        self,
        category,
        cinema,
        changed_at,
        should_delete=lambda record: False,
        sections=(),
    ):
        """Delete dated records matching ``should_delete``, then insert the rows of each export list in ``sections``."""
        by_delete_flag = group_by(
            self.stored[category, cinema],
            lambda record: bool(record.day and should_delete(record)),
        )
        self.stored[category, cinema] = by_delete_flag[False]
        hosted_deletes = [
            record for record in by_delete_flag[True] if record.hosted_id is not None
        ]
        hosted_deletes.sort(
            key=lambda record: nulls_first_key(record.time, record.hosted_id)
        )
        for table, table_deletes in group_by(
            hosted_deletes, lambda record: record.table
        ).items():
            for batch in batched(table_deletes, 500):
                if self.call(table)[0] is None:
                    self.only_hosted[category, cinema] += batch
        table = cinema, self.t.label(category, changed_at)
        for exports in sections:
            inserts = [
                _make_record(table, row, None, changed_at, n, e.start)
                for e in exports
                for n, row in enumerate(e.rows, 1)
            ]
            self.stored[category, cinema] += inserts
            for batch in batched(inserts, 1000):
                if (prefix := self.call(table)[0]) is not None:
                    for index, record in enumerate(batch):
                        record.hosted_id = f"{prefix}{index:03d}"

    def refresh_tickets(self, cinema, export, refreshed_at):
        self.change(
            "C01",
            cinema,
            refreshed_at,
            lambda record: record.day >= refreshed_at.date(),
            [[export]],
        )

    def run_ticks(self, first_tick, last_tick):
        interval = timedelta(minutes=15)
        for tick in (
            first_tick + step * interval
            for step in range((last_tick - first_tick) // interval + 1)
        ):
            is_daily = tick.time() == time(8, 15)
            for cinema in (
                self.t.cinemas
                if is_daily or (tick.minute == 0 and not 1 <= tick.hour <= 7)
                else []
            ):
                if is_daily:
                    self._daily(cinema, tick)
                elif export := self._export(cinema, "C01", tick, 0):
                    self.refresh_tickets(cinema, export, tick)

    def states(self):
        for store in (self.stored, self.only_hosted):
            for (category, _), records in store.items():
                for r in records:
                    state = "insert_pending" if r.hosted_id is None else "synced"
                    state = state if store is self.stored else "delete_pending"
                    yield category, *r.table, r.added_at, r.hosted_id, state, r.text

    def _export(self, cinema, category, tick, days_ahead):
        return self.t.current(tick + timedelta(minutes=30)).get(
            (cinema, category, str(tick.date() + days_ahead * DAY))
        )

    def _daily(self, cinema, tick):
        for category in ["C02", "C03", "C04", "C05", "C06", "C07"]:
            if not (export := self._export(cinema, category, tick, -1)):
                return
            self.change(category, cinema, tick, sections=[[export]])
        actuals, *plans = (
            self._export(cinema, "C18", tick, days_ahead)
            for days_ahead in range(-1, 30)
        )
        sections = [
            [export for export in exports if export] for exports in ([actuals], plans)
        ]
        replaced_keys = {
            (self.t.label("C18", tick), export.start)
            for exports in sections
            for export in exports
        }
        self.change(
            "C18",
            cinema,
            tick,
            lambda record: (record.table[1], record.day) in replaced_keys,
            sections,
        )
        self.change(
            "C01", cinema, tick, lambda record: record.day < tick.date() - 14 * DAY
        )
