"""Serial reference implementation of the catalogue's write rules, used to verify the replay."""

from __future__ import annotations

from collections import namedtuple
from functools import partial

from cellarbook.sources.schemas import SCHEMAS, parse_column_types
from tests.support import read_table

Change = namedtuple("Change", parse_column_types(SCHEMAS["wine_change"]))


class SerialCatalogue:
    """In-memory catalogue that recounts groups on every change and rolls back from snapshots."""

    def __init__(self, source, limit: int = 3) -> None:
        """Load tables from ``source``, a directory or a mapping of table name to rows."""
        load_rows = (
            source.get if isinstance(source, dict) else partial(read_table, source)
        )
        self.limit = limit
        self.wines = {row[0]: row for row in load_rows("wine")}
        self.pdo_names = dict(load_rows("pdo"))
        changes_by_seq = {row[0]: Change(*row) for row in load_rows("wine_change")}
        self.changes = [changes_by_seq[seq] for seq in sorted(changes_by_seq)]

    def apply(self, change: Change, dry_run: bool = False) -> str:
        if change.op not in ("INSERT", "UPDATE"):
            return "bad_op"
        is_update = change.op == "UPDATE"
        if is_update and change.old_wine_id not in self.wines:
            return "no_match"
        group_key = (change.vintage, change.pdo_id)
        pdo_name = self.pdo_names.get(change.pdo_id) or ""
        if len(pdo_name.rstrip(" ")) > 100 and not dry_run:
            return "pdo_name_too_long"
        skip_cap_check = is_update and change.wine_id is None and not dry_run
        if None not in group_key and pdo_name != "La Rioja" and not skip_cap_check:
            member_ids = {
                wine_id for wine_id, row in self.wines.items() if row[4:] == group_key
            }
            if (
                len(member_ids - {change.wine_id} if is_update else member_ids)
                >= self.limit
            ):
                return "capped"
        updated_wines = dict(self.wines)
        if is_update:
            del updated_wines[change.old_wine_id]
        if change.wine_id is None or change.wine_id in updated_wines:
            return "bad_id"
        self.wines = updated_wines | {change.wine_id: change[4:10]}
        return "applied"

    def run_statements(self, retry: bool = False) -> list[tuple]:
        """Apply changes in order and return ``(seq, wine_id, verdict, applied_in_pass)`` rows."""
        log, pending, pass_number = {}, self.changes, 0
        while True:
            pass_number += 1
            verdicts = [self.apply(change) for change in pending]
            for change, verdict in zip(pending, verdicts):
                applied_in_pass = pass_number if verdict == "applied" else None
                log[change.seq] = (change.seq, change.wine_id, verdict, applied_in_pass)
            if not retry or "applied" not in verdicts:
                return list(log.values())
            pending = [
                change
                for change, verdict in zip(pending, verdicts)
                if verdict == "capped"
            ]

    def run_batches(self, dry_run: bool = False) -> tuple[list[tuple], list[tuple]]:
        """Apply batches atomically. Return the batch log and each failed batch's first failure."""
        batches, log, failures = {}, [], []
        for change in self.changes:
            batches.setdefault(change.batch_id, []).append(change)
        for batch_id, batch in sorted(batches.items()):
            snapshot = self.wines
            rows_written = 0
            failed_seq = None
            for change in batch:
                verdict = self.apply(change, dry_run)
                rows_written += verdict == "applied"
                if verdict not in ("applied", "no_match"):
                    rows_written, failed_seq = 0, change.seq
                    details = (
                        change.wine_id,
                        change.vintage,
                        self.pdo_names.get(change.pdo_id),
                    )
                    failures.append((batch_id, change.seq, *details, verdict))
                    break
            log.append(
                (batch_id, len(batch), failed_seq is None, failed_seq, rows_written)
            )
            if dry_run or failed_seq is not None:
                self.wines = snapshot
        return log, failures
