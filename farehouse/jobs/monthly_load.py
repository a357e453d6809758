"""The monthly load: stage the delivery, rebuild the star schema, validate."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame

from farehouse.jobs.staging import DEFAULT_POLICY, StagingPolicy, stage_delivery
from farehouse.jobs.star import rebuild_star
from farehouse.jobs.validation import Monitor, read_published_report, validate_warehouse
from farehouse.jobs.warehouse import CORE_TABLES, LOAD_PROGRESS
from farehouse.period import Period
from farehouse.schema import FACT, STAGING
from farehouse.sources.store import Transaction, Snapshot, TableStore
from farehouse.sources.tables import Table
from farehouse.sources.trips import read_trip_files

log = logging.getLogger(__name__)


class _Task(NamedTuple):
    """A load step whose result stays valid until `tables` change. `run` may return the row count of `output`."""

    run: Callable[[Transaction], int | None]
    tables: Sequence[Table]
    output: Callable[[TableStore], DataFrame]

    def state(self, snapshot: Snapshot) -> str:
        return sha256(
            repr([snapshot.folders(table) for table in self.tables]).encode()
        ).hexdigest()


class TaskOutcome(NamedTuple):
    """A task's result. `status` is done, skipped, failed or not_run; `output_rows` is set for done and skipped."""

    task_name: str
    status: str
    output_rows: int | None = None


class LoadFailed(RuntimeError):
    """Raised when a task of the monthly load fails. Earlier tasks are not rolled back."""

    def __init__(self, message: str, outcomes: list[TaskOutcome]):
        super().__init__(message)
        self.outcomes = outcomes


@dataclass(frozen=True)
class MonthlyLoad:
    """The load job for one month's inputs."""

    trip_path: str
    zone_path: str
    period: Period
    policy: StagingPolicy = DEFAULT_POLICY

    def run(
        self, store: TableStore, resume: bool = False, monitor: Monitor | None = None
    ) -> list[TaskOutcome]:
        """Run the three tasks in order, and raise `LoadFailed` on the first failure.

        Each task checkpoints the state of its tables in the transaction that commits them. With `resume`, a task is
        skipped if the last run completed it for the same inputs and those tables have not changed since.
        """
        tasks = {
            "load_staging": _Task(
                self._stage, [STAGING], lambda store: store.read(STAGING)
            ),
            "load_dwh": _Task(self._build, CORE_TABLES, lambda store: store.read(FACT)),
            "validate_results": _Task(
                partial(self._validate, monitor), CORE_TABLES, read_published_report
            ),
        }
        checkpoint = store.current().notes.get(LOAD_PROGRESS, {}).get(repr(self), {})
        if checkpoint and not resume:
            # Clear the checkpoint so that, if the first task fails, a resume does not reuse the previous run's results.
            with store.publishing() as txn:
                checkpoint = txn.notes[LOAD_PROGRESS] = {}

        outcomes = {name: TaskOutcome(name, "not_run") for name in tasks}
        task_states = {}
        for name, task in tasks.items():
            task_states[name] = task.state(store.current())
            status, row_count = "skipped", None
            if checkpoint.get(name) != task_states[name]:
                try:
                    with store.publishing() as txn:
                        status, row_count = "done", task.run(txn)
                        task_states[name] = task.state(txn)
                        txn.notes[LOAD_PROGRESS] = {repr(self): dict(task_states)}
                except Exception as error:
                    outcomes[name] = TaskOutcome(name, "failed")
                    raise LoadFailed(
                        f"{name} failed: {error}", list(outcomes.values())
                    ) from error
            outcomes[name] = TaskOutcome(
                name,
                status,
                task.output(store).count() if row_count is None else row_count,
            )
        log.info("Loaded %s into %s", self.trip_path, store.root)
        return list(outcomes.values())

    def _stage(self, txn: Transaction) -> None:
        if fatal_rows := stage_delivery(
            txn, read_trip_files(txn.store.spark, self.trip_path), self.policy
        ):
            log.warning("Set %d rows of %s aside", fatal_rows, self.trip_path)

    def _build(self, txn: Transaction) -> None:
        rebuild_star(txn, self.zone_path, self.period)

    def _validate(self, monitor: Monitor | None, txn: Transaction) -> int:
        checks = validate_warehouse(txn.store, self.period, monitor)
        return {check.check_name: check.observed for check in checks}["mart_rows"]
