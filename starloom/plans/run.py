"""Run context shared by all loaders: the run timestamp, load options and result recording."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from starloom.operators import checks
from starloom.operators.checks import DUPLICATE_KEY, Rule
from starloom.plans import batches
from starloom.plans.batches import INSERT, Batch
from starloom.sources.scratch import Scratch
from starloom.sources.store import ConcurrentWriteError, Draft
from starloom.sources.tables import Table
from starloom.warehouse.schema import SCD2_DIMENSIONS
from starloom.warehouse.state import ControlUpdate, LoadResult, Warehouse

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """A loader failed. Data published by earlier loaders is kept, and the next run catches up."""


class ConstraintError(ValueError):
    """Incoming rows have a fatal constraint violation and must not be loaded."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load run.

    ``fatal_problems`` are the violation types that fail a load rather than just being logged.
    ``months_per_batch`` publishes facts in batches of that many sale months, so an interrupted
    load keeps its completed batches. ``concurrent`` prepares the dimensions in parallel with each
    other and with the scan for changed lines. ``before_publish`` is called with each written
    draft and can abort publishing by raising.
    """

    fatal_problems: frozenset[str] = frozenset()
    months_per_batch: int | None = None
    concurrent: bool = True
    before_publish: Callable[[Draft], None] | None = None


DEFAULT_LOAD_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class Run:
    """A single warehouse load. ``clock`` is used as the current time in everything it writes."""

    warehouse: Warehouse
    clock: datetime
    options: LoadOptions = DEFAULT_LOAD_OPTIONS

    @contextmanager
    def loading(self, table: Table) -> Iterator[None]:
        """Record an error in the block as a failure of the table's loader and raise LoadError."""
        try:
            yield
        except ConcurrentWriteError:
            raise
        except Exception as error:
            message = f"{type(error).__name__}: {error}".splitlines()[0]
            self.warehouse.record_failure(table, self.clock, message)
            raise LoadError(f"loading {table.name} failed: {message}") from error

    def stage(
        self,
        table: Table,
        classified: DataFrame,
        order_by: Sequence[str],
        scratch: Scratch,
        rules: Sequence[Rule] = (),
        derived: Mapping[str, Column] | None = None,
        insert_only: Sequence[str] = (),
        is_bulk: bool = False,
        reject_only: Sequence[str] = (),
    ) -> Batch:
        """Stage a batch and validate it against the table's constraints and any extra ``rules``.

        Duplicate keys are always fatal, except in SCD2 dimensions, where they are new versions.
        """
        rules = [*checks.not_null_rules(table), *checks.length_rules(table), *rules]
        batch = batches.stage(
            self.warehouse,
            table,
            classified,
            order_by,
            scratch,
            rules,
            check_keys=True,
            derived=derived,
            insert_only=insert_only,
            is_bulk=is_bulk,
            reject_only=reject_only,
        )
        for violation in batch.violations:
            log.warning("%s: %s", table.name, violation)

        fatal_problems = self.options.fatal_problems
        if table not in SCD2_DIMENSIONS:
            fatal_problems |= {DUPLICATE_KEY}
        if errors := [str(v) for v in batch.violations if v.problem in fatal_problems]:
            raise ConstraintError("; ".join(errors))
        return batch

    def note(
        self, batch: Batch, mark: datetime, updated: int, recovered: int = 0
    ) -> ControlUpdate:
        """Write the control row for a batch, with watermark ``mark`` and ``updated`` changed rows.

        ``recovered`` counts rows that an interrupted attempt inserted but did not record.
        """
        table = batch.table
        inserted = batch.count(INSERT) + recovered
        log.info("%s: %d inserted, %d updated", table.name, inserted, updated)
        result = LoadResult(
            mark, inserted, updated, "; ".join(map(str, batch.violations)) or None
        )
        return self.warehouse.write_progress(table, self.clock, result)

    def publish(self, draft: Draft, control: ControlUpdate | None = None) -> None:
        """Publish a draft together with its loader's ``control`` row, if given, in one step."""
        if self.options.before_publish:
            self.options.before_publish(draft)
        if control:
            self.warehouse.publish_control(control, draft)
        elif draft.changes_rows:
            self.warehouse.publish(draft)
