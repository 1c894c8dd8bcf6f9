"""The six dimension loaders."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import DateRange, sql_literal
from starloom.operators.merges import VALID_FROM_COL, find_new_rows
from starloom.operators.ordering import with_row_number
from starloom.plans import batches
from starloom.plans.batches import UPDATE
from starloom.plans.run import Run
from starloom.session import started_together
from starloom.sources.order_system import INITIAL_WATERMARK, MODIFIED_COL, Sources
from starloom.sources.scratch import Scratch
from starloom.sources.store import Draft
from starloom.sources.tables import Table
from starloom.warehouse import extracts, schema
from starloom.warehouse.state import ControlUpdate

ExtractFn = Callable[[Sources, datetime | None], DataFrame]
PreparedLoad = tuple[Draft, ControlUpdate | None]


class DimensionLoader(Protocol):
    """Writes a dimension's next state without publishing it."""

    table: Table

    def prepare(self, run: Run, sources: Sources, scratch: Scratch) -> PreparedLoad: ...


@dataclass(frozen=True)
class DateDimensionLoader:
    """Inserts missing dates into the date dimension. It has no source table, so no watermark."""

    calendar: DateRange
    table: Table = schema.DIM_DATE

    def prepare(self, run: Run, sources: Sources, scratch: Scratch) -> PreparedLoad:
        table, warehouse = self.table, run.warehouse
        existing_df = warehouse.read(table).where(self.calendar.holds(table.key))
        if (
            warehouse.partitions(table)
            and existing_df.count() == self.calendar.day_count
        ):
            return Draft(table), None
        calendar_df = extracts.build_calendar(warehouse.spark, self.calendar)
        missing_df = find_new_rows(existing_df, calendar_df, [table.key])
        last_key = warehouse.last_key(table)
        inserts_df = with_row_number(
            missing_df, [table.key], table.surrogate, scratch, last_key
        )
        return warehouse.write(table, inserts_df), None


@dataclass(frozen=True)
class Scd1Loader:
    """SCD Type 1: changes overwrite ``updatable`` columns. The run timestamp is the new watermark."""

    table: Table
    extract: ExtractFn
    updatable: tuple[str, ...]

    def prepare(self, run: Run, sources: Sources, scratch: Scratch) -> PreparedLoad:
        table, warehouse = self.table, run.warehouse
        changes_df = self.extract(sources, warehouse.mark(table))
        classified_df = batches.classify_upserts(
            batches.with_stored_partition(changes_df, warehouse.read(table), table)
        )
        batch = run.stage(table, classified_df, [MODIFIED_COL, table.key], scratch)
        draft = batches.write_overwrites(warehouse, batch, self.updatable)
        return draft, run.note(batch, mark=run.clock, updated=batch.count(UPDATE))


@dataclass(frozen=True)
class Scd2Loader:
    """SCD Type 2: every extracted row becomes a version, even if no attribute changed.

    Rows with the same key and timestamp are applied in ``tie_break`` order. A version is valid from
    the date in the ``starts_on`` column, or from the run date if no column is given. The latest
    extracted timestamp is the new watermark.
    """

    table: Table
    extract: ExtractFn
    tie_break: tuple[str, ...] = ()
    starts_on: str | None = None

    def prepare(self, run: Run, sources: Sources, scratch: Scratch) -> PreparedLoad:
        table, warehouse = self.table, run.warehouse
        watermark = warehouse.mark(table)
        valid_from = expr(f"CAST({self.starts_on or sql_literal(run.clock)} AS date)")
        changes_df = self.extract(sources, watermark).withColumn(
            VALID_FROM_COL, valid_from
        )
        # An existing version is only re-extracted if the watermark was lost.
        existing_df = warehouse.read(
            table, partitions=None if watermark == INITIAL_WATERMARK else ()
        )
        classified_df = batches.classify_versions(
            changes_df, existing_df, [table.key, MODIFIED_COL]
        )
        batch = run.stage(
            table, classified_df, [MODIFIED_COL, table.key, *self.tie_break], scratch
        )
        draft, closed_count = batches.write_versions(warehouse, batch, run.clock.date())
        return draft, run.note(
            batch,
            batch.advance(watermark, sources.complete_until),
            updated=closed_count,
        )


TERRITORY_LOADER = Scd1Loader(
    schema.DIM_TERRITORY,
    extracts.extract_territory,
    ("nome_territorio", "pais", "grupo"),
)
PROMOTION_LOADER = Scd1Loader(
    schema.DIM_PROMOTION,
    extracts.extract_promotion,
    ("descricao", "percentual_desconto"),
)
PRODUCT_LOADER = Scd2Loader(
    schema.DIM_PRODUCT, extracts.extract_product, starts_on="data_inicio"
)
CUSTOMER_LOADER = Scd2Loader(
    schema.DIM_CUSTOMER,
    extracts.extract_customer,
    ("email", "telefone", "estado", "cidade", "cep"),
)
SALESPERSON_LOADER = Scd2Loader(schema.DIM_SALESPERSON, extracts.extract_salesperson)


def get_dimension_loaders(calendar: DateRange) -> list[DimensionLoader]:
    """Return the loaders for all six dimensions, in publish order."""
    return [
        DateDimensionLoader(calendar),
        TERRITORY_LOADER,
        PROMOTION_LOADER,
        PRODUCT_LOADER,
        CUSTOMER_LOADER,
        SALESPERSON_LOADER,
    ]


def load_dimensions(
    run: Run, sources: Sources, loaders: Sequence[DimensionLoader]
) -> None:
    """Publish each loader's dimension and watermark in order, stopping at the first error.

    The dimensions are independent and few can saturate a cluster alone, so they are prepared
    concurrently unless the run's options disable it.
    """
    with Scratch(sources.spark) as scratch:
        jobs = [partial(loader.prepare, run, sources, scratch) for loader in loaders]
        if run.options.concurrent:
            prepare_context = started_together(sources.spark, jobs)
        else:
            prepare_context = nullcontext(job() for job in jobs)
        with prepare_context as prepared_loads:
            for loader in loaders:
                with run.loading(loader.table):
                    run.publish(*next(prepared_loads))
