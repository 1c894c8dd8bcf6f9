"""Replay stored change history through a streaming job, for backfills or testing."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from starloom.operators.changes import filter_after_watermark
from starloom.plans import dimensions
from starloom.plans.replay import FIRST_RUN, SECOND_RUN
from starloom.plans.run import Run
from starloom.sources.order_system import COMMITTED_COL, Sources
from starloom.sources.scratch import Scratch
from starloom.sources.tables import Table
from starloom.streaming.feeds import FILES_PER_BATCH, read_change_stream
from starloom.warehouse.extracts import DEFAULT_CALENDAR

# Commit-time cutoffs of the deliveries that land before each job run; None means all remaining rows.
DEFAULT_DELIVERIES = ((FIRST_RUN, SECOND_RUN), (None,))


def seed_dimensions(run: Run, sources: Sources) -> None:
    """Populate empty dimensions with every existing product, customer, territory and offer.

    Streams have no watermark, so these four are extracted without one, which includes even rows
    with a modified date before 1900.
    """

    def without_watermark(
        loader: dimensions.DimensionLoader,
    ) -> dimensions.DimensionLoader:
        return replace(loader, extract=lambda source, _: loader.extract(source, None))

    calendar_loader, *full_loaders, salesperson_loader = (
        dimensions.get_dimension_loaders(DEFAULT_CALENDAR)
    )
    dimensions.load_dimensions(
        run,
        sources,
        [calendar_loader, *map(without_watermark, full_loaders), salesperson_loader],
    )


def replay_histories(
    sources: Sources,
    tables: Sequence[Table],
    job: Callable[..., None],
    deliveries: Sequence[Sequence[datetime | None]] = DEFAULT_DELIVERIES,
) -> None:
    """Copy the tables' rows to landing directories in commit order and run ``job`` on them.

    The job receives one stream per table and a ``checkpoint`` that each run resumes from.
    Micro-batches are capped at the number of files in the first delivery.
    """
    spark = sources.spark
    with Scratch(spark) as scratch:
        previous_cutoff, files_per_batch = None, {}
        for cutoffs in deliveries:
            for cutoff in cutoffs:
                for table in tables:
                    df = filter_after_watermark(
                        sources.at(cutoff).history(table),
                        COMMITTED_COL,
                        previous_cutoff,
                    )
                    df.write.mode("append").parquet(scratch.path(table.name))
                    if table not in files_per_batch:
                        file_count = len(scratch.find(f"{table.name}/*.parquet"))
                        files_per_batch[table] = min(file_count, FILES_PER_BATCH)
                previous_cutoff = cutoff
            streams = (
                read_change_stream(
                    spark, scratch.path(table.name), table, files_per_batch[table]
                )
                for table in tables
            )
            job(*streams, checkpoint=scratch.path("checkpoint"))
