"""Entry point for incrementally loading the star schema from the order system."""

from datetime import datetime
from functools import partial

from starloom.functions.dates import DateRange
from starloom.plans.dimensions import get_dimension_loaders, load_dimensions
from starloom.plans.facts import load_facts
from starloom.plans.run import DEFAULT_LOAD_OPTIONS, LoadOptions, Run
from starloom.sources.order_system import Sources
from starloom.warehouse.state import Warehouse


def start_run(
    sources: Sources,
    location: str,
    clock: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> Run:
    """Open the warehouse at ``location`` for a run, creating it if it does not exist."""
    warehouse = Warehouse(sources.spark, location)
    warehouse.create()
    return Run(warehouse, clock, options)


def refresh_warehouse(
    sources: Sources,
    location: str,
    calendar: DateRange,
    clock: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> Warehouse:
    """Load source changes up to the run timestamp ``clock``: the six dimensions, then the facts.

    A run's only state is the stored tables and watermarks, so initial loads, incremental loads and
    failure recovery all use the same call. The first loader that fails stops the run with a
    :class:`~starloom.plans.run.LoadError`, which is also recorded in the control table.
    """
    run = start_run(sources, location, clock, options)
    source_snapshot = sources.at(clock)
    dimensions_job = partial(
        load_dimensions, run, source_snapshot, get_dimension_loaders(calendar)
    )
    if options.concurrent:
        load_facts(run, source_snapshot, meanwhile=dimensions_job)
    else:
        dimensions_job()
        load_facts(run, source_snapshot)
    return run.warehouse
