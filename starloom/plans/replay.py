"""Replay historical runs into a temporary warehouse.

The source retains every committed row version, so any schedule of past runs can be replayed. This
shows what a schedule would have loaded, missed and rejected, without modifying a real warehouse.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import sql_literal
from starloom.plans.dimensions import DimensionLoader, load_dimensions
from starloom.plans.refresh import refresh_warehouse, start_run
from starloom.plans.run import DEFAULT_LOAD_OPTIONS, LoadOptions, Run
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.extracts import DEFAULT_CALENDAR
from starloom.warehouse.state import Warehouse

# Run timestamps for the built-in queries: three yearly runs, plus one on either side of the last.
YEARLY_RUNS = (datetime(2013, 1, 1), datetime(2014, 1, 1), datetime(2015, 1, 1))
FIRST_RUN, SECOND_RUN, LAST_RUN = YEARLY_RUNS
MONTH_BEFORE_LAST_RUN = datetime(2014, 12, 1)
DAY_AFTER_LAST_RUN = datetime(2015, 1, 2)
AS_OF_DATE = LAST_RUN.date()


class Replay:
    """Replays runs from the Parquet source at ``source_dir`` into an initially empty warehouse."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.sources = Sources.from_parquet(spark, source_dir)
        self.location = Scratch(spark).path("warehouse")

    def warehouse(self) -> Warehouse:
        """Open the warehouse in its current stored state."""
        return Warehouse(self.sources.spark, self.location)

    def start(self, clock: datetime) -> Run:
        """Start a run at ``clock`` without loading any data."""
        return start_run(self.sources, self.location, clock)

    def refresh(
        self, *clocks: datetime, options: LoadOptions = DEFAULT_LOAD_OPTIONS
    ) -> Warehouse:
        """Run all loaders at each timestamp in ``clocks``."""
        for clock in clocks:
            refresh_warehouse(
                self.sources, self.location, DEFAULT_CALENDAR, clock, options
            )
        return self.warehouse()

    def load_dimensions(
        self, loaders: Sequence[DimensionLoader], *clocks: datetime
    ) -> Warehouse:
        """Run only the given dimension loaders at each timestamp in ``clocks``."""
        for clock in clocks:
            load_dimensions(self.start(clock), self.sources.at(clock), loaders)
        return self.warehouse()


def with_run_timestamp(clock: datetime, rows: DataFrame) -> DataFrame:
    """Prepend a ``run_ts`` column containing the run timestamp."""
    return rows.selectExpr(f"{sql_literal(clock)} AS run_ts", "*")
