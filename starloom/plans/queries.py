"""Queries that replay the load plans on a directory of source tables and return the results."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.functions.dates import DateRange
from starloom.operators.changes import filter_after_watermark
from starloom.operators.joins import union_all
from starloom.operators.merges import IS_CURRENT_COL
from starloom.operators.ordering import (
    assign_range_ids,
    with_row_number,
    with_running_sums,
)
from starloom.plans import dimensions
from starloom.plans.batches import apply_versions, upsert_changes
from starloom.plans.facts import preview_facts
from starloom.plans.repairs import backfill_year, retry_quarantined
from starloom.plans.replay import (
    DAY_AFTER_LAST_RUN,
    FIRST_RUN,
    LAST_RUN,
    MONTH_BEFORE_LAST_RUN,
    SECOND_RUN,
    YEARLY_RUNS,
    Replay,
    with_run_timestamp,
)
from starloom.plans.run import LoadError, LoadOptions
from starloom.plans.scope import scope_of_changes
from starloom.sources.order_system import (
    COMMITTED_COL,
    CUSTOMER_ACCOUNTS,
    ORDER_DETAILS,
    ORDER_HEADERS,
    MODIFIED_COL,
    Sources,
)
from starloom.sources.scratch import Scratch
from starloom.sources.store import Draft, TableStore
from starloom.sources.tables import Field, Table
from starloom.warehouse import drill, schema
from starloom.warehouse.extracts import (
    VALID_DATE_RANGE,
    DEFAULT_CALENDAR,
    extract_sales,
    get_order_year_range,
)
from starloom.warehouse.star import facts_by_name, facts_by_natural_key
from starloom.warehouse.state import OK

log = logging.getLogger(__name__)

ACCOUNT_HISTORY = Table(
    "account_history",
    (Field("sk", "bigint"), *CUSTOMER_ACCOUNTS.fields, *schema.VALIDITY_FIELDS),
    key=CUSTOMER_ACCOUNTS.key,
    surrogate="sk",
    partition=IS_CURRENT_COL,
)
MERGED_LINES = Table(
    "merged_lines",
    (
        Field("sk", "bigint"),
        *ORDER_DETAILS.fields_except(MODIFIED_COL, COMMITTED_COL),
        Field("updates", "bigint"),
    ),
    key=ORDER_DETAILS.key,
    surrogate="sk",
)
MERGED_ORDERS = Table(
    "merged_orders",
    (Field("sk", "bigint"), *ORDER_HEADERS.fields_except(MODIFIED_COL, COMMITTED_COL)),
    key=ORDER_HEADERS.key,
    surrogate="sk",
)


def run_incremental_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the control table and table sizes after each yearly run and one more a day later."""
    replay = Replay(spark, source_dir)
    run_timestamps = (*YEARLY_RUNS, DAY_AFTER_LAST_RUN)
    status_dfs = [
        with_run_timestamp(run_ts, replay.refresh(run_ts).status())
        for run_ts in run_timestamps
    ]
    return union_all(status_dfs).drop("id", "mensagem")


def run_initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an initial load and return the facts joined to their dimensions by surrogate key."""
    return facts_by_name(Replay(spark, source_dir).refresh(LAST_RUN))


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales facts after the yearly runs, with the dimension versions they reference."""
    return facts_by_natural_key(Replay(spark, source_dir).refresh(*YEARLY_RUNS))


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the facts that a small December 2014 load upserts into a populated warehouse."""
    warehouse = Replay(spark, source_dir).refresh(MONTH_BEFORE_LAST_RUN, LAST_RUN)
    return filter_after_watermark(
        facts_by_natural_key(warehouse), "data_atualizacao", MONTH_BEFORE_LAST_RUN
    )


def incremental_scan_multi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales lines where the line or its order changed since 1 December 2014."""
    sources = Sources.from_parquet(spark, source_dir)
    scope = scope_of_changes(
        sources, MODIFIED_COL, MONTH_BEFORE_LAST_RUN, Scratch(spark)
    )
    return extract_sales(scope.sources, MONTH_BEFORE_LAST_RUN)


def reject_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lines quarantined by each yearly run, with their rejection reasons."""
    warehouse = Replay(spark, source_dir).refresh(*YEARLY_RUNS)
    return warehouse.read(schema.QUARANTINE).drop(COMMITTED_COL, "run_date")


def _load_dimension_yearly(
    spark: SparkSession, source_dir: str, loader: dimensions.DimensionLoader
) -> DataFrame:
    return (
        Replay(spark, source_dir)
        .load_dimensions([loader], *YEARLY_RUNS)
        .read(loader.table)
    )


def load_dim_date(
    spark: SparkSession, source_dir: str, valid_range: DateRange = VALID_DATE_RANGE
) -> DataFrame:
    """Return the date dimension after each yearly run extends it to cover the visible order years."""
    replay = Replay(spark, source_dir)
    for run_ts in YEARLY_RUNS:
        calendar = get_order_year_range(replay.sources.at(run_ts), valid_range)
        replay.load_dimensions([dimensions.DateDimensionLoader(calendar)], run_ts)
    return replay.warehouse().read(schema.DIM_DATE)


def load_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the territory dimension after the yearly runs; changes overwrite every attribute."""
    return _load_dimension_yearly(spark, source_dir, dimensions.TERRITORY_LOADER)


def load_dim_promotion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the promotion dimension after the yearly runs; changes overwrite description and rate."""
    return _load_dimension_yearly(spark, source_dir, dimensions.PROMOTION_LOADER)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every product version loaded by the yearly runs."""
    return _load_dimension_yearly(spark, source_dir, dimensions.PRODUCT_LOADER)


def load_dim_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every salesperson version loaded by the yearly runs."""
    return _load_dimension_yearly(spark, source_dir, dimensions.SALESPERSON_LOADER)


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every customer version loaded by the yearly runs, numbered per customer."""
    versions_df = _load_dimension_yearly(spark, source_dir, dimensions.CUSTOMER_LOADER)
    range_partitioned_df = assign_range_ids(
        versions_df, ["nk_cliente", "sk_cliente"], Scratch(spark)
    )
    numbered_df = with_running_sums(
        range_partitioned_df, ["nk_cliente"], ["sk_cliente"], {"version_no": "1"}
    )
    return numbered_df.selectExpr(*versions_df.columns, "int(version_no) AS version_no")


def preview_fact_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the fact merge of the last yearly run after loading its dimensions."""
    replay = Replay(spark, source_dir)
    replay.refresh(FIRST_RUN, SECOND_RUN)
    replay.load_dimensions(dimensions.get_dimension_loaders(DEFAULT_CALENDAR), LAST_RUN)
    return preview_facts(replay.start(LAST_RUN), replay.sources.at(LAST_RUN))


def retry_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry quarantined lines with the calendar extended a year at each end; return the outcomes."""
    replay = Replay(spark, source_dir)
    replay.refresh(*YEARLY_RUNS)
    extended_calendar = DateRange.of_years(2010, 2015)
    return retry_quarantined(
        replay.start(DAY_AFTER_LAST_RUN), replay.sources, extended_calendar
    )


def backfill_fact_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales facts after the yearly runs and a backfill of all 2013 sales."""
    replay = Replay(spark, source_dir)
    replay.refresh(*YEARLY_RUNS)
    run = replay.start(DAY_AFTER_LAST_RUN)
    backfill_year(run, replay.sources, 2013)
    return facts_by_natural_key(run.warehouse)


def compact_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales facts after four nightly runs, compacting the warehouse before the last."""
    replay = Replay(spark, source_dir)
    replay.refresh(*(datetime(2014, 12, day) for day in (26, 30, 31))).tidy()
    return facts_by_natural_key(replay.refresh(LAST_RUN))


def drill_through_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales for the week around New Year 2014 and for recently changed orders and lines."""
    replay = Replay(spark, source_dir)
    warehouse = replay.refresh(*YEARLY_RUNS)

    def get_recently_changed_keys(history_table: Table) -> DataFrame:
        history_df = replay.sources.history(history_table)
        return filter_after_watermark(
            history_df, COMMITTED_COL, datetime(2014, 12, 29)
        ).select(history_table.key)

    results = {
        "dates": drill.get_sales_by_dates(
            warehouse, DateRange(date(2013, 12, 29), date(2014, 1, 4))
        ),
        "orders": drill.get_sales_by_ids(
            warehouse, "nk_pedido", get_recently_changed_keys(ORDER_HEADERS)
        ),
        "lines": drill.get_sales_by_ids(
            warehouse, "nk_detalhe", get_recently_changed_keys(ORDER_DETAILS)
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS request", "*") for name, df in results.items()
    )


def reset_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each table's row count after a load, after a reset and after a full reload."""
    replay = Replay(spark, source_dir)
    warehouse = replay.refresh(SECOND_RUN)
    before_df = warehouse.table_sizes().selectExpr(
        "table_name", "table_rows AS rows_before"
    )
    warehouse.reset()
    after_reset_df = warehouse.table_sizes().selectExpr(
        "table_name", "table_rows AS rows_after_reset"
    )
    after_reload_df = replay.refresh(LAST_RUN).table_sizes()
    after_reload_df = after_reload_df.withColumnRenamed(
        "table_rows", "rows_after_reload"
    )
    return before_df.join(after_reset_df, "table_name").join(
        after_reload_df, "table_name"
    )


class _SimulatedFailure(Exception):
    """Raised to abort a run deliberately in a failure recovery scenario."""


def _refresh_until_failure(
    replay: Replay, run_ts: datetime, table: Table, publications: int, **options: object
) -> None:
    """Run a refresh that lets ``table`` publish ``publications`` times and fails the next attempt."""
    remaining_publications = iter(range(publications))

    def inject_failure(draft: Draft) -> None:
        if draft.table == table and next(remaining_publications, None) is None:
            raise _SimulatedFailure("stopped by a recovery drill")

    try:
        replay.refresh(
            run_ts, options=LoadOptions(before_publish=inject_failure, **options)
        )
    except LoadError as error:
        if not isinstance(error.__cause__, _SimulatedFailure):
            raise


def resume_after_failed_loader(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the control table after a failed customer dimension load and after the next run."""
    replay = Replay(spark, source_dir)
    replay.refresh(FIRST_RUN)
    _refresh_until_failure(
        replay, SECOND_RUN, schema.DIM_CUSTOMER, publications=0, concurrent=False
    )
    failed_df = replay.warehouse().status().withColumn("phase", lit("failed"))
    resumed_df = replay.refresh(LAST_RUN).status().withColumn("phase", lit("resumed"))
    return failed_df.unionByName(resumed_df).selectExpr(
        "phase",
        "nome_processo",
        "ultimo_registro",
        "registros_inseridos",
        "registros_atualizados",
        "table_rows",
        f"status = '{OK}' AS is_ok",
    )


def resume_interrupted_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales facts when the last yearly run fails after its first batch and is rerun."""
    replay = Replay(spark, source_dir)
    replay.refresh(FIRST_RUN, SECOND_RUN)
    # Batches process the oldest months first, so the batch must be large to include new lines too.
    _refresh_until_failure(
        replay, LAST_RUN, schema.FACT_SALES, publications=1, months_per_batch=30
    )
    return facts_by_natural_key(replay.refresh(LAST_RUN))


def _split_into_two_batches(
    spark: SparkSession, source_dir: str, history_table: Table
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct history rows into those committed by the second yearly run and the rest."""
    sources = Sources.from_parquet(spark, source_dir)
    later_df = filter_after_watermark(
        sources.history(history_table), COMMITTED_COL, SECOND_RUN
    )
    return sources.at(SECOND_RUN).history(history_table).distinct(), later_df.distinct()


def scd2_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load customer account changes as SCD Type 2 versions in two batches, replaying the second."""
    store = TableStore.temporary(spark)
    key = ACCOUNT_HISTORY.key
    earlier_df, later_df = _split_into_two_batches(spark, source_dir, CUSTOMER_ACCOUNTS)
    for changes_df, run_ts in (
        (earlier_df, SECOND_RUN),
        (later_df, LAST_RUN),
        (later_df, LAST_RUN),
    ):
        sort_cols = [MODIFIED_COL, key, COMMITTED_COL]
        identity_cols = [key, COMMITTED_COL]
        apply_versions(
            store, ACCOUNT_HISTORY, changes_df, sort_cols, identity_cols, run_ts.date()
        )
    return store.read(ACCOUNT_HISTORY)


def partial_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all order line changes in two batches, updating only quantity, price and total."""
    store = TableStore.temporary(spark)
    sort_cols = [MODIFIED_COL, MERGED_LINES.key, COMMITTED_COL]
    updatable_cols = ["order_qty", "unit_price", "line_total"]
    for batch_id, changes_df in enumerate(
        _split_into_two_batches(spark, source_dir, ORDER_DETAILS)
    ):
        counts = upsert_changes(
            store,
            MERGED_LINES,
            changes_df,
            sort_cols,
            updatable_cols,
            "updates",
            batch_id=batch_id,
        )
        log.info("%s: %s", MERGED_LINES.name, counts)
    return store.read(MERGED_LINES)


def scd1_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all order header changes in two batches, overwriting every attribute (SCD Type 1)."""
    store = TableStore.temporary(spark)
    key = MERGED_ORDERS.key
    attribute_cols = [field.name for field in MERGED_ORDERS.fields_except("sk", key)]
    sort_cols = [MODIFIED_COL, key, COMMITTED_COL]
    for batch_id, changes_df in enumerate(
        _split_into_two_batches(spark, source_dir, ORDER_HEADERS)
    ):
        upsert_changes(
            store,
            MERGED_ORDERS,
            changes_df,
            sort_cols,
            attribute_cols,
            batch_id=batch_id,
        )
    return store.read(MERGED_ORDERS)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gap-free keys to all order lines by timestamp and id, without a single-task sort."""
    sort_cols = [MODIFIED_COL, ORDER_DETAILS.key]
    lines_df = (
        Sources.from_parquet(spark, source_dir)
        .current(ORDER_DETAILS)
        .select(*sort_cols)
    )
    return with_row_number(lines_df, sort_cols, "sk", Scratch(spark))
