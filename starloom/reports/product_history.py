"""Point-in-time price and cost reports, which the product dimension cannot support.

All dimension versions start on the product's first day of sale, and facts store the cost as of
their load date. These reports read the source commit history instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, first, isnull, last, max_by, min_by, struct

from starloom.functions.dates import DateRange
from starloom.functions.money import percent, sum_amounts
from starloom.operators.ordering import (
    assign_range_ids,
    with_running_sums,
    with_lag_lead,
)
from starloom.sources.order_system import COMMITTED_COL, PRODUCTS, Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.extracts import (
    DEFAULT_CALENDAR,
    extract_product,
    get_valid_sales,
)

TRACKED_COLUMNS = ("list_price", "standard_cost", "product_subcategory_id")


def build_validity_periods(
    sources: Sources, tracked_cols: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Build contiguous periods per product during which none of the ``tracked_cols`` changed.

    ``valid_to`` is exclusive and null for the current period. Reverting to earlier values starts
    a new period.
    """
    keys = ["nk_produto"]
    versions = sources.history(PRODUCTS).selectExpr(
        "product_id AS nk_produto",
        COMMITTED_COL,
        f"struct({', '.join(tracked_cols)}) AS terms",
    )
    partitioned = assign_range_ids(
        versions.distinct(), [*keys, COMMITTED_COL], Scratch(sources.spark)
    )
    lagged = with_lag_lead(
        partitioned,
        keys,
        COMMITTED_COL,
        previous={"terms_before": "terms"},
        following={"ended_at": COMMITTED_COL},
    )
    is_period_start = "int(terms IS DISTINCT FROM terms_before)"
    numbered = with_running_sums(
        lagged, keys, [COMMITTED_COL], {"period_no": is_period_start}
    )
    periods = numbered.groupBy(*keys, "period_no", "terms").agg(
        expr(f"min({COMMITTED_COL}) AS valid_from"),
        expr(f"max_by(ended_at, {COMMITTED_COL}) AS valid_to"),
        expr("count(*) AS state_count"),
    )
    return periods.selectExpr(
        *keys,
        "int(period_no) AS period_no",
        "terms.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS registro_atual",
        "state_count",
    )


def _with_cost_as_of_sale(daily_sales: DataFrame, sources: Sources) -> DataFrame:
    """As-of join the latest cost committed by each sale date, falling back to the earliest cost.

    Both sides have one row per product and day, which bounds the window size even for hot keys.
    """
    versions_by_day = sources.history(PRODUCTS).groupBy(
        expr("product_id AS nk_produto"), expr(f"CAST({COMMITTED_COL} AS date) AS day")
    )
    daily_costs = versions_by_day.agg(
        struct(
            min_by("standard_cost", COMMITTED_COL).alias("opening"),
            max_by("standard_cost", COMMITTED_COL).alias("closing"),
        ).alias("costs")
    )
    product_window = Window.partitionBy("nk_produto").orderBy("day", isnull("costs"))
    running_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    events = daily_sales.unionByName(daily_costs, allowMissingColumns=True).withColumns(
        {
            "in_force": last("costs", ignorenulls=True).over(running_window),
            "earliest": first("costs", ignorenulls=True).over(full_window),
        }
    )
    historic_cost = expr("if(in_force IS NULL, earliest.opening, in_force.closing)")
    return events.where("costs IS NULL").withColumn("historic_cost", historic_cost)


def margin_at_sale_date(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute yearly category margins using both current costs and costs as of the sale date."""
    sales = get_valid_sales(sources, calendar).groupBy(
        "nk_produto", expr("data_venda AS day")
    )
    daily_sales = sales.agg(
        expr("sum(quantidade) AS units"),
        sum_amounts("receita_liquida").alias("revenue"),
    )
    sales_with_cost = _with_cost_as_of_sale(daily_sales, sources).join(
        extract_product(sources), "nk_produto"
    )
    category_totals = sales_with_cost.groupBy(
        expr("year(day) AS ano"), "categoria"
    ).agg(
        sum_amounts("revenue").alias("receita_total"),
        sum_amounts("revenue - units * custo_padrao").alias("current_profit"),
        sum_amounts("revenue - units * historic_cost").alias("historic_profit"),
    )
    return category_totals.withColumns(
        {
            "current_margin_pct": percent("current_profit", "receita_total"),
            "historic_margin_pct": percent("historic_profit", "receita_total"),
        }
    )
