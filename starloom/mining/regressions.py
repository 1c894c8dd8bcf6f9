"""Per-group least-squares regressions, computed with plain aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starloom.functions.dates import DateRange
from starloom.functions.money import sum_amounts_or_zero
from starloom.sources.order_system import Sources
from starloom.warehouse.extracts import (
    DEFAULT_CALENDAR,
    get_sales_with_category,
    extract_territory,
)

QUARTERS = (1, 2, 3, 4)


def fit_discount_response(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Fit a linear regression of units per sale on discount, per category and customer type.

    Returns are excluded. The fit is null where the discount is constant, and ``r_squared`` is
    null where the units are constant.
    """
    sales = get_sales_with_category(sources, calendar).where("quantidade > 0")
    points = sales.withColumns(
        {"x": expr("double(desconto_unitario)"), "y": col("quantidade")}
    )
    group_stats = points.groupBy("categoria", "tipo_cliente").agg(
        expr("count(*) AS line_count"),
        expr("min(x) < max(x) AS x_varies"),
        expr("min(y) < max(y) AS y_varies"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
        expr("var_pop(x) AS variance_x"),
        expr("var_pop(y) AS variance_y"),
        expr("covar_pop(x, y) AS covariance"),
    )
    slope = expr(
        "CASE WHEN x_varies THEN if(y_varies, covariance / variance_x, 0D) END"
    )
    return group_stats.withColumn("slope", slope).selectExpr(
        "categoria",
        "tipo_cliente",
        "line_count",
        "mean_y - slope * mean_x AS intercept",
        "slope",
        "CASE WHEN y_varies THEN slope * covariance / variance_y END AS r_squared",
    )


def forecast_seasonal_revenue(
    sources: Sources, first_year: int, last_year: int
) -> DataFrame:
    """Forecast next year's revenue per quarter, territory and category.

    Each series is modelled as a seasonal level for each quarter plus a linear quarterly ``trend``.
    Over whole years the fit reduces to a weighted sum of the sales, so quarters without sales
    need no rows, and the sums remain exact decimals until the final division.
    """
    num_years = last_year - first_year + 1
    if num_years < 2:
        raise ValueError("a trend needs at least two years")
    sales = get_sales_with_category(sources, DateRange.of_years(first_year, last_year))
    series_cols = ["nk_territorio", "categoria"]
    # The year's offset from the midpoint of the range, doubled so that it is an integer.
    year_offset = f"(2 * year(data_venda) - {first_year + last_year})"
    revenue_sums = sales.groupBy(*series_cols).agg(
        expr(f"sum({year_offset} * receita_liquida) AS weighted"),
        *(
            sum_amounts_or_zero("receita_liquida", f"quarter(data_venda) = {q}").alias(
                f"q{q}"
            )
            for q in QUARTERS
        ),
    )
    matched_sums = revenue_sums.join(
        extract_territory(sources).select("nk_territorio"), "nk_territorio"
    )

    sum_squared_offsets = num_years * (num_years**2 - 1) // 3
    divisor = 8 * sum_squared_offsets
    quarters_ahead = 2 * (num_years + 1)
    stack_args = ", ".join(f"{q}, q{q}" for q in QUARTERS)
    quarterly_revenue = matched_sums.selectExpr(
        *series_cols, "weighted", f"stack(4, {stack_args}) AS (trimestre, revenue)"
    )
    scaled_forecast = f"revenue * {divisor} + weighted * {quarters_ahead * num_years}"
    return quarterly_revenue.selectExpr(
        *series_cols,
        "trimestre",
        f"double({scaled_forecast}) / {divisor * num_years} AS forecast",
        f"double(weighted) / {divisor} AS trend",
    )
