"""Extracts that map the order system's normalised tables to the warehouse schema.

Each ``extract_*`` function returns the rows modified strictly after the watermark ``mark``, or
all rows if it is None. A row joined from several history tables takes the latest of their
modification timestamps. Strings are never trimmed, truncated or case-converted.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, explode, expr, greatest, lit

from starloom.functions.dates import DateRange, calendar_attributes
from starloom.functions.labels import customer_type, full_name
from starloom.functions.measures import line_measures, prorated_charges
from starloom.functions.money import sum_amounts
from starloom.operators.bundles import lookup_in_bundles
from starloom.operators.changes import filter_after_watermark
from starloom.operators.checks import conform_to_schema
from starloom.operators.joins import (
    LookupFn,
    lookup,
    lookup_by_id,
    skew_safe_left_join,
    with_matched_key,
)
from starloom.sources.narrowing import (
    filter_to_changed_customers,
    filter_to_changed_keys,
)
from starloom.sources.order_system import (
    COMMITTED_COL,
    CUSTOMER_ACCOUNTS,
    ENTITY_ADDRESSES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PERSON_CONTACTS,
    PERSONS,
    PRODUCTS,
    SALESPEOPLE,
    SPECIAL_OFFERS,
    MODIFIED_COL,
    STORES,
    SUBCATEGORIES,
    TERRITORIES,
    Sources,
)
from starloom.warehouse.schema import SALES_LINES

DEFAULT_CALENDAR = DateRange(date(2011, 1, 1), date(2014, 12, 31))
# Order dates outside this range are treated as data entry errors and do not extend the calendar.
VALID_DATE_RANGE = DateRange.of_years(1900, 2099)

# Placeholder labels for missing values.
NOT_AVAILABLE = "N/A"
NO_SUBCATEGORY = "Sem Subcategoria"
NO_CATEGORY = "Sem Categoria"
UNKNOWN_CUSTOMER = "Desconhecido"


def get_order_year_range(
    sources: Sources, date_range: DateRange = VALID_DATE_RANGE
) -> DateRange:
    """Return the smallest range of whole years that covers every order within ``date_range``."""
    orders = get_current_orders(sources).where(date_range.holds("data_venda"))
    min_year, max_year = orders.selectExpr(
        "min(year(data_venda))", "max(year(data_venda))"
    ).first()
    return (
        DateRange.of_years(min_year, max_year)
        if min_year
        else DateRange(date.max, date.min)
    )


def build_calendar(spark: SparkSession, calendar: DateRange) -> DataFrame:
    """Build one row per date (``data_completa``) with its calendar attributes."""
    days = (
        spark.range(1, numPartitions=1)
        .select(explode(calendar.days()))
        .toDF("data_completa")
    )
    return days.withColumns(calendar_attributes("data_completa"))


def extract_territory(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Extract one row per territory."""
    return filter_after_watermark(
        sources.current(TERRITORIES), MODIFIED_COL, mark
    ).selectExpr(
        "territory_id AS nk_territorio",
        "territory_name AS nome_territorio",
        "country_region_code AS pais",
        "territory_group AS grupo",
        MODIFIED_COL,
    )


def extract_promotion(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Extract one row per special offer."""
    return filter_after_watermark(
        sources.current(SPECIAL_OFFERS), MODIFIED_COL, mark
    ).selectExpr(
        "special_offer_id AS nk_promocao",
        "description AS descricao",
        "offer_type AS tipo_desconto",
        "category AS categoria",
        "discount_pct AS percentual_desconto",
        "min_qty AS quantidade_min",
        "max_qty AS quantidade_max",
        "start_date AS data_inicio",
        "end_date AS data_fim",
        MODIFIED_COL,
    )


def with_category(products: DataFrame, sources: Sources) -> DataFrame:
    """Add ``subcategoria`` and ``categoria`` to source product rows."""
    joined = lookup(products, sources.current(SUBCATEGORIES), "product_subcategory_id")
    return joined.withColumns(
        {
            "subcategoria": coalesce("subcategory_name", lit(NO_SUBCATEGORY)),
            "categoria": coalesce("category_name", lit(NO_CATEGORY)),
        }
    )


def extract_product(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Extract one row per product, with its subcategory and category."""
    products = filter_to_changed_keys(sources, mark, PRODUCTS).current(PRODUCTS)
    return with_category(
        filter_after_watermark(products, MODIFIED_COL, mark), sources
    ).selectExpr(
        "product_id AS nk_produto",
        "product_name AS nome_produto",
        "product_number AS numero_produto",
        f"coalesce(color, '{NOT_AVAILABLE}') AS cor",
        f"coalesce(product_size, '{NOT_AVAILABLE}') AS tamanho",
        "weight AS peso",
        "list_price AS preco_lista",
        "standard_cost AS custo_padrao",
        "subcategoria",
        "categoria",
        f"coalesce(product_class, '{NOT_AVAILABLE}') AS classe",
        f"coalesce(product_line, '{NOT_AVAILABLE}') AS linha_produto",
        "sell_start_date AS data_inicio",
        "sell_end_date AS data_fim",
        MODIFIED_COL,
    )


def _get_person_names(sources: Sources) -> DataFrame:
    persons = sources.current(PERSONS).withColumn(
        "person_name", full_name("first_name", "last_name")
    )
    return persons.selectExpr(
        "business_entity_id AS person_id",
        "person_name",
        f"{MODIFIED_COL} AS person_stamp",
    )


def _with_territory(df: DataFrame, sources: Sources) -> DataFrame:
    territories = extract_territory(sources).selectExpr(
        "nk_territorio AS territory_id",
        "nome_territorio AS territorio",
        "grupo AS regiao",
        "pais",
    )
    return lookup(df, territories, "territory_id")


def _build_customer_profiles(
    accounts: DataFrame,
    persons: DataFrame,
    sources: Sources,
    mark: datetime | None,
    *extra_cols: str,
) -> DataFrame:
    stores = sources.current(STORES).selectExpr(
        "business_entity_id AS store_id", "store_name", f"{MODIFIED_COL} AS store_stamp"
    )
    accounts = lookup(
        lookup(accounts, persons, "person_id"), stores, "store_id"
    ).withColumns(
        {
            MODIFIED_COL: greatest(MODIFIED_COL, "person_stamp", "store_stamp"),
            "tipo_cliente": customer_type("person_id"),
        }
    )
    return _with_territory(
        filter_after_watermark(accounts, MODIFIED_COL, mark), sources
    ).selectExpr(
        "customer_id AS nk_cliente",
        f"coalesce(person_name, store_name, '{UNKNOWN_CUSTOMER}') AS nome_completo",
        "tipo_cliente",
        "coalesce(store_name, '') AS nome_loja",
        "territorio",
        "regiao",
        "pais",
        MODIFIED_COL,
        *extra_cols,
    )


def customer_profiles(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Return one row per customer, with only the single-valued attributes."""
    sources = filter_to_changed_customers(sources, mark)
    return _build_customer_profiles(
        sources.current(CUSTOMER_ACCOUNTS), _get_person_names(sources), sources, mark
    )


def extract_customer(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Extract one row per customer and combination of email, phone and address.

    Addresses are joined on customer ID = business entity ID, which can match another entity's
    address; :func:`starloom.audits.customers.resolve_owner_addresses` shows where this happens.
    """
    sources = filter_to_changed_customers(sources, mark)
    contacts = sources.history(PERSON_CONTACTS).withColumnRenamed(
        "business_entity_id", "person_id"
    )
    emails = contacts.where("kind = 'email'").selectExpr(
        "person_id", "contact AS email"
    )
    phones = contacts.where("kind = 'phone'").selectExpr(
        "person_id", "contact AS telefone"
    )
    addresses = sources.history(ENTITY_ADDRESSES).withColumnRenamed(
        "business_entity_id", "customer_id"
    )

    persons = with_matched_key(
        _get_person_names(sources), emails, "person_id", "mailed"
    )
    persons = with_matched_key(persons, phones, "person_id", "phoned")
    accounts = with_matched_key(
        sources.current(CUSTOMER_ACCOUNTS), addresses, "customer_id", "housed"
    )
    customers = _build_customer_profiles(
        accounts, persons, sources, mark, "mailed", "phoned", "housed"
    )
    customers = skew_safe_left_join(customers, emails.distinct(), "person_id", "mailed")
    customers = skew_safe_left_join(customers, phones.distinct(), "person_id", "phoned")
    return skew_safe_left_join(
        customers, addresses.distinct(), "customer_id", "housed"
    ).selectExpr(
        "nk_cliente",
        "nome_completo",
        "tipo_cliente",
        "nome_loja",
        "email",
        "telefone",
        "territorio",
        "regiao",
        "pais",
        "coalesce(state_name, '') AS estado",
        "city AS cidade",
        "postal_code AS cep",
        MODIFIED_COL,
    )


def extract_salesperson(sources: Sources, mark: datetime | None = None) -> DataFrame:
    """Extract one row per salesperson who has both an employee and a person record."""
    sources = filter_to_changed_keys(sources, mark, SALESPEOPLE, PERSONS)
    employees = sources.current(SALESPEOPLE).where("is_employee")
    employees = employees.withColumnRenamed("business_entity_id", "person_id")
    joined = employees.join(_get_person_names(sources), "person_id")
    changed = filter_after_watermark(
        joined.withColumn(MODIFIED_COL, greatest(MODIFIED_COL, "person_stamp")),
        MODIFIED_COL,
        mark,
    )
    return _with_territory(changed, sources).selectExpr(
        "person_id AS nk_vendedor",
        "person_name AS nome_completo",
        "job_title AS cargo",
        "territorio",
        "regiao",
        "pais",
        "sales_quota AS cota_anual",
        "bonus AS bonus_ytd",
        "commission_pct AS comissao_pct",
        MODIFIED_COL,
    )


def rename_line_columns(details: DataFrame) -> DataFrame:
    """Map source order-line columns to their warehouse names."""
    return details.selectExpr(
        "sales_order_id AS nk_pedido",
        "sales_order_detail_id AS nk_detalhe",
        "product_id AS nk_produto",
        "special_offer_id AS nk_promocao",
        "order_qty AS quantidade",
        "unit_price AS preco_unitario",
        "unit_price_discount AS desconto_unitario",
        "line_total AS receita_liquida",
        f"{MODIFIED_COL} AS line_stamp",
        COMMITTED_COL,
    )


def rename_order_columns(headers: DataFrame) -> DataFrame:
    """Map source order-header columns to their warehouse names."""
    return headers.selectExpr(
        "sales_order_id AS nk_pedido",
        "CAST(order_date AS date) AS data_venda",
        "customer_id AS nk_cliente",
        "sales_person_id AS nk_vendedor",
        "territory_id AS nk_territorio",
        "sub_total",
        "tax_amt",
        "freight",
        f"{MODIFIED_COL} AS order_stamp",
        f"{COMMITTED_COL} AS order_committed_at",
    )


def current_lines(sources: Sources) -> DataFrame:
    """Return the latest visible version of each order line."""
    return rename_line_columns(sources.current(ORDER_DETAILS))


def get_current_orders(sources: Sources) -> DataFrame:
    """Return the latest visible version of each order."""
    return rename_order_columns(sources.current(ORDER_HEADERS))


def get_current_costs(sources: Sources) -> DataFrame:
    """Return the latest visible unit cost of each product."""
    products = sources.current(PRODUCTS)
    return products.selectExpr(
        "product_id AS nk_produto", "standard_cost AS custo_padrao"
    )


def choose_order_lookup(sources: Sources) -> LookupFn:
    """Choose the strategy for joining this source's order lines to their headers."""
    if not sources.is_bulk:
        return lookup
    line_keys, header_keys = (
        sources.history(table).select(ORDER_HEADERS.key)
        for table in (ORDER_DETAILS, ORDER_HEADERS)
    )
    return partial(lookup_in_bundles, keys=line_keys.union(header_keys))


def compute_line_measures(
    lines: DataFrame,
    orders: DataFrame,
    costs: DataFrame,
    how: str = "inner",
    find_cost: LookupFn = lookup,
    find_order: LookupFn = lookup,
) -> DataFrame:
    """Join lines to their order and their product's cost, and derive all measures.

    A line's modification timestamp is the later of its own and its order's. With ``how="left"``,
    lines without a matching order or product are retained.
    """
    joined = find_cost(
        find_order(lines, orders, "nk_pedido", how), costs, "nk_produto", how
    )
    timestamp_cols = {MODIFIED_COL: greatest("line_stamp", "order_stamp")}
    return joined.withColumns(timestamp_cols | line_measures() | prorated_charges())


def extract_lines_with_measures(
    sources: Sources, mark: datetime | None = None, find_cost: LookupFn = lookup
) -> DataFrame:
    """Extract the :func:`extract_sales` lines with all source columns and unbounded measures."""
    orders = get_current_orders(sources)
    costs = get_current_costs(sources)
    lines = compute_line_measures(
        current_lines(sources),
        orders,
        costs,
        find_cost=find_cost,
        find_order=choose_order_lookup(sources),
    )
    return filter_after_watermark(lines, MODIFIED_COL, mark)


def extract_sales(
    sources: Sources, mark: datetime | None = None, find_cost: LookupFn = lookup
) -> DataFrame:
    """Extract one row per order line whose order and product exist, with its measures."""
    return conform_to_schema(
        extract_lines_with_measures(sources, mark, find_cost), SALES_LINES
    )


def get_customer_types(sources: Sources) -> DataFrame:
    """Return the ID and type of every customer."""
    accounts = sources.current(CUSTOMER_ACCOUNTS).select(
        "customer_id", customer_type("person_id")
    )
    return accounts.toDF("nk_cliente", "tipo_cliente")


def _choose_id_lookup(sources: Sources) -> LookupFn:
    """Choose the join strategy for lookups by ID.

    Sizing a table for broadcast only pays off when it avoids shuffling many lines or orders.
    """
    return lookup_by_id if sources.is_bulk else lookup


def get_valid_orders(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the orders dated within ``calendar`` whose customer exists, with the customer type."""
    orders = get_current_orders(sources).where(calendar.holds("data_venda"))
    return _choose_id_lookup(sources)(
        orders, get_customer_types(sources), "nk_cliente", "inner"
    )


def get_valid_sales(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the lines a full load would accept, for reports that read the sources directly."""
    return compute_line_measures(
        current_lines(sources),
        get_valid_orders(sources, calendar),
        get_current_costs(sources),
        find_cost=_choose_id_lookup(sources),
        find_order=choose_order_lookup(sources),
    )


def get_sales_with_category(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the :func:`get_valid_sales` lines with each product's ``categoria``."""
    products = extract_product(sources).selectExpr(
        "nk_produto", "custo_padrao", "categoria"
    )
    return compute_line_measures(
        current_lines(sources), get_valid_orders(sources, calendar), products
    )


def aggregate_lines_by_order(sources: Sources) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``order_value`` per order.

    Lines without a matching product are excluded.
    """
    lines = lookup(
        current_lines(sources), get_current_costs(sources), "nk_produto", "left_semi"
    )
    return lines.groupBy("nk_pedido").agg(
        expr("count(*) AS line_count"),
        expr("sum(quantidade) AS units"),
        sum_amounts("receita_liquida").alias("order_value"),
    )


def get_order_values(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return :func:`get_valid_sales` aggregated to order grain.

    Lines are aggregated first, then joined to orders while both sides are partitioned by order ID.
    """
    orders = get_current_orders(sources).where(calendar.holds("data_venda"))
    order_totals = aggregate_lines_by_order(sources).join(orders, "nk_pedido")
    return lookup(order_totals, get_customer_types(sources), "nk_cliente", "inner")
