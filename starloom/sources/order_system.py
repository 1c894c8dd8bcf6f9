"""Order system source tables: nine change history tables and three lookup tables.

A history table holds every committed version of each row. ``modified_date`` is the modification
timestamp written by the application and ``committed_at`` is when the version became visible.
Rows with the same key and ``committed_at`` are exact duplicates.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import sql_literal
from starloom.functions.money import MONEY_TYPE
from starloom.operators.bundles import should_bundle, find_duplicate_keys_bundled
from starloom.operators.changes import (
    deduplicate_keys,
    get_latest_per_key,
    find_duplicate_ids,
)
from starloom.sources.tables import Table, fields

MODIFIED_COL = "modified_date"
COMMITTED_COL = "committed_at"

# A loader's watermark before its first load.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def _history_table(name: str, **columns: str) -> Table:
    timestamp_cols = {MODIFIED_COL: "timestamp_ntz", COMMITTED_COL: "timestamp_ntz"}
    return Table(name, fields(**columns, **timestamp_cols), key=next(iter(columns)))


ORDER_DETAILS = _history_table(
    "order_details",
    sales_order_detail_id="bigint",
    sales_order_id="bigint",
    product_id="bigint",
    special_offer_id="bigint",
    order_qty="int",
    unit_price=MONEY_TYPE,
    unit_price_discount=MONEY_TYPE,
    line_total=MONEY_TYPE,
)
ORDER_HEADERS = _history_table(
    "order_headers",
    sales_order_id="bigint",
    order_date="timestamp_ntz",
    customer_id="bigint",
    sales_person_id="bigint",
    territory_id="bigint",
    sub_total=MONEY_TYPE,
    tax_amt=MONEY_TYPE,
    freight=MONEY_TYPE,
)
PRODUCTS = _history_table(
    "products",
    product_id="bigint",
    product_name="string",
    product_number="string",
    color="string",
    product_size="string",
    weight="decimal(10,4)",
    list_price=MONEY_TYPE,
    standard_cost=MONEY_TYPE,
    product_class="string",
    product_line="string",
    product_subcategory_id="bigint",
    sell_start_date="timestamp_ntz",
    sell_end_date="timestamp_ntz",
)
CUSTOMER_ACCOUNTS = _history_table(
    "customer_accounts",
    customer_id="bigint",
    person_id="bigint",
    store_id="bigint",
    territory_id="bigint",
)
PERSONS = _history_table(
    "persons", business_entity_id="bigint", first_name="string", last_name="string"
)
STORES = _history_table("stores", business_entity_id="bigint", store_name="string")
SALESPEOPLE = _history_table(
    "salespeople",
    business_entity_id="bigint",
    territory_id="bigint",
    sales_quota=MONEY_TYPE,
    bonus=MONEY_TYPE,
    commission_pct="decimal(5,4)",
    is_employee="boolean",
    job_title="string",
)
TERRITORIES = _history_table(
    "territories",
    territory_id="bigint",
    territory_name="string",
    country_region_code="string",
    territory_group="string",
)
SPECIAL_OFFERS = _history_table(
    "special_offers",
    special_offer_id="bigint",
    description="string",
    discount_pct="decimal(5,4)",
    offer_type="string",
    category="string",
    min_qty="int",
    max_qty="int",
    start_date="timestamp_ntz",
    end_date="timestamp_ntz",
)
SUBCATEGORIES = Table(
    "subcategories",
    fields(
        product_subcategory_id="bigint",
        subcategory_name="string",
        product_category_id="bigint",
        category_name="string",
    ),
    key="product_subcategory_id",
)
PERSON_CONTACTS = Table(
    "person_contacts",
    fields(business_entity_id="bigint", kind="string", contact="string"),
)
ENTITY_ADDRESSES = Table(
    "entity_addresses",
    fields(
        business_entity_id="bigint",
        address_id="bigint",
        city="string",
        postal_code="string",
        state_name="string",
    ),
)

HISTORY_TABLES = (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    CUSTOMER_ACCOUNTS,
    PERSONS,
    STORES,
    SALESPEOPLE,
    TERRITORIES,
    SPECIAL_OFFERS,
)
LOOKUP_TABLES = (SUBCATEGORIES, PERSON_CONTACTS, ENTITY_ADDRESSES)


@dataclass(frozen=True)
class Sources:
    """A point-in-time view of the order system as of ``moment``, or its latest commit if None.

    A source that changes during a read may return only some of the rows modified after
    ``complete_until``, so watermarks must not advance past it. ``line_count`` is the number of
    order line versions, set by :meth:`measured`; it affects query plans but not results.
    """

    spark: SparkSession
    scan: Callable[[Table], DataFrame]
    moment: datetime | None = None
    complete_until: datetime = datetime.max
    line_count: int = 0

    @classmethod
    def from_parquet(cls, spark: SparkSession, location: str) -> "Sources":
        """Read each table from ``<location>/<name>.parquet``, with its declared schema."""

        @cache
        def scan(table: Table) -> DataFrame:
            return spark.read.schema(table.ddl).parquet(
                f"{location}/{table.name}.parquet"
            )

        return cls(spark, scan)

    def at(self, as_of: datetime | None) -> "Sources":
        """Return a view of these sources as of the given timestamp."""
        return replace(self, moment=as_of)

    def with_rows(self, overrides: dict[Table, DataFrame]) -> "Sources":
        """Return a copy that reads the tables in ``overrides`` from the given DataFrames."""
        return replace(
            self,
            scan=lambda table: (
                overrides[table] if table in overrides else self.scan(table)
            ),
        )

    def measured(self, line_count: int | None = None) -> "Sources":
        """Return a copy with ``line_count`` set, running a count if it is not provided."""
        count = (
            self.history(ORDER_DETAILS).count() if line_count is None else line_count
        )
        return replace(self, line_count=count)

    @property
    def is_bulk(self) -> bool:
        """Whether the known line count is large enough to justify extra jobs to reduce shuffle."""
        return should_bundle(self.line_count)

    def history(self, table: Table) -> DataFrame:
        """Return all raw rows of the table visible at ``moment``, including duplicates."""
        df = self.scan(table)
        if self.moment is None or table not in HISTORY_TABLES:
            return df
        return df.where(f"{COMMITTED_COL} <= {sql_literal(self.moment)}")

    def repeated(self, table: Table) -> DataFrame:
        """Return the keys of orders or order lines that have more than one visible row."""
        if self.is_bulk:
            return find_duplicate_keys_bundled(
                self.history(table), table.key, self.line_count
            )
        return find_duplicate_ids(self.history(table), table.key)

    def current(self, table: Table) -> DataFrame:
        """Return the latest visible version of each row, deduplicated."""
        df = self.history(table)
        if self.is_bulk and table in (ORDER_DETAILS, ORDER_HEADERS):
            return deduplicate_keys(df, table.key, COMMITTED_COL, self.repeated(table))
        if table in HISTORY_TABLES:
            return get_latest_per_key(df, table.key, COMMITTED_COL)
        return df if table.key else df.distinct()
