"""Generate edge-case source tables that satisfy only the order system's guaranteed constraints.

All values, including contact details, are synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from starloom.sources.order_system import (
    COMMITTED_COL,
    PERSON_CONTACTS,
    MODIFIED_COL,
    SUBCATEGORIES,
)
from tests.support import SOURCE_TABLES

# Approximate cardinality of each ID column.
ID_COUNTS = {
    "sales_order_detail_id": 900,
    "sales_order_id": 160,
    "product_id": 14,
    "customer_id": 40,
    "business_entity_id": 40,
    "person_id": 42,
    "store_id": 42,
    "sales_person_id": 42,
    "territory_id": 6,
    "special_offer_id": 6,
    "product_subcategory_id": 6,
    "product_category_id": 3,
    "address_id": 12,
}
EXTREME_IDS = [0, -5, 2**63 - 1, 1 - 2**63]
NON_NULL_COLUMNS = {
    *("sales_order_id", "order_qty", "unit_price", "unit_price_discount", "line_total"),
    *(
        "product_name",
        "territory_name",
        "is_employee",
        "kind",
        "address_id",
        MODIFIED_COL,
        COMMITTED_COL,
    ),
}

# Pipeline run timestamps, plus local times that DST skips or repeats in some time zones.
EDGE_CASE_TIMESTAMPS = [
    *(datetime(year, 1, 1) for year in (2013, 2014, 2015)),
    datetime(2014, 1, 1, microsecond=1),
    datetime(2014, 12, 15),
    datetime(2012, 3, 11, 2, 30),
    datetime(2012, 10, 21, 0, 30),
    datetime(2012, 11, 4, 1, 30),
]
EDGE_CASE_STRINGS = [
    "",
    "a",
    "A",
    "a ",
    "\ta",
    "é",
    "é",
    "￿",
    "\U0001f600" * 11,
    "q'\"\n",
]
EDGE_CASE_STRINGS += ["x" * 101, "y" * 300, "Sem Categoria", "+999 0000-0000"]
EDGE_CASE_AMOUNTS = [
    "0",
    "0.0001",
    "-0.0001",
    "0.005",
    "3",
    "33.3333",
    "100",
    "-100",
    "12345.6789",
] * 6
EDGE_CASE_AMOUNTS += ["999999999999999.9999", "-999999999999999.9999"]
VALUE_CHOICES = {
    "string": EDGE_CASE_STRINGS,
    "boolean": [True, True, True, False],
    "int": [0, -1, 1, 1, 2, 3, 5, 100],
    "decimal(5,4)": ["0", "0.05", "0.1", "9.9999"],
    "decimal(10,4)": ["1.5"],
    "decimal(19,4)": EDGE_CASE_AMOUNTS,
    "unit_price_discount": ["0", "0", "0.05", "0.1"],
    "kind": ["email", "phone", "email", "phone", "fax"],
    "contact": EDGE_CASE_STRINGS * 4
    + [f"{c}{n}{pad}" for c in "cC" for n in range(60) for pad in ("", " ")],
}


def _random_timestamp(rng):
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    return datetime(2010, 6, 1) + timedelta(days=rng.uniform(0, 1680))


def _random_value(rng, field, is_key):
    if not is_key and field.name not in NON_NULL_COLUMNS and rng.random() < 0.1:
        return None
    if field.name in ID_COUNTS:
        return rng.choice(
            [*EXTREME_IDS, *range(1, ID_COUNTS[field.name] + (not is_key))]
        )
    if field.type == "timestamp_ntz":
        return _random_timestamp(rng)
    return rng.choice(VALUE_CHOICES.get(field.name) or VALUE_CHOICES[field.type])


def _generate_rows(rng, table):
    key_column, rows_by_key = table.columns[0], {}
    for row_index in range(ID_COUNTS[key_column] * 5 // 2):
        row = {
            field.name: _random_value(rng, field, field.name == key_column)
            for field in table.fields
        }
        if COMMITTED_COL in row:
            lag_seconds = rng.choice(
                [0, 0, 0, 1, -0.5, 86_400, 86_400.000001, 40_000_000]
            )
            row[MODIFIED_COL] = row[COMMITTED_COL] - timedelta(seconds=lag_seconds)
            if rng.random() < 0.02:
                row[MODIFIED_COL] = datetime(1900, 1, 1)
        dedup_key = (row[key_column], row.get(COMMITTED_COL), row.get("address_id"))
        rows_by_key[row_index if table == PERSON_CONTACTS else dedup_key] = row
    distinct_rows = list(rows_by_key.values())
    duplicates = (
        []
        if table == SUBCATEGORIES
        else rng.sample(distinct_rows, len(distinct_rows) // 5)
    )
    return distinct_rows + duplicates


def generate_edge_case_tables(seed=7):
    rng = Random(seed)
    return {table.name: _generate_rows(rng, table) for table in SOURCE_TABLES}
