"""Test helpers for building source rows and comparing results against DuckDB."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.order_system import HISTORY_TABLES, LOOKUP_TABLES

SOURCE_TABLES = (*HISTORY_TABLES, *LOOKUP_TABLES)

_DUCKDB_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},4)": pa.decimal128(precision, 4)
        for precision in (5, 10, 19)
    },
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def make_source_row(on="2012-01-01", stamp=None, **columns):
    """Build a source row with commit time ``on`` and modified date ``stamp`` (default: ``on``)."""
    return {"committed_at": on, "modified_date": stamp or on, **columns}


def line(line_id, total, order=1, product=1, quantity=1, **columns):
    ids = {
        "sales_order_detail_id": line_id,
        "sales_order_id": order,
        "product_id": product,
    }
    pricing = {"order_qty": quantity, "unit_price": total, "unit_price_discount": 0}
    return make_source_row(**ids | pricing | {"line_total": total} | columns)


def order(order_id=1, day="2012-01-01", customer=1, **columns):
    return make_source_row(
        sales_order_id=order_id, order_date=day, customer_id=customer, **columns
    )


def product(product_id=1, name="Kettle", cost=0, **columns):
    return make_source_row(
        product_id=product_id, product_name=name, standard_cost=cost, **columns
    )


def make_customer(customer_id=1, **columns):
    return make_source_row(customer_id=customer_id, **columns)


def person(person_id, first="Ana", last="Lima", **columns):
    return make_source_row(
        business_entity_id=person_id, first_name=first, last_name=last, **columns
    )


def make_territory(territory_id, name, **columns):
    return make_source_row(territory_id=territory_id, territory_name=name, **columns)


def _coerce_value(value, sql_type):
    if value is not None and sql_type.startswith("decimal"):
        return Decimal(str(value))
    return (
        at(value) if sql_type == "timestamp_ntz" and isinstance(value, str) else value
    )


def write_rows(path, table, rows):
    """Write dict rows to a single Parquet file, filling omitted columns with nulls."""
    assert all(set(row) <= set(table.columns) for row in rows)
    columns = {
        field.name: pa.array(
            [_coerce_value(row.get(field.name), field.type) for row in rows],
            _ARROW_TYPES[field.type],
        )
        for field in table.fields
    }
    pq.write_table(pa.table(columns), path)


def write_source_tables(source_dir, rows_by_table):
    """Write all twelve source tables as Parquet and return the directory path."""
    assert set(rows_by_table) <= {table.name for table in SOURCE_TABLES}
    for table in SOURCE_TABLES:
        write_rows(
            source_dir / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(source_dir)


def count_written_rows(store, table):
    """Count all rows ever written for a table, including its retired keys."""
    files = Path(store.location.removeprefix("file:")).glob(
        f"{table.name}*/**/*.parquet"
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def connect_duckdb(source_dir):
    """Return a DuckDB connection with a view for each source table."""
    # Use one thread: under load, multithreaded DuckDB occasionally gives different results here.
    connection = duckdb.connect(config={"threads": 1})
    for table in SOURCE_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{source_dir}/{table.name}.parquet'"
        )
    return connection


def values(df, *columns):
    """Collect the given columns (default: all) as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def has_same_rows(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` tuples in any order, and return True."""
    actual_counts = Counter(values(df))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"extra {list(actual_counts - expected_counts)[:3]}, missing {list(expected_counts - actual_counts)[:3]}"
    return True


def matches_sql(df, sql, source_dir):
    """Assert that ``df`` has the schema and rows that ``sql`` yields in DuckDB, and return True."""
    with connect_duckdb(source_dir) as connection:
        result = connection.sql(sql)
        duckdb_types = (str(sql_type).lower() for sql_type in result.types)
        expected_dtypes = zip(
            result.columns,
            (_DUCKDB_TYPES.get(name, name) for name in duckdb_types),
            strict=True,
        )
        assert df.dtypes == list(expected_dtypes)
        return has_same_rows(df, result.fetchall())


def get_final_plan(df, capsys):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]
