"""Customer dimension audits: join fan-out, mismatched addresses, and stale or missing records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators.joins import lookup
from starloom.sources.order_system import (
    INITIAL_WATERMARK,
    CUSTOMER_ACCOUNTS,
    ENTITY_ADDRESSES,
    PERSON_CONTACTS,
    PERSONS,
    Sources,
)
from starloom.warehouse.extracts import customer_profiles
from starloom.warehouse.schema import DIM_CUSTOMER
from starloom.warehouse.star import StarSchema, get_current_rows

# Attributes that have the same value across all of a customer's rows.
PROFILE_COLUMNS = (
    "nome_completo",
    "tipo_cliente",
    "nome_loja",
    "territorio",
    "regiao",
    "pais",
)


def find_customer_fanout(sources: Sources) -> DataFrame:
    """Find customers whose email, phone and address joins fan out to multiple rows per load.

    ``copies`` is computed from counts, so the Cartesian product is never materialized.
    """
    contact_counts = sources.current(PERSON_CONTACTS).groupBy("business_entity_id")
    contact_counts = contact_counts.agg(
        expr("count_if(kind = 'email') AS emails"),
        expr("count_if(kind = 'phone') AS phones"),
    )
    persons_df = sources.current(PERSONS).select("business_entity_id")
    contact_counts = contact_counts.join(persons_df, "business_entity_id").toDF(
        "person_id", "emails", "phones"
    )
    address_counts = (
        sources.current(ENTITY_ADDRESSES).groupBy("business_entity_id").count()
    )

    customers_df = lookup(
        sources.current(CUSTOMER_ACCOUNTS), contact_counts, "person_id"
    )
    customers_df = customers_df.join(
        address_counts.toDF("customer_id", "addresses"), "customer_id", "left"
    )
    count_cols = ["emails", "phones", "addresses"]
    fanout_expr = " * ".join(f"greatest({column}, 1)" for column in count_cols)
    fanout_df = customers_df.fillna(0, count_cols)
    fanout_df = fanout_df.selectExpr(
        "customer_id AS nk_cliente", *count_cols, f"{fanout_expr} AS copies"
    )
    return fanout_df.where("copies > 1")


def resolve_owner_addresses(sources: Sources) -> DataFrame:
    """Return each customer with the first address of its owner (its person, falling back to its store).

    The extract joins addresses on the customer ID rather than the owner ID. ``mismatch`` flags
    customers for which that join returns an address that does not belong to the owner.
    """
    customers_df = sources.current(CUSTOMER_ACCOUNTS).selectExpr(
        "customer_id AS nk_cliente", "coalesce(person_id, store_id) AS owner_id"
    )
    addresses_df = sources.current(ENTITY_ADDRESSES)
    first_address_df = addresses_df.groupBy(expr("business_entity_id AS owner_id")).agg(
        expr("count(*) AS address_count"),
        expr("min(struct(address_id, city, postal_code, state_name)) AS first"),
    )
    address_ids_df = addresses_df.selectExpr(
        "business_entity_id AS nk_cliente", "address_id"
    )
    extracted_df = lookup(
        address_ids_df, customers_df, "nk_cliente", "inner"
    ).selectExpr("nk_cliente", "struct(owner_id, address_id) AS home")
    owner_addresses_df = addresses_df.selectExpr(
        "struct(business_entity_id AS owner_id, address_id) AS home"
    )
    mismatched_df = lookup(extracted_df, owner_addresses_df, "home", "left_anti")
    mismatched_df = mismatched_df.selectExpr(
        "nk_cliente", "true AS mismatch"
    ).distinct()

    flagged_df = customers_df.join(mismatched_df, "nk_cliente", "left")
    return lookup(flagged_df, first_address_df, "owner_id").selectExpr(
        "nk_cliente",
        "owner_id",
        "coalesce(address_count, 0) AS address_count",
        "first.address_id",
        "first.city AS cidade",
        "first.postal_code AS cep",
        "coalesce(first.state_name, '') AS estado",
        "mismatch IS NOT NULL AS mismatch",
    )


def find_stale_attributes(sources: Sources, star: StarSchema) -> DataFrame:
    """Find current customer versions that differ from the source, one row per differing column.

    Late-arriving updates and territory changes cause this, since neither passes the watermark
    filter. A customer with no stored version gets one row with ``column_name`` set to ``missing``.
    """
    profile_expr = f"struct({', '.join(PROFILE_COLUMNS)})"
    stored_df = get_current_rows(star, DIM_CUSTOMER).selectExpr(
        "nk_cliente", f"{profile_expr} AS stored"
    )
    joined_df = customer_profiles(sources, INITIAL_WATERMARK).join(
        stored_df, "nk_cliente", "left"
    )
    comparisons = [
        f"'{name}', stored.{name}, {name}, stored IS NOT NULL AND NOT stored.{name} <=> {name}"
        for name in PROFILE_COLUMNS
    ]
    comparisons.append("'missing', NULL, NULL, stored IS NULL")
    unpivoted_df = joined_df.where(f"NOT stored <=> {profile_expr}").selectExpr(
        "nk_cliente",
        f"stack({len(comparisons)}, {', '.join(comparisons)})"
        " AS (column_name, stored_value, source_value, differs)",
    )
    return unpivoted_df.where("differs").drop("differs")
