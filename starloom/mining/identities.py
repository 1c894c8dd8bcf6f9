"""Identity resolution: find customer accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, translate, trim

from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.order_system import CUSTOMER_ACCOUNTS, PERSON_CONTACTS, Sources
from starloom.sources.scratch import Scratch

# Values entered when a contact is unknown. They identify nobody, so are excluded from matching.
PLACEHOLDER_CONTACTS = ("", "+999 0000-0000")


def resolve_identities(
    sources: Sources, placeholders: tuple[str, ...] = PLACEHOLDER_CONTACTS
) -> DataFrame:
    """Group customers that share a person, email or phone number, directly or transitively.

    Contacts are trimmed and ASCII-lowercased before matching. Each group's id is its smallest
    customer id. Accounts that share a contact are linked to the one with the smallest id rather
    than pairwise, so the edge count is linear in the number of contacts instead of quadratic.
    """
    scratch = Scratch(sources.spark)
    customers = sources.current(CUSTOMER_ACCOUNTS).select("customer_id", "person_id")
    # Use each person's smallest customer id as the graph node for all of their accounts.
    persons = (
        customers.dropna().groupBy("person_id").agg(expr("min(customer_id) AS node"))
    )

    normalised_contact = translate(trim("contact"), ascii_uppercase, ascii_lowercase)
    contacts = sources.history(PERSON_CONTACTS).withColumn(
        "contact", normalised_contact
    )
    contacts = contacts.where(
        isnotnull("contact") & ~col("contact").isin(*placeholders)
    ).selectExpr("business_entity_id AS person_id", "struct(kind, contact) AS address")
    contact_nodes = lookup(contacts, persons, "person_id", "inner")
    representatives = contact_nodes.groupBy("address").agg(
        expr("min(node) AS first_holder")
    )
    edges = lookup(contact_nodes, representatives, "address", "inner").select(
        "node", "first_holder"
    )

    person_components = persons.join(
        connected_components(edges, scratch), "node", "left"
    )
    members = lookup(customers, person_components, "person_id").selectExpr(
        "customer_id AS nk_cliente",
        "coalesce(component, node, customer_id) AS group_id",
    )
    group_sizes = members.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return lookup(members, group_sizes, "group_id", "inner")
