"""Customer entity resolution: identify the customer ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, nullif, struct, when

from starwright.functions.text import normalize_text
from starwright.operators.constraints import any_null
from starwright.operators.joins import lookup
from starwright.operators.linking import connected_components, build_edges_by_value
from starwright.session import checkpoint

# An email address shared by more customers than this is treated as a placeholder and not matched on.
MAX_CUSTOMERS_PER_EMAIL = 20
NAME_AND_ADDRESS = [
    "customer_first_name",
    "customer_last_name",
    "customer_street_name",
    "customer_house_number",
    "customer_city",
]


def _normalise_for_matching(column: str) -> Column:
    return nullif(normalize_text(column), lit("")).alias(column)


def link_customers(
    customers: DataFrame, max_customers_per_email: int = MAX_CUSTOMERS_PER_EMAIL
) -> DataFrame:
    """Return each customer's ``master_id`` (the minimum id in its match group) and ``group_size``.

    ``customers`` has one row per id, including its address. Two customers match on the same email,
    or on the same full name and address, ignoring case and padding. Matches are transitive.
    """
    normalized = customers.select(
        "customer_id",
        *map(_normalise_for_matching, ["customer_email", *NAME_AND_ADDRESS]),
    )
    name_address_key = when(~any_null(NAME_AND_ADDRESS), struct(*NAME_AND_ADDRESS))
    match_keys = checkpoint(
        normalized.select(
            "customer_id", "customer_email", name_address_key.alias("household")
        )
    )
    email_edges = build_edges_by_value(
        match_keys, "customer_id", "customer_email", max_customers_per_email
    )
    components = connected_components(
        email_edges.unionByName(
            build_edges_by_value(match_keys, "customer_id", "household")
        )
    )

    master_ids = match_keys.join(
        components, col("customer_id") == col("node"), "left"
    ).selectExpr("customer_id", "coalesce(root, customer_id) AS master_id")
    group_sizes = components.groupBy("root").agg(expr("count(*) + 1 AS group_size"))
    return lookup(master_ids, group_sizes, {"master_id": "root"}).fillna(
        {"group_size": 1}
    )
