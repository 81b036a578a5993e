"""Entity resolution for stores and customers that exact key matching splits into multiple records."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.measures import money_sum, sale_totals
from tillstar.functions.text import normalize_text, is_blank
from tillstar.operators.components import connected_components, group_linked_nodes
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize
from tillstar.schema import CUSTOMER


def resolve_store_identities(stores: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each store id with its identity group's lowest id, size and revenue.

    Rows that share an email or phone, ignoring case and surrounding whitespace, are grouped transitively as one store.
    """
    contacts = f"array('email:' || {normalize_text('store_email')}, 'phone:' || {normalize_text('store_phone')})"
    labels = group_linked_nodes(
        stores.selectExpr("store_id AS node", f"explode({contacts}) AS link")
    )
    revenue = facts.groupBy("store_id").agg(*sale_totals())
    members = stores.join(revenue, "store_id", "left").selectExpr(
        "store_id AS node", "total_revenue"
    )
    agg_exprs = {
        "group_id": "min(node)",
        "group_size": "count(*)",
        "group_revenue": money_sum("coalesce(total_revenue, 0)"),
    }
    return _with_group_aggregates(members, labels, agg_exprs).selectExpr(
        "node AS store_id", *agg_exprs
    )


def resolve_customer_identities(staged: DataFrame) -> DataFrame:
    """Return each normalized customer email with its staged row count and its group's minimum email and size.

    Emails used with the same point-of-sale account are grouped transitively as one person or household.
    """
    account_links = (
        staged.groupBy(
            *named_columns(
                node=normalize_text("customer_email"), link="sale_customer_id"
            )
        )
        .agg(*named_columns(row_count="count(*)"))
        .where("node IS NOT NULL")
    )
    account_links = materialize(account_links, "account-uses")
    members = account_links.groupBy("node").agg(
        *named_columns(row_count="sum(row_count)")
    )
    agg_exprs = {"group_email": "min(node)", "group_size": "count(*)"}
    return _with_group_aggregates(
        members, group_linked_nodes(account_links), agg_exprs
    ).selectExpr("node AS email", "row_count", *agg_exprs)


def build_golden_records(customers: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Merge customers transitively linked by `duplicates` into one row per person, with a `stored_rows` count.

    The id and email come from the oldest row (lowest id). Each attribute comes from the newest row in
    which it is neither null nor blank.
    """
    labels = connected_components(
        duplicates.selectExpr("customer_a AS a", "customer_b AS b")
    )
    agg_exprs = {"customer_id": "min(customer_id)"}
    for name, sql_type in CUSTOMER.fields.items():
        if name in CUSTOMER.key:
            agg_exprs[name] = f"min_by({name}, customer_id)"
        else:
            is_populated = (
                f"NOT {is_blank(name)}"
                if sql_type == "string"
                else f"{name} IS NOT NULL"
            )
            agg_exprs[name] = (
                f"max_by({name}, customer_id) FILTER (WHERE {is_populated})"
            )
    return (
        customers.join(
            labels.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .groupBy(*named_columns(person="coalesce(label, customer_id)"))
        .agg(*named_columns(**agg_exprs, stored_rows="count(*)"))
        .drop("person")
    )


def _with_group_aggregates(
    members: DataFrame, labels: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    """Join group-level aggregates to each node, avoiding a window function that would skew on very large groups."""
    labeled = members.join(labels, "node", "left").selectExpr(
        *members.columns, "coalesce(label, node) AS label"
    )
    labeled = materialize(labeled, "group-members")
    return join_lookups(
        labeled,
        Lookup(labeled.groupBy("label").agg(*named_columns(**agg_exprs)), ["label"]),
        spread_by="node",
    )
