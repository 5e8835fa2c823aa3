"""Entity resolution for food customer accounts, based on shared contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillhouse.functions.measures import revenue
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import salted_join
from tillhouse.sources.scratch import Scratch, materialize


def build_account_edges(customers: DataFrame) -> DataFrame:
    """Build edges `(one, other)` connecting accounts that share an email address or phone number.

    Matching ignores leading and trailing spaces, and ASCII case in emails. Each account is linked only to the smallest
    customer_id with the same contact, so the edge count is linear in the number of accounts rather than quadratic.
    """
    email_key = f"concat('email ', translate(nullif(trim(email), ''), '{ascii_uppercase}', '{ascii_lowercase}'))"
    phone_key = "concat('phone ', nullif(trim(phone), ''))"
    contacts = customers.selectExpr(
        "customer_id as one", f"explode(array({email_key}, {phone_key})) as contact"
    ).dropna()
    id_bounds = contacts.groupBy("contact").agg(
        expr("min(one) as other"), expr("max(one) as last_holder")
    )
    return salted_join(
        contacts, id_bounds.where("other < last_holder"), "contact"
    ).select("one", "other")


def linked_accounts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer_id with its group_id (the smallest id in the group), account_count and group_spent.

    Groups are connected components: accounts linked directly or transitively by shared contact details.
    """
    customer_spend = orders.groupBy("customer_id").agg(revenue("total_amount"))
    accounts = (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(customer_spend, "customer_id", "left")
    )
    with Scratch(customers.sparkSession) as scratch:
        components = connected_components(build_account_edges(customers), scratch).toDF(
            "customer_id", "component"
        )
        members = materialize(
            accounts.join(components, "customer_id", "left").withColumn(
                "component", coalesce("component", "customer_id")
            )
        )
    group_totals = members.groupBy("component").agg(
        expr("min(customer_id) as group_id"),
        expr("count(*) as account_count"),
        revenue("group_spent"),
    )
    return salted_join(members, group_totals, "component").select(
        "customer_id", "group_id", "account_count", "group_spent"
    )
