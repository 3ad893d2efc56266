"""Operators that map orders, which belong to customer accounts, to the users of each account."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.functions.times import timestamp_ntz_lit
from shelfrank.operators.joins import skew_join


def filter_placed_between(
    order_lines: DataFrame, after: datetime, before: datetime | None = None
) -> DataFrame:
    """Return order lines placed strictly after ``after`` and, if given, strictly before ``before``."""
    order_lines = order_lines.filter(col("ordered_at") > timestamp_ntz_lit(after))
    return (
        order_lines
        if before is None
        else order_lines.filter(col("ordered_at") < timestamp_ntz_lit(before))
    )


def join_lines_to_contacts(order_lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join order lines to their account's contacts: one row per contact row, or a null user if there is none."""
    return skew_join(order_lines, contacts, "customer_id", "left").select(
        "customer_id", "user_id", "item_id", "order_id"
    )


def get_account_members(contacts: DataFrame) -> DataFrame:
    """Return the distinct, non-null ``(customer_id, user_id)`` pairs."""
    valid_contacts = contacts.filter("customer_id IS NOT NULL AND user_id IS NOT NULL")
    return valid_contacts.select("customer_id", "user_id").distinct()


def _filter_complete_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.filter("customer_id IS NOT NULL AND item_id IS NOT NULL")


def get_account_items(order_lines: DataFrame) -> DataFrame:
    """Return the items each account ordered, as distinct, non-null ``(customer_id, item_id)`` pairs."""
    return (
        _filter_complete_lines(order_lines).select("customer_id", "item_id").distinct()
    )


def get_account_orders(order_lines: DataFrame) -> DataFrame:
    """Return the latest ``ordered_at`` per ``(customer_id, item_id, order_id)``. Null order IDs count as one order."""
    return (
        _filter_complete_lines(order_lines)
        .groupBy("customer_id", "item_id", "order_id")
        .agg(F.max("ordered_at").alias("ordered_at"))
    )


def get_user_ordered_items(order_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, last_ordered_at)`` for the items ordered by any of a user's accounts.

    Order lines are aggregated to one row per account and item before the join fans them out to the account's users.
    """
    latest_orders = (
        _filter_complete_lines(order_lines)
        .groupBy("customer_id", "item_id")
        .agg(F.max("ordered_at").alias("ordered_at"))
    )
    return (
        skew_join(latest_orders, members, "customer_id")
        .groupBy("user_id", "item_id")
        .agg(F.max("ordered_at").alias("last_ordered_at"))
    )


def join_orders_to_pairs(
    orders: DataFrame, members: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Join account-level rows to the account's users, restricted to the given user-item pairs.

    Joining the few pairs per user first avoids the cross product of a large account's orders and users.

    Args:
        orders: Rows with ``customer_id`` and ``item_id``.
        members: The result of :func:`get_account_members`.
        pairs: Distinct ``(user_id, item_id)`` pairs of interest.
    """
    member_items = skew_join(members, pairs.select("user_id", "item_id"), "user_id")
    return skew_join(orders, member_items, ["customer_id", "item_id"]).drop(
        "customer_id"
    )
