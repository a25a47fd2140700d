"""Silver layer: valid records, typed and standardized.

Silver keeps duplicates and every version of a key, and the uniqueness tests report them. For one row per order,
see `smeltery.plans.current`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import trimmed_lower, trimmed_upper
from smeltery.operators.joins import hint_shuffle_hash, lookup, replicate_by_key_count
from smeltery.plans.rules import customer_is_valid, parse_orders, valid_order_records

CUSTOMER_COLUMNS = (
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "full_name",
    "created_at",
    "updated_at",
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_date_only",
    "amount",
    "status",
    "created_at",
    "updated_at",
)


class UnparsableOrder(ValueError):
    """Raised in strict mode when an order's amount or date cannot be parsed."""


def clean_customers(customers: DataFrame) -> DataFrame:
    """Return valid customers with trimmed names and lowercase emails. full_name concatenates the untrimmed names."""
    standardized_cols = {
        "full_name": F.concat("first_name", F.lit(" "), "last_name"),
        "first_name": F.trim("first_name"),
        "last_name": F.trim("last_name"),
        "email": trimmed_lower("email"),
    }
    return (
        customers.where(customer_is_valid())
        .withColumns(standardized_cols)
        .select(*CUSTOMER_COLUMNS)
    )


def valid_customer_ids(customers: DataFrame) -> DataFrame:
    """Return the customer_id of every valid raw customer record, including duplicates."""
    return customers.where(customer_is_valid()).select("customer_id")


def count_customer_records(customers: DataFrame) -> DataFrame:
    """Return one row per valid customer_id, with its silver record count in `copies`."""
    return (
        valid_customer_ids(customers)
        .groupBy("customer_id")
        .agg(F.count("*").alias("copies"))
    )


def filter_by_accepted_customers(
    orders: DataFrame, accepted_customers: DataFrame
) -> DataFrame:
    """Semi-join `orders` to `accepted_customers`, a table like the output of `count_customer_records`."""
    return lookup(
        orders, hint_shuffle_hash(accepted_customers), ["customer_id"], "left_semi"
    )


def normalize_orders(parsed_orders: DataFrame) -> DataFrame:
    """Replace the raw amount with its parsed value and standardize the status. Expects `parse_orders` output."""
    normalized_cols = {
        "amount": F.col("parsed_amount"),
        "status": trimmed_upper("status"),
    }
    return parsed_orders.withColumns(normalized_cols).drop("parsed_amount")


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return all valid order records, typed, including those with no matching customer."""
    return normalize_orders(valid_order_records(orders))


def clean_orders(
    orders: DataFrame, customers: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return each valid order record once per row in the cleaned `customers` with the same customer_id.

    Records with an unparsable amount or date are dropped, or raise `UnparsableOrder` if `strict` is set.
    """
    if strict:
        _require_parsable(orders)
    valid_df = valid_orders(orders).select(*ORDER_COLUMNS)
    return replicate_by_key_count(valid_df, customers.select("customer_id"))


def _require_parsable(orders: DataFrame) -> None:
    bad_amount = F.col("amount").isNotNull() & F.col("parsed_amount").isNull()
    bad_date = F.col("order_date").isNotNull() & F.col("order_date_only").isNull()
    bad_record = (
        parse_orders(orders)
        .where(bad_amount | bad_date)
        .select("order_id", "order_date", "amount")
        .first()
    )
    if bad_record:
        raise UnparsableOrder(
            f"cannot read the amount or date of {bad_record.asDict()}"
        )
