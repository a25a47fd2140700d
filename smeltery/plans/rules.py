"""Validation rules for raw records, shared by cleaning, quarantine and all reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.parsing import parse_amount, parse_day
from smeltery.functions.text import looks_like_email
from smeltery.operators.columns import with_columns_evaluated_once


def customer_is_valid() -> Column:
    """Check for a non-null id and names (blanks are allowed) and a plausible email. A null result means invalid."""
    return (
        _is_not_null("customer_id")
        & _is_not_null("first_name")
        & _is_not_null("last_name")
        & looks_like_email(F.col("email"))
    )


def customer_reject_reason() -> Column:
    """Return the first reason a record fails `customer_is_valid`, or null if it passes."""
    return _first_failure_reason(
        {
            "null_customer_id": _is_not_null("customer_id"),
            "null_email": _is_not_null("email"),
            "invalid_email": looks_like_email(F.col("email")),
            "null_first_name": _is_not_null("first_name"),
            "null_last_name": _is_not_null("last_name"),
        }
    )


def parse_orders(landed_orders: DataFrame) -> DataFrame:
    """Add order_date_only and parsed_amount alongside the raw strings. Each is null if parsing fails."""
    return with_columns_evaluated_once(
        landed_orders,
        order_date_only=parse_day(F.col("order_date")),
        parsed_amount=parse_amount(F.col("amount")),
    )


def order_is_valid() -> Column:
    """Check `parse_orders` output for both ids, a status, a valid date and a positive amount. Null means invalid."""
    has_required_fields = (
        _is_not_null("order_id") & _is_not_null("customer_id") & _is_not_null("status")
    )
    return (
        has_required_fields
        & _is_not_null("order_date_only")
        & (F.col("parsed_amount") > 0)
    )


def order_reject_reason() -> Column:
    """Return the first reason a record fails `order_is_valid`, or null if it passes."""
    return _first_failure_reason(
        {
            "null_order_id": _is_not_null("order_id"),
            "null_customer_id": _is_not_null("customer_id"),
            "null_order_date": _is_not_null("order_date"),
            "bad_order_date": _is_not_null("order_date_only"),
            "null_amount": _is_not_null("amount"),
            "bad_amount": _is_not_null("parsed_amount"),
            "non_positive_amount": F.col("parsed_amount") > 0,
            "null_status": _is_not_null("status"),
        }
    )


def valid_order_records(landed_orders: DataFrame) -> DataFrame:
    """Return the valid raw order records, with the two columns added by `parse_orders`."""
    return parse_orders(landed_orders).where(order_is_valid())


def _is_not_null(col_name: str) -> Column:
    return F.isnotnull(col_name)


def _first_failure_reason(checks: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(~condition, reason) for reason, condition in checks.items())
    )
