"""Detection of duplicate customers registered under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import trimmed_lower
from smeltery.operators.components import connected_components, build_star_edges
from smeltery.operators.joins import having_key, spread_join
from smeltery.operators.latest import latest_per_key
from smeltery.operators.one_edit import find_one_edit_pairs
from smeltery.plans.current import CUSTOMER_RECENCY
from smeltery.plans.rules import customer_is_valid
from smeltery.plans.silver import clean_customers
from smeltery.storage.scratch import materialize

# Emails used by more IDs than this are treated as placeholders, e.g. a point-of-sale default for walk-in customers.
MAX_ACCOUNTS_PER_EMAIL = 50


def find_shared_emails(df: DataFrame, id_col: str) -> DataFrame:
    """Return each `email` used by multiple distinct `id_col` values, with their count as `holders`."""
    email_counts = df.groupBy("email").agg(F.count_distinct(id_col).alias("holders"))
    return materialize(email_counts.where(F.col("holders") > 1))


def find_mistyped_registrations(landed_customers: DataFrame) -> DataFrame:
    """Return customer pairs whose latest records have the same name and emails at edit distance 1."""
    name_cols = ["first_name", "last_name"]
    latest = latest_per_key(
        landed_customers.where(customer_is_valid()), ["customer_id"], CUSTOMER_RECENCY
    )
    customers = materialize(
        latest.select(
            "customer_id", *(trimmed_lower(c).alias(c) for c in ("email", *name_cols))
        )
    )
    pairs = find_one_edit_pairs(customers, name_cols, "email")
    for side in "ab":
        pairs = spread_join(
            pairs,
            customers.toDF(f"id_{side}", f"email_{side}", *name_cols),
            [*name_cols, f"email_{side}"],
        )
    sides = [
        F.struct(F.col(f"id_{side}").alias("id"), F.col(f"email_{side}").alias("email"))
        for side in "ab"
    ]
    customer_a = F.least(*sides)
    customer_b = F.greatest(*sides)
    return pairs.select(
        customer_a["id"].alias("customer_id_a"),
        customer_b["id"].alias("customer_id_b"),
        customer_a["email"].alias("email_a"),
        customer_b["email"].alias("email_b"),
    )


def cluster_by_shared_email(landed_customers: DataFrame) -> DataFrame:
    """Assign each customer_id to a cluster of IDs linked, directly or transitively, by current or past emails."""
    customer_emails = clean_customers(landed_customers).select("customer_id", "email")
    linking_emails = (
        find_shared_emails(customer_emails, "customer_id")
        .where(F.col("holders") <= MAX_ACCOUNTS_PER_EMAIL)
        .select("email")
    )
    clusters = connected_components(
        build_star_edges(
            having_key(customer_emails, linking_emails), "customer_id", ["email"]
        )
    )
    customer_ids = customer_emails.select("customer_id").distinct()
    return customer_ids.join(
        clusters, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )
