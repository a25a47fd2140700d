"""Build one golden record per person from the first shop, its CSV exports and the second shop.

An account is a customer ID from the first shop (its exports use the same IDs) or a user ID from the second. Two
accounts resolve to the same person if they are linked, directly or transitively, by records that have

* the same email, and either the same given name or the same full name in any word order;
* the same email, and names at edit distance 1; or
* the same name, and emails at edit distance 1.

Matching on email alone is not enough, since addresses are shared and reassigned. Neither is matching on name alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.identity.duplicates import find_shared_emails
from smeltery.operators.components import connected_components, build_star_edges
from smeltery.operators.joins import having_key, lookup, union_by_name
from smeltery.operators.latest import sorted_aggregate
from smeltery.operators.one_edit import find_one_edit_pairs
from smeltery.session import run_concurrently
from smeltery.storage.scratch import materialize

SOURCES = ("raw_customers", "customer_csv_lines", "db_users")
# Prefixes that namespace account IDs, since the two shops assign IDs independently.
CUSTOMER, USER = "customer:", "user:"
UNATTRIBUTED = "unattributed"
# Point-of-sale defaults for customers who provide no email address.
PLACEHOLDER_EMAILS = ("no-address@till.example",)

# Latin letters with diacritics and their ASCII equivalents.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"
_VALID_EMAIL_PATTERN = r"\A[^@\s]++@[^@\s.]++\.[^@\s]++\z"


def build_person_records(
    landed_customers: DataFrame,
    exported_customers: DataFrame,
    users: DataFrame,
    placeholders: Sequence[str] = PLACEHOLDER_EMAILS,
) -> DataFrame:
    """Union all sources into a common schema: source, account, name, email and timestamps.

    Invalid values and emails in `placeholders` become null. A record without an ID gets a surrogate account key
    hashed from its name and email, so it can still be matched. If either is missing, the whole record is hashed.
    """

    def normalize_source(
        source: str, df: DataFrame, prefix: str, account_id: Column, name: Column
    ) -> DataFrame:
        name = F.nullif(_normalize_whitespace(name), F.lit(""))
        email = F.lower(_normalize_whitespace(F.col("email")))
        email = F.when(
            email.rlike(_VALID_EMAIL_PATTERN) & ~email.isin(list(placeholders)), email
        )
        serialized_record = F.concat(
            F.lit(source), F.to_json(F.struct(*df.drop("dt").columns))
        )
        surrogate_key = F.md5(
            F.coalesce(F.concat(name, F.lit("\n"), email), serialized_record)
        )
        natural_key = F.when(
            F.trim(account_id) != "", F.concat(F.lit(prefix), account_id)
        )
        return df.select(
            F.lit(source).alias("source"),
            F.coalesce(
                natural_key, F.concat(F.lit("unidentified:"), surrogate_key)
            ).alias("account"),
            name.alias("name"),
            email.alias("email"),
            "created_at",
            "updated_at",
        )

    customer_args = (
        CUSTOMER,
        F.col("customer_id"),
        F.concat_ws(" ", "first_name", "last_name"),
    )
    user_args = (USER, F.col("id").cast("string"), F.col("name"))
    source_args = (
        (landed_customers, *customer_args),
        (exported_customers, *customer_args),
        (users, *user_args),
    )
    return union_by_name(
        normalize_source(source, *args) for source, args in zip(SOURCES, source_args)
    )


def with_person_id(records: DataFrame) -> DataFrame:
    """Add `person_id`, the minimum account key of each resolved person, to the output of `build_person_records`."""
    name_tokens = F.regexp_extract_all(
        F.translate(F.lower("name"), _ACCENTED_CHARS + "'", _UNACCENTED_CHARS),
        F.lit(r"[\p{L}\p{M}\p{N}]+"),
        0,
    )
    match_keys = {
        "given_name": F.get(name_tokens, 0),
        "name_key": F.array_join(F.sort_array(name_tokens), " "),
    }
    records = materialize(records.withColumns(match_keys))
    candidates = records.select("account", "email", *match_keys).dropna()
    shared_email_records = materialize(
        having_key(
            candidates, find_shared_emails(candidates, "account").select("email")
        ).distinct()
    )
    edges = run_concurrently(
        records.sparkSession,
        lambda: materialize(
            union_by_name(
                build_star_edges(shared_email_records, "account", ["email", key])
                for key in match_keys
            )
        ),
        lambda: _build_typo_links(
            shared_email_records, same="email", mistyped="name_key"
        ),
        lambda: _build_typo_links(candidates, same="name_key", mistyped="email"),
    )
    components = connected_components(union_by_name(edges)).select(
        F.col("node").alias("account"), "component"
    )
    resolved_records = lookup(records, components, ["account"]).withColumn(
        "person_id", F.coalesce("component", "account")
    )
    return resolved_records.drop("component", *match_keys)


def build_golden_records(resolved_records: DataFrame) -> DataFrame:
    """Return one row per person_id with the latest valid email and name, plus sources, timestamps and counts.

    A multi-word name takes precedence over a more recent single-word name.
    """

    def select_best_value(col_name: str, *priorities: Column) -> Column:
        ranking = F.struct(
            *priorities, F.coalesce("updated_at", "created_at"), col_name
        )
        return F.max(F.when(F.col(col_name).isNotNull(), ranking))[col_name].alias(
            col_name
        )

    source_labels = (
        F.when(F.bool_or(F.col("source") == source), source) for source in SOURCES
    )
    return sorted_aggregate(
        resolved_records,
        ["person_id"],
        select_best_value("name", F.col("name").contains(" ")),
        select_best_value("email"),
        F.min("created_at").alias("first_created_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.count_distinct("account").alias("n_accounts"),
        F.count("*").alias("n_records"),
        F.concat_ws(",", *source_labels).alias("sources"),
    )


def compute_person_lifetime_value(
    account_links: DataFrame, orders: DataFrame, database_orders: DataFrame
) -> DataFrame:
    """Return the order count per shop and the combined lifetime value for each person_id.

    `account_links` must have one row per account. `orders` holds the first shop's current orders; second-shop orders
    count only if their amount is positive. To avoid dropping orders, an account missing from `account_links` is
    treated as a separate person, and orders without a buyer are grouped under UNATTRIBUTED.
    """

    def aggregate_by_account(
        df: DataFrame, prefix: str, buyer_col: str, count_col: str
    ) -> DataFrame:
        buyer_id = F.col(buyer_col).cast("string")
        account = F.when(
            F.trim(buyer_id) != "", F.concat(F.lit(prefix), buyer_id)
        ).alias("account")
        return df.groupBy(account).agg(
            F.count("*").alias(count_col), F.sum("amount").cast("double").alias("value")
        )

    first_shop_totals = aggregate_by_account(
        orders, CUSTOMER, "customer_id", "first_shop_orders"
    )
    second_shop_totals = aggregate_by_account(
        database_orders.where(F.col("amount") > 0),
        USER,
        "user_id",
        "second_shop_orders",
    )
    return (
        account_links.join(
            union_by_name([first_shop_totals, second_shop_totals]), "account", "full"
        )
        .fillna(0)
        .groupBy(
            F.coalesce("person_id", "account", F.lit(UNATTRIBUTED)).alias("person_id")
        )
        .agg(
            F.count("account").alias("n_accounts"),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("first_shop_orders", "second_shop_orders")
            ),
            F.sum("value").alias("lifetime_value"),
        )
    )


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def _build_typo_links(candidates: DataFrame, same: str, mistyped: str) -> DataFrame:
    """Build edges between accounts that match on `same` and whose `mistyped` values are at edit distance 1.

    Only one representative account per spelling is linked; the others with that spelling are already linked to it.
    """
    endpoint_cols = {"one": f"{mistyped}_a", "other": f"{mistyped}_b"}
    pairs = find_one_edit_pairs(candidates, [same], mistyped)
    matched_records = having_key(
        candidates,
        pairs.select(same, F.explode(F.array(*endpoint_cols.values())).alias(mistyped)),
    )
    representatives = materialize(
        sorted_aggregate(
            matched_records, [same, mistyped], F.min("account").alias("account")
        )
    )
    for endpoint_col, value_col in endpoint_cols.items():
        pairs = lookup(
            pairs,
            representatives.toDF(same, value_col, endpoint_col),
            [same, value_col],
        )
    return pairs.select(*endpoint_cols)
