"""Product reports for the second shop, where each order contains a single product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.measures import sum_if
from smeltery.functions.text import trimmed_lower
from smeltery.operators.cooccurrence import count_cooccurrences
from smeltery.operators.joins import lookup
from smeltery.operators.ranking import compute_rank_counts
from smeltery.storage.scratch import materialize

_MONEY_TYPE = "decimal(22,2)"


def get_distinct_purchases(db_orders: DataFrame) -> DataFrame:
    """Return distinct pairs of user id (`holder`) and standardized product name (`item`)."""
    purchases = db_orders.select(
        F.col("user_id").alias("holder"), trimmed_lower("product_name").alias("item")
    )
    return purchases.dropna().distinct()


def aggregate_monthly_sales(db_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate orders, units, buyers, revenue and active-user revenue by month and product, with a monthly rank."""
    valid_orders = db_orders.dropna(subset=["created_at", "product_name"]).where(
        F.col("amount") > 0
    )
    user_activity = users.select(
        F.col("id").alias("user_id"),
        (trimmed_lower("status") == "active").alias("is_active"),
    )
    sales = materialize(
        lookup(valid_orders, user_activity, ["user_id"])
        .groupBy(
            F.trunc(F.col("created_at").cast("date"), "month").alias("sales_month"),
            trimmed_lower("product_name").alias("product"),
        )
        .agg(
            F.count("*").alias("total_orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.count_distinct("user_id").alias("buyers"),
            F.sum("amount").cast(_MONEY_TYPE).alias("revenue"),
            sum_if(F.col("is_active"), "amount")
            .cast(_MONEY_TYPE)
            .alias("active_user_revenue"),
        )
    )
    join_keys = ["sales_month", "revenue"]
    rank = (F.col("above") + 1).cast("int").alias("revenue_rank")
    return lookup(
        sales,
        compute_rank_counts(sales, ["sales_month"], "revenue").select(*join_keys, rank),
        join_keys,
    )


def find_co_purchased_products(db_orders: DataFrame) -> DataFrame:
    """Find product pairs with at least two common buyers. `lift` is the ratio of observed to expected co-occurrence."""
    purchases = materialize(get_distinct_purchases(db_orders))
    num_buyers = purchases.select("holder").distinct().count()
    pairs = count_cooccurrences(purchases).toDF(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both"
    )
    lift_denominator = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return pairs.withColumn(
        "lift", F.col("buyers_both").cast("double") * num_buyers / lift_denominator
    )
