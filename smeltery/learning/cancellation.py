"""Predict whether an order will be cancelled rather than delivered."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.labels import CANCELLED, DELIVERED
from smeltery.learning.glm import fit_logistic_regression
from smeltery.operators.joins import lookup
from smeltery.storage.scratch import materialize

# Prior weight, in orders, used to smooth each customer's cancellation rate toward the global rate.
PRIOR_ORDERS = 10


def cancellation_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Train on delivered or cancelled orders before `cutoff` and predict cancel_probability for the later ones.

    The features are the amount, the time of day, and the outcomes of the customer's other orders before the cutoff.
    """
    is_cancelled = F.col("cancelled")
    is_train = F.col("known")
    labeled = materialize(
        orders.where(F.col("status").isin(DELIVERED, CANCELLED)).select(
            "order_id",
            "customer_id",
            "amount",
            F.floor(F.hour("created_at") / 6).alias("quarter_of_day"),
            (F.col("status") == CANCELLED).alias("cancelled"),
            (F.col("order_date_only") < cutoff).alias("known"),
        )
    )
    outcome_aggs = F.count("*").alias("orders"), F.count_if(is_cancelled).alias(
        "cancellations"
    )
    totals = labeled.where(is_train).agg(*outcome_aggs).first()
    global_rate = (totals.cancellations + 1) / (totals.orders + 2)

    # Leave each training order's own outcome out of its customer's history to avoid target leakage.
    cancellations = (
        F.col("cancellations")
        - (is_train & is_cancelled).cast("int")
        + PRIOR_ORDERS * global_rate
    )
    deliveries = F.col("orders") - is_train.cast("int") + PRIOR_ORDERS - cancellations
    customer_history = labeled.where(is_train).groupBy("customer_id").agg(*outcome_aggs)
    featurized = (
        lookup(labeled, customer_history, ["customer_id"])
        .fillna(0, ["orders", "cancellations"])
        .withColumns(
            {
                "log_amount": F.log("amount"),
                "customer_odds": F.log(cancellations / deliveries),
            }
        )
    )

    # Round both log features to one decimal and group orders into weighted examples to keep each training pass small.
    rounded = (F.round(name, 1).alias(name) for name in ("log_amount", "customer_odds"))
    examples = (
        featurized.where(is_train)
        .groupBy(*rounded, "quarter_of_day")
        .agg(*outcome_aggs)
    )
    quarter_dummies = (
        F.col("quarter_of_day").eqNullSafe(quarter) for quarter in range(3)
    )
    features = [F.col("log_amount"), F.col("customer_odds"), *quarter_dummies]
    prob = fit_logistic_regression(
        materialize(examples),
        features,
        F.col("cancellations") / F.col("orders"),
        F.col("orders"),
    )
    return featurized.where(~is_train).select(
        "order_id", "amount", is_cancelled, prob.alias("cancel_probability")
    )
