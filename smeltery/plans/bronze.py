"""Bronze layer: raw records, projected to the columns declared by the warehouse."""

from pyspark.sql import DataFrame

COLUMNS = {
    "customers": (
        "customer_id",
        "email",
        "first_name",
        "last_name",
        "created_at",
        "updated_at",
    ),
    "orders": (
        "order_id",
        "customer_id",
        "order_date",
        "amount",
        "status",
        "created_at",
        "updated_at",
    ),
}


def project(name: str, raw_df: DataFrame) -> DataFrame:
    """Select the declared columns of bronze model `name`, so new source columns don't propagate downstream."""
    return raw_df.select(*COLUMNS[name])
