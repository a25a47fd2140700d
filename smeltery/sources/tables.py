"""Read input tables from a data directory, where each is a Parquet file or directory named `<name>.parquet`.

A landing directory can also be used: its `customers` and `orders` are read as raw_customers and raw_orders.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import schemas
from smeltery.functions.times import day_literal
from smeltery.storage import files


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def find_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table in a data or landing directory."""
    for path in (
        table_path(data_dir, name),
        files.join(data_dir, name.removeprefix("raw_")),
    ):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = find_table(spark, data_dir, name)
    with files.batched_listing(spark):
        return spark.read.schema(schemas.TABLES[name]).parquet(path)


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_customers")


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_orders")


def split_at(
    df: DataFrame, column: str, boundaries: Sequence[date | int]
) -> list[DataFrame]:
    """Split `df` into consecutive batches by a non-null column. Each of the ascending `boundaries` starts a batch."""
    if not boundaries:
        return [df]
    value = F.col(column)
    bounds = [
        day_literal(bound) if isinstance(bound, date) else F.lit(bound)
        for bound in boundaries
    ]
    range_filters = ((value >= low) & (value < high) for low, high in pairwise(bounds))
    return [
        df.where(condition)
        for condition in (value < bounds[0], *range_filters, value >= bounds[-1])
    ]
