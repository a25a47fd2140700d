"""Factories for small input tables. Records are valid unless a test overrides them, and all personal data is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from smeltery import schemas

DAY = date(2024, 12, 1)
NOON = datetime(2024, 12, 1, 12)

_DEFAULT_TIMESTAMPS = {"created_at": NOON, "updated_at": NOON}


def december(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2024, 12, day, hour, minute)


def order(
    order_id: str | None = "R1", customer_id: str | None = "C1", **overrides
) -> dict:
    defaults = {
        "order_date": "2024-12-01",
        "quantity": "1",
        "amount": "10",
        "status": "PENDING",
        **_DEFAULT_TIMESTAMPS,
        "dt": DAY,
    }
    return {"order_id": order_id, "customer_id": customer_id, **defaults, **overrides}


def customer(
    customer_id: str | None = "C1", email: str | None = "ada@shop.example", **overrides
) -> dict:
    defaults = {
        "first_name": "Ada",
        "last_name": "Quill",
        **_DEFAULT_TIMESTAMPS,
        "dt": DAY,
    }
    return {"customer_id": customer_id, "email": email, **defaults, **overrides}


def user(
    user_id: int,
    name: str | None = "Ada Quill",
    email: str | None = "ada@shop.example",
    **overrides,
) -> dict:
    return {
        "id": user_id,
        "name": name,
        "email": email,
        "status": "active",
        **_DEFAULT_TIMESTAMPS,
        **overrides,
    }


def purchase(
    order_id: int,
    user_id: int | None = 1,
    product_name: str | None = "Kettle",
    **overrides,
) -> dict:
    defaults = {
        "quantity": 1,
        "amount": Decimal("9.99"),
        "status": "completed",
        **_DEFAULT_TIMESTAMPS,
    }
    return {
        "order_id": order_id,
        "user_id": user_id,
        "product_name": product_name,
        **defaults,
        **overrides,
    }


def build_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(name, rows), schemas.TABLES[name])


def orders(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_orders", rows)


def customers(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(spark, "raw_customers", rows)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet. Tables that aren't provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)
