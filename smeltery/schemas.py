"""Explicit schemas for the input tables. The library never infers types from the data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT, _TIME = StringType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_CUSTOMERS = _schema(
    customer_id=_TEXT,
    email=_TEXT,
    first_name=_TEXT,
    last_name=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
    dt=DateType(),
)
RAW_ORDERS = _schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_date=_TEXT,
    quantity=_TEXT,
    amount=_TEXT,
    status=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
    dt=DateType(),
)
DB_USERS = _schema(
    id=LongType(),
    name=_TEXT,
    email=_TEXT,
    status=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
)
DB_ORDERS = _schema(
    order_id=LongType(),
    user_id=LongType(),
    product_name=_TEXT,
    quantity=IntegerType(),
    amount=DecimalType(12, 2),
    status=_TEXT,
    created_at=_TIME,
    updated_at=_TIME,
)
CSV_LINES = _schema(
    line_id=LongType(), file_name=_TEXT, csv_header=_TEXT, csv_line=_TEXT
)
CSV_FILES = _schema(file_name=_TEXT, file_encoding=_TEXT, file_bytes=BinaryType())
TEST_RULES = _schema(
    rule_id=LongType(),
    table_name=_TEXT,
    column_name=_TEXT,
    test_name=_TEXT,
    accepted_values=ArrayType(_TEXT),
    parent=_schema(table_name=_TEXT, column_name=_TEXT),
)

# Landing zone schemas for the second shop's tables.
LANDED_DB_USERS = StructType([*DB_USERS, RAW_ORDERS["dt"]])
LANDED_DB_ORDERS = StructType([*DB_ORDERS, RAW_ORDERS["dt"]])
LANDED_CSV_USERS = StructType([StructField("id", _TEXT), *LANDED_DB_USERS[1:]])

TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "db_users": DB_USERS,
    "db_orders": DB_ORDERS,
    "customer_csv_lines": CSV_LINES,
    "order_csv_lines": CSV_LINES,
    "user_csv_files": CSV_FILES,
    "test_rules": TEST_RULES,
}

# Columns exported by each source system; dt is added at ingestion.
CUSTOMER_COLUMNS = tuple(name for name in RAW_CUSTOMERS.names if name != "dt")
ORDER_COLUMNS = tuple(name for name in RAW_ORDERS.names if name != "dt")
USER_COLUMNS = tuple(DB_USERS.names)
