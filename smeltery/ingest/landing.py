"""Landing folder maintenance: daily partition statistics, completeness checks and compaction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.measures import sum_if
from smeltery.functions.parsing import parse_amount
from smeltery.functions.text import quoted_name, trimmed_upper
from smeltery.functions.times import is_in_dates, day_literal
from smeltery.operators.joins import union_by_name
from smeltery.storage import files
from smeltery.storage.scratch import materialize

# Archive for files replaced by compaction. Readers of the landing folder skip it.
REPLACED_DIR = "_replaced"
SMALL_FILE_BYTES = 16 << 20


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted files have unexpected row counts. The original files stay in place."""


def build_partition_inventory(landed: DataFrame, key: str) -> DataFrame:
    """Return each partition's row count, null `key` count and timestamp range."""
    return landed.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.min("created_at").alias("min_created_at"),
        F.max("updated_at").alias("max_updated_at"),
    )


def compute_control_totals(database_orders: DataFrame) -> DataFrame:
    """Return each partition's row count, distinct order count and total amount, to reconcile with the source."""
    return database_orders.groupBy("dt").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("amount").alias("total_amount"),
    )


def compute_partition_revenue(landed_orders: DataFrame) -> DataFrame:
    """Return each partition's row count, sum of parseable amounts and count of unparseable ones, sorted by dt."""
    parsed = landed_orders.select("dt", parse_amount(F.col("amount")).alias("amount"))
    totals = parsed.groupBy("dt").agg(
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_revenue"),
        F.count_if(F.col("amount").isNull()).alias("unusable_amounts"),
    )
    return totals.orderBy("dt")


def check_partition_completeness(landed: DataFrame) -> DataFrame:
    """Flag `missing` partitions and count duplicate and late rows for each date from the first load to the last."""
    lag = F.datediff("dt", F.col("created_at").cast("date"))
    loads = (
        landed.groupBy(*landed.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("dt")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            sum_if(lag > 0, "copies").alias("late_rows"),
            F.max(lag).alias("max_lag_days"),
        )
    )
    # The unpartitioned window sees only one row per date. Each load is exploded to fill the gap before the next.
    gap_end = F.coalesce(F.date_sub(F.lead("dt").over(Window.orderBy("dt")), 1), "dt")
    date_spine = loads.withColumn("until", gap_end).withColumn(
        "day", F.explode(F.sequence("dt", "until"))
    )
    is_loaded = F.col("day") == F.col("dt")
    counts = {
        name: F.when(is_loaded, F.col(name)).otherwise(0)
        for name in ("row_count", "repeated_rows", "late_rows")
    }
    return date_spine.withColumns(
        {
            **counts,
            "max_lag_days": F.when(is_loaded, F.col("max_lag_days")),
            "missing": ~is_loaded,
            "dt": F.col("day"),
        }
    ).select("dt", "row_count", "missing", "repeated_rows", "late_rows", "max_lag_days")


def compute_lag_distribution(landed: DataFrame) -> DataFrame:
    """Return the record count and cumulative share for each lag, in days, between creation and landing."""
    lag = F.datediff("dt", F.col("created_at").cast("date")).alias("lag_days")
    lags = (
        landed.where(F.col("created_at").isNotNull())
        .groupBy(lag)
        .agg(F.count("*").alias("records"))
    )
    # The unpartitioned windows see only one row per lag value, so their size is bounded by the date range.
    running_window = Window.orderBy("lag_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "share_landed",
        F.sum("records").over(running_window) / F.sum("records").over(full_window),
    )


def compact(
    spark: SparkSession,
    folder: str,
    start: date = date.min,
    end: date = date.max,
    schema: StructType | None = None,
) -> DataFrame:
    """Deduplicate and compact a landing folder's partitions from `start` to `end`, and return a report per dt.

    Only partitions with duplicate rows or multiple small files are rewritten, using the files' merged schema unless
    `schema` is given. New files are moved in after their row counts are read back and verified, and only then are
    the old files moved to REPLACED_DIR. An interruption therefore loses no data: at worst a partition contains
    duplicates until the next compaction. Files that land during compaction are not touched.
    """

    def read_range(path: str) -> DataFrame:
        with files.batched_listing(spark):
            df = (spark.read.schema(schema) if schema else spark.read).parquet(
                path, mergeSchema=True
            )
        return df.where(F.col("dt").between(day_literal(start), day_literal(end)))

    landed = read_range(folder)
    names = F.collect_set("_metadata.file_name").alias("names")
    # Count distinct 128-bit row hashes: this shuffles little data and is independent of the deduplication it checks.
    hash_inputs = [
        expr
        for name in map(quoted_name, landed.columns)
        for expr in (F.col(name), F.isnull(name))
    ]
    n_distinct = F.count_distinct(
        *(F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(2))
    ).alias("different_rows")
    is_fragmented = (
        (F.size(names) > 1) & (F.avg("_metadata.file_size") < SMALL_FILE_BYTES)
    ).alias("is_fragmented")
    before = materialize(
        landed.groupBy("dt").agg(
            F.count("*").alias("rows_before"), n_distinct, names, is_fragmented
        )
    )
    to_compact = {
        row.dt: row
        for row in before.where(
            "is_fragmented OR different_rows < rows_before"
        ).collect()
    }

    if to_compact:
        staging = files.TemporaryFolder(spark, files.join(folder, "_compacting"), "run")
        files.partitioned(
            landed.where(is_in_dates("dt", list(to_compact))).distinct(), "dt"
        ).parquet(staging.path, "append")
        written = (
            read_range(staging.path)
            .groupBy("dt")
            .agg(F.count("*").alias("size"), names)
            .collect()
        )
        if {row.dt: row.size for row in written} != {
            day: row.different_rows for day, row in to_compact.items()
        }:
            raise CompactionMismatchError(
                f"the rewritten partitions of {folder} don't have the expected numbers of rows"
            )
        for row in written:
            partition = f"dt={row.dt}"
            live_dir = files.join(folder, partition)
            archive_dir = files.join(folder, REPLACED_DIR, staging.name, partition)
            files.move(spark, row.names, files.join(staging.path, partition), live_dir)
            files.move(spark, to_compact[row.dt].names, live_dir, archive_dir)
        staging.remove()

    after_aggs = F.count("*").alias("rows_after"), F.size(names).cast("long").alias(
        "files_after"
    )
    report = before.join(read_range(folder).groupBy("dt").agg(*after_aggs), "dt")
    removed = F.col("rows_before") - F.col("rows_after")
    return report.select(
        "dt", "rows_before", "rows_after", removed.alias("rows_removed"), "files_after"
    )


def join_orders_with_buyers(database_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich the second shop's orders with buyer name and email, dropping orders with no matching user."""
    buyers = users.select(
        F.col("id").alias("user_id"), F.col("name").alias("customer_name"), "email"
    )
    output_cols = ("order_id", "product_name", "amount", "customer_name", "email")
    return database_orders.join(buyers, "user_id").select(*output_cols)


def union_shop_orders(
    landed_orders: DataFrame, database_orders: DataFrame
) -> DataFrame:
    """Union both shops' orders into one schema, tagged with `origin`. IDs from different origins are unrelated."""
    raw_orders = landed_orders.withColumns(
        {"origin": F.lit("raw_orders"), "amount": parse_amount(F.col("amount"))}
    )
    db_orders = database_orders.drop("quantity").withColumns(
        {
            "origin": F.lit("db_orders"),
            "order_id": F.col("order_id").cast("string"),
            "customer_id": F.col("user_id").cast("string"),
            "amount": F.col("amount").cast("double"),
        }
    )
    all_orders = union_by_name([raw_orders, db_orders]).withColumn(
        "status", trimmed_upper("status")
    )
    return all_orders.select(
        "origin",
        "order_id",
        "customer_id",
        "product_name",
        "amount",
        "status",
        "created_at",
    )
