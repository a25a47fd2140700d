"""Erase dormant customers' PII (names and emails) from the landing folder while preserving all counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import looks_like_email
from smeltery.functions.times import is_in_dates, day_literal
from smeltery.ingest.landing import REPLACED_DIR
from smeltery.operators.joins import lookup
from smeltery.session import default_parallelism
from smeltery.storage import files
from smeltery.storage.scratch import materialize, short_lived_scratch

# Cleaning accepts ERASED_EMAIL as an email and rejects ERASED, so erasure preserves each record's validity.
ERASED, ERASED_EMAIL = "erased", "erased@erased.invalid"


class ErasureMismatchError(RuntimeError):
    """Raised when the rewritten files' row counts differ from the originals, which are left unchanged."""


def erase_dormant_customers(folder: str, landed_orders: DataFrame, cutoff: date) -> int:
    """Erase dormant customers' names and emails in the landing `folder` and return the number of changed rows.

    A customer ID is dormant if none of its customer or order rows landed on or after `cutoff`; rows with a null ID
    are evaluated by their own dt. Only affected files are rewritten, including those archived by compaction. Each is
    replaced atomically and keeps its name, rows and columns, so an interruption neither loses nor duplicates data, no
    old version remains, and a rerun completes the erasure. Downstream tables must be rebuilt afterwards.
    """
    spark = landed_orders.sparkSession
    archives = [
        files.join(folder, REPLACED_DIR, name)
        for name in files.list_names(spark, files.join(folder, REPLACED_DIR))
    ]
    paths = [
        path
        for path in (folder, *archives)
        if files.exists(spark, files.join(path, "dt=*", "[^._]*"))
    ]
    with files.batched_listing(spark):
        customers_by_path = {
            path: spark.read.parquet(path, mergeSchema=True) for path in paths
        }
    is_recent = F.col("dt") >= day_literal(cutoff)
    recent_ids = landed_orders.where(is_recent).select("customer_id")
    if folder in customers_by_path:
        recent_ids = recent_ids.union(
            customers_by_path[folder].where(is_recent).select("customer_id")
        )
    with short_lived_scratch():
        active_ids = materialize(
            recent_ids.distinct().withColumn("_active", F.lit(True))
        )
        return sum(
            _erase_partitions(path, df.where(~is_recent), active_ids)
            for path, df in customers_by_path.items()
        )


def _build_erasure_columns() -> dict[str, Column]:
    email = F.when(looks_like_email(F.col("email")), ERASED_EMAIL).otherwise(ERASED)
    placeholders = {
        "email": email,
        "first_name": F.lit(ERASED),
        "last_name": F.lit(ERASED),
    }
    return {
        name: F.when(F.isnull("_active") & F.isnotnull(name), placeholder).otherwise(
            F.col(name)
        )
        for name, placeholder in placeholders.items()
    }


def _erase_partitions(folder: str, landed: DataFrame, active_ids: DataFrame) -> int:
    spark = landed.sparkSession
    erased = _build_erasure_columns()
    with_file_name = landed.select("*", F.col("_metadata.file_name").alias("_name"))
    flagged = lookup(with_file_name, active_ids, ["customer_id"])
    changes = F.count_if(
        ~F.struct(*erased).eqNullSafe(
            F.struct(*(col.alias(name) for name, col in erased.items()))
        )
    )
    file_stats = flagged.groupBy("dt", "_name").agg(
        F.count("*").alias("size"), changes.alias("changes")
    )
    staging_key = F.concat(F.lit("f"), F.sha2(F.concat_ws("/", "dt", "_name"), 224))
    affected_files = materialize(
        file_stats.where("changes > 0").withColumn("draft", staging_key)
    )
    changes_by_day = dict(affected_files.groupBy("dt").sum("changes").collect())
    if not changes_by_day:
        return 0

    candidates = flagged.where(is_in_dates("dt", changes_by_day))
    rows = lookup(
        candidates,
        affected_files.select("dt", "_name", "draft"),
        ["dt", "_name"],
        "inner",
    ).withColumns(erased)
    num_partitions = max(
        default_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    staging = files.TemporaryFolder(spark, files.join(folder, "_erasing"), "run")
    try:
        by_file = rows.drop("dt", "_name", "_active").repartition(
            num_partitions, "draft"
        )
        by_file.write.option("maxRecordsPerFile", 0).parquet(
            staging.path, "append", partitionBy="draft"
        )
        with files.batched_listing(spark):
            staged = spark.read.schema("customer_id string, draft string").parquet(
                staging.path
            )
        written = staged.groupBy(
            "draft", F.col("_metadata.file_name").alias("draft_file")
        ).count()
        swaps = materialize(
            affected_files.join(written, "draft", "left").withColumnRenamed(
                "_name", "landed_file"
            )
        )
        if not swaps.where("NOT size <=> count").isEmpty():
            raise ErasureMismatchError(
                f"the rewritten files of {folder} don't have the expected numbers of rows"
            )
        for swap in swaps.toLocalIterator():
            staged_path = files.join(
                staging.path, f"draft={swap.draft}", swap.draft_file
            )
            files.update(
                spark,
                files.join(folder, f"dt={swap.dt}", swap.landed_file),
                staged_path,
            )
    finally:
        staging.remove()
    return sum(changes_by_day.values())
