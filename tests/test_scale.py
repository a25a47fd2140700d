"""Tests that inspect query plans to verify optimizations for large and skewed tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.incremental.orders import CurrentOrders
from smeltery.operators import joins
from smeltery.operators.joins import having_key, lacking_key, lookup, spread_join
from smeltery.operators.latest import latest_per_key
from smeltery.operators.sequences import last_before, build_sequences, sum_before
from smeltery.plans import gold, silver
from smeltery.plans.current import current_orders
from smeltery.plans.warehouse import RunConfig
from smeltery.quality.inflation import sales_inflation
from smeltery.session import BROADCAST_LIMIT, ROWS_PER_TASK, scoped_settings
from smeltery.sources.tables import raw_customers, raw_orders
from smeltery.storage import table as stored_tables
from smeltery.storage.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.rows import DAY, order, orders

ROWS = 60_000
# The JVM does not JIT-compile methods above this bytecode size, so they run much more slowly.
MAX_JIT_METHOD_BYTES = 8000


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def get_max_codegen_method_size(df: DataFrame) -> int:
    with scoped_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_query_plan(df.select("*"), "codegen"),
                ),
            )
        )


def get_max_task_rows(df: DataFrame, column: str) -> int:
    """Return the maximum number of rows produced by any task in the final stage."""
    partition_stats_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(column)
    )
    return max(size for (size,) in collect_sorted_rows(partition_stats_df, "size"))


@pytest.fixture(scope="module")
def cluster(spark):
    """Create a session with size thresholds low enough to treat ROWS rows as a large table."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT, -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


@pytest.fixture(scope="module")
def skewed(cluster) -> DataFrame:
    """Generate skewed orders where one customer accounts for a third of the rows."""
    customer_id = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).cast("string")
    )
    default_cols = {name: F.lit(value) for name, value in order().items()}
    id_cols = {
        "order_id": F.md5(F.col("id").cast("string")),
        "customer_id": customer_id,
    }
    return cluster.range(ROWS, numPartitions=16).withColumns(default_cols | id_cols)


@pytest.mark.parametrize(
    "join",
    [
        lambda df, keys_df: lookup(
            df, keys_df.groupBy("customer_id").count(), ["customer_id"], "inner"
        ),
        having_key,
        lambda df, keys_df: lacking_key(df, keys_df.where("customer_id <> '0'")),
        silver.clean_orders,
    ],
    ids=["lookup", "having_key", "lacking_key", "clean_orders"],
)
def test_joins_split_skewed_key_across_tasks(cluster, skewed, join):
    keys_df = cluster.range(4000).select(
        F.col("id").cast("string").alias("customer_id")
    )
    assert get_max_task_rows(join(skewed, keys_df), "order_id") < ROWS / 10


@pytest.mark.parametrize(
    "join",
    [
        silver.clean_orders,
        lambda left_df, right_df: spread_join(left_df, right_df, ["customer_id"]),
    ],
    ids=["clean_orders", "spread_join"],
)
def test_join_output_is_balanced_when_both_sides_are_skewed(cluster, skewed, join):
    duplicate_customers_df = cluster.range(12_001).withColumn(
        "customer_id", F.when(F.col("id") < 2, "1").otherwise("0")
    )
    joined_df = join(skewed.where("id < 300").drop("id"), duplicate_customers_df)
    expected_count = 100 * 11_999 + 2
    assert (
        joined_df.count() == expected_count
        and get_max_task_rows(joined_df, "order_id") < expected_count / 8
    )


@pytest.mark.parametrize("group", [["customer_id"], []])
def test_sequences_split_skewed_group_across_tasks(skewed, group):
    sequences = build_sequences(skewed, group, ["order_id"]).measure(
        earlier=sum_before(F.lit(1))
    )
    assert get_max_task_rows(sequences.rows, "earlier") < ROWS / 5


def test_chained_measures_share_one_shuffle(spark):
    sequences = build_sequences(
        spark.range(10).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    chained = sequences.measure(earlier=sum_before(F.lit(1))).measure(
        previous=last_before(F.col("earlier"))
    )
    assert get_query_plan(chained.rows).count("hashpartitioning(") == 1


def test_sequence_plan_stays_small_with_max_range_boundaries(cluster):
    session = cluster.newSession()
    session.conf.set(BROADCAST_LIMIT, -1)
    session.conf.set(ROWS_PER_TASK, 2)
    sequences = build_sequences(session.range(ROWS), [], ["id"]).measure(
        earlier=sum_before(F.lit(1))
    )
    chained_df = sequences.measure(previous=last_before(F.col("earlier"))).rows
    assert (
        len(get_query_plan(chained_df)) < 100_000
        and get_max_codegen_method_size(chained_df) <= MAX_JIT_METHOD_BYTES
    )
    assert chained_df.where("earlier = id AND previous = id - 1").count() == ROWS - 1


def test_order_versions_are_partially_deduplicated_before_shuffle(spark, sample_data):
    plan = get_query_plan(current_orders(raw_orders(spark, sample_data)))
    assert plan.count("hashpartitioning(") == 1 and plan.index(
        "1, Partial"
    ) < plan.index("hashpartitioning(")


def test_orders_are_parsed_once_with_predicate_pushdown_and_column_pruning(
    spark, sample_data
):
    valid_df = silver.valid_orders(raw_orders(spark, sample_data))
    plan = get_query_plan(valid_df.where(F.col("dt") == DAY).select("order_date_only"))
    assert plan.count("try_cast(substring(order_date") == 1
    assert (
        re.search(r"PushedFilters: .*EqualTo\(dt,2024-12-01\)", plan)
        and "quantity" not in plan
    )


def test_incremental_run_prunes_row_groups(spark, tmp_path):
    orders(spark, order()).write.partitionBy("dt").parquet(str(tmp_path / "orders"))
    plan = get_query_plan(RunConfig(DAY).batch_of(raw_orders(spark, str(tmp_path))))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)


def test_daily_sales_aggregates_before_single_partition_window(spark, sample_data):
    plan = get_query_plan(
        gold.daily_sales(silver.valid_orders(raw_orders(spark, sample_data)))
    )
    assert plan.count("SinglePartition") == 1 and plan.rindex(
        "HashAggregate"
    ) < plan.index("SinglePartition")


def has_rank_limit_between_shuffles(df: DataFrame) -> bool:
    """Return whether the partial WindowGroupLimit runs between an AQE rebalance and the shuffle by key."""
    plan_nodes = re.findall(
        r"Exchange .*|WindowGroupLimit .*", get_query_plan(df, "simple")
    )
    return bool(
        re.search(
            r"ENSURE_REQUIREMENTS.*\n.*Partial\n.*REBALANCE_PARTITIONS_BY_COL",
            "\n".join(plan_nodes),
        )
    )


def test_inflation_report_avoids_sorting_entire_input_splits(cluster, sample_data):
    report_df = sales_inflation(
        raw_orders(cluster, sample_data), raw_customers(cluster, sample_data)
    )
    assert has_rank_limit_between_shuffles(report_df)


def test_load_deduplication_avoids_sorting_entire_input_splits(
    spark_at_scale, tmp_path
):
    store = CurrentOrders(spark_at_scale, str(tmp_path))
    for amount in ("1", "2"):
        store.upsert(orders(spark_at_scale, order(amount=amount)))
    assert has_rank_limit_between_shuffles(store.read()) and collect_sorted_rows(
        store.read(), "amount"
    ) == [(2,)]


def test_daily_aggregates_are_not_shuffled_per_customer(spark, sample_data):
    plan = get_query_plan(
        gold.daily_sales(silver.valid_orders(raw_orders(spark, sample_data)))
    )
    customer_aggregates = re.findall(
        r"Keys \[2\]: .*customer_id.*\nFunctions(.*)", plan
    )
    assert set(customer_aggregates) == {": []"}


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute `df` and return the total row count across its shuffle stages."""
    df.collect()
    counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(df))
    assert counts
    return sum(map(float, counts))


def generate_orders(spark, count: int, **overrides) -> DataFrame:
    """Generate `count` orders, each with a distinct customer."""
    default_cols = {name: F.lit(value) for name, value in order(**overrides).items()}
    id_cols = dict.fromkeys(("order_id", "customer_id"), F.col("id").cast("string"))
    return (
        spark.range(count, numPartitions=2)
        .withColumns(default_cols | id_cols)
        .drop("id")
    )


def test_initial_load_ranks_only_potential_duplicates(
    spark_at_scale, tmp_path, monkeypatch
):
    ranked_row_counts = []

    def latest_per_key_spy(df: DataFrame, *args) -> DataFrame:
        ranked_row_counts.append(df.count())
        return latest_per_key(df, *args)

    monkeypatch.setattr(stored_tables, "latest_per_key", latest_per_key_spy)
    store = CurrentOrders(spark_at_scale, str(tmp_path))
    store.upsert(
        generate_orders(spark_at_scale, 5000).union(
            generate_orders(spark_at_scale, 50, amount="20")
        )
    )
    assert collect_sorted_rows(store.read().groupBy("amount").count()) == [
        (10, 4950),
        (20, 50),
    ]
    assert 100 <= sum(ranked_row_counts) < 500


def test_reading_changes_after_compaction_avoids_shuffling_unchanged_orders(
    spark_at_scale, tmp_path
):
    store = CurrentOrders(spark_at_scale, str(tmp_path))
    store.upsert(generate_orders(spark_at_scale, 5000))
    store.upsert(generate_orders(spark_at_scale, 50, amount="20"))
    store.table.settle()
    changes_df = store.changes_since(1)
    assert collect_sorted_rows(changes_df.groupBy("amount").sum("copies")) == [
        (10, -50),
        (20, 50),
    ]
    assert count_shuffled_rows(changes_df) < 500


def test_merge_on_read_shuffles_few_existing_orders(spark_at_scale, tmp_path):
    store = CurrentOrders(spark_at_scale, str(tmp_path))
    store.upsert(generate_orders(spark_at_scale, 5000))
    store.upsert(generate_orders(spark_at_scale, 50, amount="20"))
    assert collect_sorted_rows(store.read().groupBy("amount").count()) == [
        (10, 4950),
        (20, 50),
    ]
    assert count_shuffled_rows(store.read()) < 1000


@pytest.mark.parametrize("fits", [True, False])
def test_customer_join_avoids_sort_when_build_partitions_fit_in_memory(
    cluster, skewed, monkeypatch, fits
):
    if not fits:
        monkeypatch.setattr(joins, "MAX_HASHED_BYTES", 0)
    accepted_customers_df = materialize(
        cluster.range(4000).select(F.col("id").cast("string").alias("customer_id"))
    )
    matched_df = silver.filter_by_accepted_customers(skewed, accepted_customers_df)
    assert ("Sort" not in get_query_plan(matched_df)) is fits
    assert matched_df.count() == skewed.where("int(customer_id) < 4000").count()
    assert get_max_task_rows(matched_df, "order_id") < ROWS / 10
