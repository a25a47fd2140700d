"""Run data tests as a single Spark query and store their results."""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from smeltery.operators.joins import union_by_name
from smeltery.plans.warehouse import MODELS, TEST_RESULTS, Warehouse
from smeltery.quality.checks import (
    AcceptedValues,
    DataTest,
    NotNull,
    Relationships,
    TableLoader,
    Unique,
    ValueTest,
)
from smeltery.session import create_local_dataframe
from smeltery.storage.table import StoredTable

# Longer test lists are split into batches so that no single query is too large to plan.
TESTS_PER_QUERY = 500

# Downstream models of each raw table, with the silver model first.
MODELS_BY_SOURCE = {
    "raw_customers": ("silver_customers", "gold_customer_metrics"),
    "raw_orders": ("silver_orders", "gold_daily_sales"),
}

_RESULTS_SCHEMA = "table_name string, column_name string, test_name string, rows_checked long, failures long, passed boolean"


class DataTestsFailed(UserWarning):
    """One or more data tests failed. Callers can raise it or issue it as a warning."""


@dataclass(frozen=True)
class QualityReport:
    """The stored results of a test run, and the failure count of each failed test."""

    results: DataFrame
    failed: Mapping[DataTest, int]

    def raise_for_failures(self) -> None:
        if self.failed:
            raise self._failure()

    def warn_of_failures(self) -> None:
        if self.failed:
            warnings.warn(self._failure(), stacklevel=2)

    def _failure(self) -> DataTestsFailed:
        messages = (
            f"{test.kind} on {test.table}.{test.column}: {count}"
            for test, count in self.failed.items()
        )
        return DataTestsFailed("; ".join(messages))


@dataclass(frozen=True)
class _TestCounts:
    rows_checked: int
    failures: int


def run_tests(
    tests: Sequence[DataTest], tables: TableLoader, results_table: StoredTable
) -> QualityReport:
    """Run every test, even if some fail, and write one row per test to `results_table`."""
    test_counts = _collect_test_counts(tests, tables)
    rows = [
        (
            test.table,
            test.column,
            test.kind,
            counts.rows_checked,
            counts.failures,
            counts.failures == 0,
        )
        for test, counts in test_counts.items()
    ]
    results_table.replace(
        create_local_dataframe(results_table.spark, rows, _RESULTS_SCHEMA)
    )
    return QualityReport(
        results_table.read(),
        {
            test: counts.failures
            for test, counts in test_counts.items()
            if counts.failures
        },
    )


def run_warehouse_tests(
    warehouse: Warehouse, tests: Sequence[DataTest]
) -> QualityReport:
    """Test a warehouse's models and raw tables (raw_customers, raw_orders), writing the results to test_results."""

    def load_table(name: str) -> DataFrame:
        return (
            warehouse.landed(name.removeprefix("raw_"))
            if name.startswith("raw_")
            else warehouse.read(name)
        )

    return run_tests(tests, load_table, warehouse.table(TEST_RESULTS))


def run_warehouse_rules(warehouse: Warehouse, rules: DataFrame) -> DataFrame:
    """Apply `run_rules` to a warehouse's raw tables and built models, writing the results to rule_results."""
    raw_tables = {
        f"raw_{name}": warehouse.landed(name)
        for name, model in MODELS.items()
        if model.layer == "bronze"
    }
    built_models = {
        name: warehouse.read(name) for name in MODELS if warehouse.table(name).exists()
    }
    return run_rules(rules, raw_tables | built_models, warehouse.table("rule_results"))


def run_rules(
    rules: DataFrame, tables: Mapping[str, DataFrame], results_table: StoredTable
) -> DataFrame:
    """Run the tests declared in a rule table, and write each rule's `outcome` and `failures` to `results_table`.

    The outcome is 'pass' or 'fail', or 'error' if the rule is incomplete or references an unknown table, column or
    test. Rules are collected to the driver because they are configuration used to plan the queries.
    """
    rule_rows = rules.collect()
    outcomes = _evaluate_outcomes(
        [_build_test_from_rule(rule, tables) for rule in rule_rows], tables
    )
    rows = [(rule.rule_id, *outcome) for rule, outcome in zip(rule_rows, outcomes)]
    results_table.replace(
        create_local_dataframe(
            results_table.spark, rows, "rule_id long, outcome string, failures long"
        )
    )
    return results_table.read()


def run_layer_rules(warehouse: Warehouse, rules: DataFrame) -> QualityReport:
    """Run a rule table on the built silver and gold models, and store a row per rule and model in layer_rule_results.

    A rule on a raw table is applied to its downstream models, showing which failures remain after cleaning. A raw
    table used as a parent resolves to its silver model. Rules on other tables are ignored. Outcomes are the same as
    in `run_rules`, plus 'absent' if the model lacks the column.
    """
    tables = {
        model: warehouse.read(model)
        for models in MODELS_BY_SOURCE.values()
        for model in models
    }
    tables |= {source: tables[models[0]] for source, models in MODELS_BY_SOURCE.items()}
    model_rules = [
        Row(**{**rule.asDict(), "table_name": model})
        for rule in rules.where(F.col("table_name").isin(*tables)).toLocalIterator()
        for model in MODELS_BY_SOURCE.get(rule.table_name, [rule.table_name])
    ]
    tests = [_build_test_from_rule(rule, tables) for rule in model_rules]
    rows = []
    failed = {}
    for rule, test, (outcome, failures) in zip(
        model_rules, tests, _evaluate_outcomes(tests, tables)
    ):
        has_column = rule.column_name in tables[rule.table_name].columns
        rows.append(
            (
                rule.rule_id,
                rule.table_name,
                outcome if has_column else "absent",
                failures,
            )
        )
        if failures:
            failed[test] = failures
    results_table = warehouse.table("layer_rule_results")
    results_table.replace(
        create_local_dataframe(
            results_table.spark,
            rows,
            "rule_id long, model string, outcome string, failures long",
        )
    )
    return QualityReport(results_table.read(), failed)


def _evaluate_outcomes(
    tests: Sequence[DataTest | None], tables: Mapping[str, DataFrame]
) -> list[tuple[str, int | None]]:
    """Return each test's outcome and failure count. A None test represents an invalid rule."""
    test_counts = _collect_test_counts(
        [test for test in tests if test], tables.__getitem__
    )
    failure_counts = (test_counts[test].failures if test else None for test in tests)
    return [
        ("error" if failures is None else "fail" if failures else "pass", failures)
        for failures in failure_counts
    ]


def _build_test_from_rule(
    rule: Row, tables: Mapping[str, DataFrame]
) -> DataTest | None:
    def column_exists(ref: Row | None) -> bool:
        return (
            bool(ref)
            and ref.table_name in tables
            and ref.column_name in tables[ref.table_name].columns
        )

    if not column_exists(rule):
        return None
    target = (rule.table_name, rule.column_name)
    match rule.test_name:
        case NotNull.kind:
            return NotNull(*target)
        case Unique.kind:
            return Unique(*target)
        case AcceptedValues.kind if rule.accepted_values is not None:
            return AcceptedValues(
                *target,
                tuple(value for value in rule.accepted_values if value is not None),
            )
        case Relationships.kind if column_exists(rule.parent):
            return Relationships(
                *target, rule.parent.table_name, rule.parent.column_name
            )
    return None


def _collect_test_counts(
    tests: Sequence[DataTest], tables: TableLoader
) -> dict[DataTest, _TestCounts]:
    """Collect the row count and failure count for each distinct test."""
    tests, counts = list(dict.fromkeys(tests)), {}
    indexed_tests = sorted(
        enumerate(tests), key=lambda entry: (entry[1].table, entry[1].column)
    )
    for start in range(0, len(tests), TESTS_PER_QUERY):
        labels = {
            test: f"test {index}"
            for index, test in indexed_tests[start : start + TESTS_PER_QUERY]
        }
        for row in count_failures(labels, tables).collect():
            counts.update(row.counts)
    return {
        test: _TestCounts(counts[f"table {test.table}"], counts[f"test {index}"])
        for index, test in enumerate(tests)
    }


def count_failures(labels: Mapping[DataTest, str], tables: TableLoader) -> DataFrame:
    """Return a `counts` map column with failure counts keyed by test label and row counts keyed by 'table <name>'.

    A table's row count and not-null tests share one scan. A column's other tests share one value count aggregation.
    """
    sources, agg_exprs = {}, defaultdict(list)
    for test, label in labels.items():
        if test.table not in sources:
            sources[test.table], agg_exprs[test.table] = tables(test.table), [
                F.lit(f"table {test.table}"),
                F.count("*"),
            ]
        if isinstance(test, ValueTest):
            key = test.table, test.column
            counts_df = (
                sources[key]
                if key in sources
                else test.value_counts(sources[test.table])
            )
            sources[key], failures = test.failures_among(counts_df, tables)
        else:
            key, failures = test.table, F.count_if(test.value.isNull())
        agg_exprs[key] += [F.lit(label), failures]
    return union_by_name(
        df.agg(F.create_map(*agg_exprs[key]).alias("counts"))
        for key, df in sources.items()
    )
