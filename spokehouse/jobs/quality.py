"""Data quality checks for the retail tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    NotNull,
    PrimaryKey,
    Rule,
    Unique,
    find_violations,
)
from spokehouse.plans.materialize import create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.literals import create_values_df
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_tables

RETAIL_RULES = {
    "retail_customers": [
        Unique("email_unique", ["email"]),
        NotNull("phone_not_null", ["phone"]),
    ],
    "loyalty_requests": [PrimaryKey("card_primary_key", ["card_number"])],
    "products": [NotNull("list_price_not_null", ["list_price"])],
    "staffs": [ForeignKey("manager_known", "manager_id", "staffs", "staff_id")],
    "retail_orders": [
        Check("ship_date_valid", "shipped_date >= order_date"),
        ForeignKey("customer_known", "customer_id", "retail_customers", "customer_id"),
    ],
    "order_items": [
        Check("quantity_positive", "quantity > 0"),
        Check("discount_range", "discount BETWEEN 0 AND 1"),
        ForeignKey("order_known", "order_id", "retail_orders", "order_id"),
        ForeignKey("product_known", "product_id", "products", "product_id"),
    ],
    "stocks": [Check("quantity_not_negative", "quantity >= 0")],
}


@dataclass(frozen=True)
class QualityReport:
    """Checked and failed row counts per rule, and the failed rule names as ``<table>.<rule>``."""

    rows: DataFrame
    failed_rules: list[str]


def check_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Sequence[Rule]],
    output: str,
) -> QualityReport:
    """Evaluate each table's rules in one pass, and write the violating rows and per-rule counts."""

    def check_table(name: str) -> list[tuple[str, str, int, int]]:
        violations = StoredTable(spark, f"{output}/violations/{name}")
        violations.replace(find_violations(tables[name], rules[name], parents=tables))
        row_count = tables[name].count()
        failure_counts = dict(violations.read().groupBy("rule").count().collect())
        return [
            (name, rule.name, row_count, failure_counts.get(rule.name, 0))
            for rule in rules[name]
        ]

    counts = [
        row
        for results in run_concurrently(
            spark, *(partial(check_table, name) for name in rules)
        )
        for row in results
    ]
    report = StoredTable(spark, f"{output}/report")
    report.replace(
        create_values_df(
            spark,
            counts,
            "table_name string, rule string, checked bigint, failed bigint",
        )
    )
    return QualityReport(
        report.read(), [f"{name}.{rule}" for name, rule, _, failed in counts if failed]
    )


def check_retail_tables(
    spark: SparkSession, source_dir: str, output: str, fail: bool = True
) -> DataFrame:
    """Validate the retail tables and write the report, then raise if ``fail`` is set and any rule failed."""
    tables = dict(zip(RETAIL_RULES, read_tables(spark, source_dir, *RETAIL_RULES)))
    report = check_tables(spark, tables, RETAIL_RULES, output)
    if fail and report.failed_rules:
        raise ConstraintViolation(f"Failed rules: {', '.join(report.failed_rules)}")
    return report.rows


def retail_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked and failed row counts for each rule on the retail tables."""
    return check_retail_tables(
        spark, data_dir, create_work_folder(spark, "quality"), fail=False
    )


_FAILS_SQL = (
    ("retail_customers", "email_unique", "count(*) OVER (PARTITION BY email) > 1"),
    ("retail_customers", "phone_not_null", "phone IS NULL"),
    (
        "loyalty_requests",
        "card_primary_key",
        "count(card_number) OVER (PARTITION BY card_number) <> 1",
    ),
    ("products", "list_price_not_null", "list_price IS NULL"),
    ("staffs", "manager_known", "manager_id NOT IN (SELECT staff_id FROM staffs)"),
    ("retail_orders", "ship_date_valid", "shipped_date < order_date"),
    (
        "retail_orders",
        "customer_known",
        "customer_id NOT IN (SELECT customer_id FROM retail_customers)",
    ),
    ("order_items", "quantity_positive", "quantity <= 0"),
    ("order_items", "discount_range", "discount < 0 OR discount > 1"),
    (
        "order_items",
        "order_known",
        "order_id NOT IN (SELECT order_id FROM retail_orders)",
    ),
    (
        "order_items",
        "product_known",
        "product_id NOT IN (SELECT product_id FROM products)",
    ),
    ("stocks", "quantity_not_negative", "quantity < 0"),
)
RETAIL_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked, count(*) FILTER (fails) AS failed "
    f"FROM (SELECT {condition} AS fails FROM {table})"
    for table, rule, condition in _FAILS_SQL
)
