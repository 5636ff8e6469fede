"""Banking warehouse jobs: load raw postings, validate staging tables, and build a mart and daily totals."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from spokehouse.functions.money import MONEY_TYPE
from spokehouse.functions.text import normalize_whitespace
from spokehouse.operators.constraints import (
    Check,
    ConstraintViolation,
    ForeignKey,
    NotNull,
    PrimaryKey,
    count_violations,
    failed,
    passed,
    with_first_violation,
)
from spokehouse.operators.joins import semi_join
from spokehouse.operators.postings import (
    CURRENT_POSTINGS_SQL,
    get_current_postings,
    get_latest_postings,
)
from spokehouse.plans.materialize import cached, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.literals import create_values_df
from spokehouse.sources.stored import WriteDistribution, StoredTable
from spokehouse.sources.tables import CUSTOMER_ATTRIBUTES, read_table, read_tables

TRANSACTION_RULES = (
    NotNull("has_account", ["account_id"]),
    NotNull("has_date", ["transaction_date"]),
    Check("positive_amount", "amount IS NOT NULL AND amount > 0"),
    Check("known_type", "txn_type IS NOT NULL AND txn_type IN ('credit', 'debit')"),
)
TRANSACTION_KEY = PrimaryKey("transaction_key", ["txn_id"])
CUSTOMER_KEY = PrimaryKey("customer_key", ["customer_id"])

# Violations of this constraint are recorded as a warning and do not block the mart build.
OWNER_FOREIGN_KEY = ForeignKey("known_owner", "user_id", "customers", "customer_id")


class BankingWarehouse:
    """Raw, staging and mart layers. Each reads the previous layer's tables, and writes are idempotent per run."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark = spark
        self.raw_transactions = StoredTable(spark, f"{warehouse}/raw/transactions")
        self.raw_customers = StoredTable(spark, f"{warehouse}/raw/customers")
        self.transactions = StoredTable(spark, f"{warehouse}/staging/transactions")
        self.customers = StoredTable(spark, f"{warehouse}/staging/customers")
        self.quarantine = StoredTable(spark, f"{warehouse}/staging/quarantine")
        self.test_results = StoredTable(spark, f"{warehouse}/test_results")
        self.mart = StoredTable(spark, f"{warehouse}/marts/account_days")

    def load_raw(self, postings: DataFrame, customers: DataFrame, run: str) -> None:
        """Load both sources into the raw layer unchanged."""
        run_concurrently(
            self.spark,
            lambda: self.raw_transactions.replace(postings, run),
            lambda: self.raw_customers.replace(customers, run),
        )

    def stage(self, run: str) -> None:
        """Stage the latest record per transaction, quarantining invalid ones, and normalize customer whitespace."""
        current_postings = get_current_postings(
            self.raw_transactions.read().drop("memo")
        )
        normalized_cols = {
            name: normalize_whitespace(col(name)) for name in CUSTOMER_ATTRIBUTES
        }
        with cached(
            with_first_violation(current_postings, TRANSACTION_RULES)
        ) as validated:
            run_concurrently(
                self.spark,
                lambda: self.transactions.replace(passed(validated), run),
                lambda: self.quarantine.replace(failed(validated), run),
                lambda: self.customers.replace(
                    self.raw_customers.read().withColumns(normalized_cols), run
                ),
            )

    def test(self, run: str) -> None:
        """Validate the staging tables, record the results and raise ``ConstraintViolation`` on any error."""
        customers = self.customers.read()
        rules = [TRANSACTION_KEY, *TRANSACTION_RULES, OWNER_FOREIGN_KEY]
        transaction_violations, customer_violations = run_concurrently(
            self.spark,
            lambda: count_violations(
                self.transactions.read(), rules, {"customers": customers}
            ),
            lambda: count_violations(customers, [CUSTOMER_KEY]),
        )
        results = [
            (
                run,
                name,
                count,
                (
                    "passed"
                    if not count
                    else "warning" if name == OWNER_FOREIGN_KEY.name else "error"
                ),
            )
            for name, count in (transaction_violations | customer_violations).items()
        ]
        schema = "run string, test string, failed bigint, status string"
        self.test_results.append(create_values_df(self.spark, results, schema), run)
        errors = [name for _, name, _, status in results if status == "error"]
        if errors:
            raise ConstraintViolation(f"The staging tables fail {', '.join(errors)}")

    def build_mart(self, run: str) -> None:
        self.mart.replace(
            account_days(self.transactions.read(), self.customers.read()), run
        )


def account_days(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute daily flows and running balance per account. Pre-aggregation limits the window to one row per day."""

    def sum_amount(txn_type: str) -> Column:
        return F.sum(
            when(col("txn_type") == txn_type, col("amount")).otherwise(0)
        ).cast(MONEY_TYPE)

    running_window = (
        Window.partitionBy("account_id")
        .orderBy("transaction_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        transactions.groupBy("account_id", "transaction_date", "user_id")
        .agg(
            F.count("*").alias("count"),
            sum_amount("credit").alias("credits"),
            sum_amount("debit").alias("debits"),
        )
        .join(customers, col("user_id") == col("customer_id"), "left")
        .groupBy("account_id", "transaction_date")
        .agg(
            F.sum("count").alias("transactions"),
            F.sum(when(col("customer_id").isNull(), col("count")).otherwise(0)).alias(
                "unowned"
            ),
            F.sum("credits").alias("credits"),
            F.sum("debits").alias("debits"),
        )
        .withColumn("net_flow", col("credits") - col("debits"))
        .withColumn("balance", F.sum("net_flow").over(running_window))
    )


def build_banking_marts(
    postings: DataFrame, customers: DataFrame, warehouse: str, run: str
) -> DataFrame:
    """Build all layers and return the mart. Pass the same ``run`` name to resume an interrupted run."""
    banking_warehouse = BankingWarehouse(postings.sparkSession, warehouse)
    if run not in banking_warehouse.mart.batches:
        banking_warehouse.load_raw(postings, customers, run)
        banking_warehouse.stage(run)
        banking_warehouse.test(run)
        banking_warehouse.build_mart(run)
    return banking_warehouse.mart.read()


def banking_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the mart of daily net flow and balance per account."""
    postings, customers = read_tables(
        spark, data_dir, "bank_transactions", "retail_customers"
    )
    return build_banking_marts(
        postings, customers, create_work_folder(spark, "banking"), run="first"
    )


BANKING_MARTS_SQL = f"""
    SELECT *, sum(net_flow) OVER (PARTITION BY account_id ORDER BY transaction_date) AS balance FROM (
        SELECT account_id, transaction_date, count(*) AS transactions, count(*) - count(customer_id) AS unowned,
            coalesce(sum(amount) FILTER (txn_type = 'credit'), 0) AS credits,
            coalesce(sum(amount) FILTER (txn_type = 'debit'), 0) AS debits, credits - debits AS net_flow
        FROM ({CURRENT_POSTINGS_SQL}) LEFT JOIN retail_customers ON customer_id = user_id
        WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0
            AND txn_type IN ('credit', 'debit')
        GROUP BY account_id, transaction_date
    )
"""


def _totals_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark,
        path,
        partition_by="transaction_date",
        spread=WriteDistribution.BY_PARTITION,
    )


def _daily_totals(postings: DataFrame) -> DataFrame:
    return (
        get_latest_postings(
            postings.select("txn_id", "loaded_at", "transaction_date", "amount")
        )
        .dropna(subset=["transaction_date"])
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("transactions"),
            zeroifnull(F.sum("amount")).cast(MONEY_TYPE).alias("total_amount"),
        )
    )


def store_daily_totals(postings: DataFrame, table: str) -> None:
    """Overwrite ``table`` with the transaction count and total amount per date."""
    _totals_table(postings.sparkSession, table).replace(_daily_totals(postings))


def backfill_daily_totals(
    postings: DataFrame, table: str, first_date: date, last_date: date
) -> DataFrame:
    """Recompute and overwrite only the partitions in a date range, and return the full table.

    A correction can move a transaction to another date, so this reads all versions of any transaction
    that was ever dated in the range. Partitions with no remaining transactions are dropped.
    """
    in_range = col("transaction_date").between(first_date, last_date)
    dates = [
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    affected_postings = semi_join(postings, postings.where(in_range), "txn_id")
    totals_table = _totals_table(postings.sparkSession, table)
    totals_table.replace_partitions(
        dates, _daily_totals(affected_postings).where(in_range)
    )
    return totals_table.read()


def daily_totals_backfill(
    spark: SparkSession,
    data_dir: str,
    first_load_before: datetime = datetime(2020, 1, 1, tzinfo=timezone.utc),
    first_date: date = date(2019, 12, 10),
    last_date: date = date(2019, 12, 31),
) -> DataFrame:
    """Run the initial load of daily totals, backfill a date range from all postings and return the table."""
    postings = read_table(spark, data_dir, "bank_transactions")
    table = create_work_folder(spark, "daily-totals")
    store_daily_totals(postings.where(col("loaded_at") < first_load_before), table)
    return backfill_daily_totals(postings, table, first_date, last_date)


DAILY_TOTALS_BACKFILL_SQL = """
    SELECT transaction_date, count(*) AS transactions, coalesce(sum(amount), 0) AS total_amount FROM (
        FROM (SELECT *, unnest([false, true]) AS backfilled FROM bank_transactions)
        WHERE backfilled OR loaded_at < TIMESTAMPTZ '2020-01-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY backfilled, txn_id ORDER BY loaded_at DESC) = 1
    ) WHERE backfilled = (transaction_date BETWEEN DATE '2019-12-10' AND DATE '2019-12-31') GROUP BY ALL
"""
