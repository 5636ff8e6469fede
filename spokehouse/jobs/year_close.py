"""Run the year-end close as a SQL procedure with error handling, defined in ``close_year.sql``."""

import uuid
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.sales import ORDER_VALUES_SQL
from spokehouse.plans.materialize import create_work_folder
from spokehouse.sources.catalog import create_namespace, create_table, identifier
from spokehouse.sources.stored import distinct_values
from spokehouse.sources.tables import read_tables

_REVENUE_SCHEMA = "call_id string, year int, store_id bigint, net_revenue decimal(38,4)"
_LOG_SCHEMA = (
    "call_id string, called_at timestamp, year int, status string, bad_orders bigint, stores bigint, "
    "net_revenue decimal(38,4), message string"
)


class YearClose:
    """The year-end close procedure and its tables and views in one namespace.

    The tables are append-only. The ``store_revenue`` view exposes the rows of each year's latest logged call,
    so a call atomically replaces its year when it is logged. If it fails before then, its rows are never visible.
    """

    def __init__(
        self, orders: DataFrame, lines: DataFrame, warehouse: str, namespace: str
    ):
        self.spark = spark = orders.sparkSession
        self.namespace = namespace
        self._names = {
            "orders": f"{namespace}_orders",
            "lines": f"{namespace}_lines",
            "revenue": f"{namespace}.revenue_by_call",
            "log": f"{namespace}.call_log",
        }
        orders.createOrReplaceTempView(self._names["orders"])
        lines.createOrReplaceTempView(self._names["lines"])
        create_namespace(spark, namespace, warehouse)
        create_table(
            spark,
            self._names["revenue"],
            _REVENUE_SCHEMA,
            f"{warehouse}/revenue_by_call",
        )
        create_table(spark, self._names["log"], _LOG_SCHEMA, f"{warehouse}/call_log")
        prefix = identifier(namespace)
        spark.sql(f"""
            CREATE OR REPLACE VIEW {prefix}.latest_calls AS
            SELECT latest.* FROM (SELECT max_by(struct(*), called_at) AS latest FROM {prefix}.call_log GROUP BY year)
        """)
        spark.sql(f"""
            CREATE OR REPLACE VIEW {prefix}.store_revenue AS
            SELECT year, store_id, net_revenue
            FROM {prefix}.revenue_by_call SEMI JOIN {prefix}.latest_calls USING (call_id)
        """)

    def call(self, year: int) -> None:
        """Run the procedure for one year. Validation failures are logged rather than raised."""
        procedure_sql = files(__package__).joinpath("close_year.sql").read_text()
        self.spark.sql(
            procedure_sql,
            args={"year": year, "call_id": uuid.uuid4().hex, **self._names},
        )

    def outcomes(self) -> DataFrame:
        """Return the log entry of the latest call for each year."""
        latest_calls = self.spark.table(f"{self.namespace}.latest_calls")
        return latest_calls.select(
            "year", "status", "bad_orders", "stores", "net_revenue"
        )


def close_years(
    orders: DataFrame,
    lines: DataFrame,
    warehouse: str,
    years: Sequence[int] = (),
    namespace: str = "year_close",
) -> DataFrame:
    """Call the procedure for the given years, or for all that have orders, and return each year's outcome."""
    year_close = YearClose(orders, lines, warehouse, namespace)
    for year in years or sorted(
        distinct_values(orders.select(F.year("order_date").alias("year")), "year")
    ):
        year_close.call(year)
    return year_close.outcomes()


def year_close_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every year that has orders and return the resulting log entries."""
    orders, lines = read_tables(spark, data_dir, "retail_orders", "order_items")
    return close_years(orders, lines, create_work_folder(spark, "year-close"))


YEAR_CLOSE_PROCEDURE_SQL = f"""
    SELECT year, if(bad_orders > 0, 'failed', 'closed') AS status, bad_orders,
        if(bad_orders > 0, 0, selling) AS stores, if(bad_orders > 0, NULL, takings) AS net_revenue
    FROM (
        SELECT year(order_date)::INT AS year, count(*) FILTER (shipped_date < order_date) AS bad_orders,
            count(DISTINCT store_id) FILTER (order_value IS NOT NULL) AS selling, sum(order_value) AS takings
        FROM retail_orders LEFT JOIN ({ORDER_VALUES_SQL}) USING (order_id) GROUP BY ALL
    )
"""
