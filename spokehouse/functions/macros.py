"""SQL macros for sales. Spark inlines them into the calling query, so they add no runtime overhead."""

from pyspark.sql import DataFrame

NET_AMOUNT_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION net_amount(quantity INT, price DECIMAL(10, 2), discount DECIMAL(4, 2))
    RETURNS DECIMAL(27, 4)
    RETURN quantity * price * (1 - discount)
"""

DISCOUNTED_LINES_DDL = """
    CREATE OR REPLACE TEMPORARY FUNCTION discounted_lines(minimum DECIMAL(4, 2))
    RETURNS TABLE
    RETURN SELECT * FROM macro_order_lines WHERE discount >= minimum
"""


def register_sales_macros(order_lines: DataFrame) -> None:
    """Register the SQL functions ``net_amount`` and ``discounted_lines``. The latter reads ``order_lines``."""
    order_lines.createOrReplaceTempView("macro_order_lines")
    order_lines.sparkSession.sql(NET_AMOUNT_DDL)
    order_lines.sparkSession.sql(DISCOUNTED_LINES_DDL)
