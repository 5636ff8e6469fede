"""Human-readable labels for codes and value ranges."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from spokehouse.functions.dates import days_between

# Status codes used in retail_orders.order_status.
ORDER_STATUSES = {1: "Pending", 2: "Processing", 3: "Rejected", 4: "Completed"}
OPEN_STATUSES = (1, 2)


def decode_label(code: Column, labels: Mapping) -> Column:
    """Map a code to its label. Return null for unmapped codes."""
    return coalesce(*(when(code == value, label) for value, label in labels.items()))


def shipping_band(
    order_date_col: str = "order_date", shipped_date_col: str = "shipped_date"
) -> Column:
    """Classify an order by days to ship. A ship date before the order date counts as fast."""
    days_to_ship = days_between(order_date_col, shipped_date_col)
    return (
        when(col(shipped_date_col).isNull(), "Pending")
        .when(days_to_ship <= 2, "Fast")
        .when(days_to_ship <= 5, "Normal")
        .otherwise("Delayed")
    )


def stock_band(quantity: Column) -> Column:
    """Classify a product by stock level. Null and negative quantities fall through to the last band."""
    return (
        when(quantity == 0, "Out of Stock")
        .when(quantity.between(1, 10), "Low Stock")
        .when(quantity.between(11, 50), "Sufficient")
        .otherwise("Well Stocked")
    )
