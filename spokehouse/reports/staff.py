"""Reports on staff, salaries and the reporting hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, zeroifnull

from spokehouse.functions.money import REVENUE_TYPE, mean_from_total
from spokehouse.functions.text import full_name
from spokehouse.operators.hierarchy import paths_from_roots, subtree_totals
from spokehouse.operators.ranking import nth_highest
from spokehouse.operators.sales import SOLD_LINES_SQL, join_order_values
from spokehouse.sources.tables import read_table, read_tables


def _names(staff: DataFrame) -> DataFrame:
    return staff.select("staff_id", full_name().alias("staff_name"))


def _count_orders_by_staff(orders: DataFrame) -> DataFrame:
    return orders.groupBy("staff_id").agg(count("*").alias("order_count"))


def staff_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff members with their manager's name, excluding those with no matching manager."""
    staff = read_table(spark, data_dir, "staffs")
    managers = _names(staff).toDF("manager_id", "manager_name")
    return staff.join(managers, "manager_id").select(
        "staff_id", full_name().alias("staff_name"), "manager_name"
    )


STAFF_MANAGERS_SQL = """
    WITH named AS (SELECT staff_id, manager_id, first_name || ' ' || last_name AS name FROM staffs)
    SELECT member.staff_id, member.name AS staff_name, boss.name AS manager_name
    FROM named member JOIN named boss ON boss.staff_id = member.manager_id
"""


def staff_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders for each staff member with at least one, sorted by count descending.

    Orders are grouped by ``staff_id``, so staff with the same name are counted separately.
    """
    orders, staff = read_tables(spark, data_dir, "retail_orders", "staffs")
    return (
        _names(staff)
        .join(_count_orders_by_staff(orders), "staff_id")
        .orderBy(desc("order_count"), "staff_id")
    )


STAFF_ORDER_COUNTS_SQL = """
    SELECT staff_id, first_name || ' ' || last_name AS staff_name, count(*) AS order_count
    FROM staffs JOIN retail_orders USING (staff_id) GROUP BY ALL
    ORDER BY order_count DESC, staff_id
"""


def staff_above_mean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff IDs whose order count exceeds the mean.

    Every staff ID that appears on an order is considered, including null and unmatched IDs.
    """
    orders, staff = read_tables(spark, data_dir, "retail_orders", "staffs")
    counts = _count_orders_by_staff(orders)
    # An integer exceeds the mean if and only if it exceeds the floor of the mean.
    mean_count = counts.agg(expr("sum(order_count) div nullif(count(*), 0)")).scalar()
    above_mean = counts.where(col("order_count") > mean_count)
    return above_mean.join(_names(staff), "staff_id", "left").select(
        "staff_id", "staff_name", "order_count"
    )


STAFF_ABOVE_MEAN_ORDERS_SQL = """
    SELECT staff_id, first_name || ' ' || last_name AS staff_name, order_count
    FROM (SELECT staff_id, count(*) AS order_count FROM retail_orders GROUP BY ALL)
        LEFT JOIN staffs USING (staff_id)
    QUALIFY order_count * count(*) OVER () > sum(order_count) OVER ()
"""


def staff_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's root manager, depth and path from the root; nulls for staff in or below a cycle."""
    return paths_from_roots(
        read_table(spark, data_dir, "staffs"), "staff_id", "manager_id"
    )


STAFF_HIERARCHY_SQL = """
    WITH RECURSIVE tree AS (
        SELECT staff_id, staff_id AS root_id, 0 AS depth, staff_id::TEXT AS path FROM staffs
        WHERE manager_id IS NULL OR manager_id NOT IN (SELECT staff_id FROM staffs)
        UNION ALL
        SELECT s.staff_id, root_id, depth + 1, path || '/' || s.staff_id
        FROM staffs s JOIN tree ON s.manager_id = tree.staff_id
    )
    SELECT staff_id, root_id, depth, path FROM staffs LEFT JOIN tree USING (staff_id)
"""


def staff_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each staff member's own net revenue, plus the size and total revenue of their reporting subtree."""
    staff, orders, lines = read_tables(
        spark, data_dir, "staffs", "retail_orders", "order_items"
    )
    revenue = (
        join_order_values(orders, lines)
        .groupBy("staff_id")
        .agg(F.sum("order_value").alias("own_revenue"))
    )
    staff_revenue = staff.join(revenue, "staff_id", "left").withColumn(
        "own_revenue", zeroifnull("own_revenue").cast(REVENUE_TYPE)
    )
    team_totals = subtree_totals(staff_revenue, "staff_id", "manager_id", "own_revenue")
    return team_totals.withColumnsRenamed(
        {"size": "team_size", "total": "team_revenue"}
    )


STAFF_TEAM_REVENUE_SQL = f"""
    WITH RECURSIVE own AS (
        SELECT staff_id, coalesce(sum(amount), 0) AS revenue
        FROM staffs LEFT JOIN ({SOLD_LINES_SQL}) USING (staff_id) GROUP BY ALL
    ), teams AS (
        SELECT staff_id AS head, staff_id FROM staffs
        UNION SELECT head, s.staff_id FROM teams JOIN staffs s ON s.manager_id = teams.staff_id
    )
    SELECT head AS staff_id, sum(revenue) FILTER (head = teams.staff_id) AS own_revenue,
        count(*) AS team_size, sum(revenue) AS team_revenue
    FROM teams JOIN own USING (staff_id) GROUP BY head
"""


def second_highest_salary(
    spark: SparkSession, data_dir: str, rank: int = 2
) -> DataFrame:
    """Return one row with the nth-highest distinct salary (second-highest by default), or null if there is none."""
    return nth_highest(read_table(spark, data_dir, "staffs"), "salary", rank)


SECOND_HIGHEST_SALARY_SQL = """
    SELECT max(salary) AS salary FROM staffs WHERE salary < (SELECT max(salary) FROM staffs)
"""


def high_paying_departments(
    spark: SparkSession, data_dir: str, salary_threshold: int = 60_000
) -> DataFrame:
    """Return departments whose exact mean salary exceeds ``salary_threshold``."""
    total = col("total")
    salary_count = col("paid")
    return (
        read_table(spark, data_dir, "staffs")
        .groupBy("department")
        .agg(F.sum("salary").alias("total"), count("salary").alias("paid"))
        .where(total > salary_count * salary_threshold)
        .select("department", mean_from_total(total, salary_count).alias("avg_salary"))
    )


HIGH_PAYING_DEPARTMENTS_SQL = """
    SELECT department, avg(salary) AS avg_salary FROM staffs GROUP BY ALL HAVING sum(salary - 60000) > 0
"""
