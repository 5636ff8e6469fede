"""Test queries on small boundary-case datasets with hand-computed results. All personal data is fictional."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from spokehouse.jobs import (
    customer_merge,
    loyalty,
    maintenance,
    related_deletes,
    turnover,
    workload_views,
)
from spokehouse.operators.constraints import ConstraintViolation
from spokehouse.reports import customers, orders, products, stock
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_table
from tests.awkward_tables import utc_datetime, write_tables
from tests.helpers import sort_rows, stopped_at

DAY = date(2019, 6, 1)


@pytest.fixture
def tables(tmp_path):
    return lambda **rows_by_table: write_tables(tmp_path, rows_by_table)


def make_customer(
    customer_id, first="Ida", last="Holm", phone="1", email=None, city="Reno"
):
    return customer_id, first, last, phone, email, city, "NV"


def order(
    order_id, customer_id=1, status=4, ordered=DAY, shipped=None, store=1, staff=None
):
    return order_id, customer_id, status, ordered, shipped, store, staff


def make_product(product_id, model_year=2016):
    return product_id, "bike", None, None, None, None, model_year, None


def line(order_id, product_id):
    return order_id, product_id, product_id, 1, Decimal(1), Decimal(0)


def test_shipping_speed_thresholds(spark, tables):
    speed_by_days = {
        -1: "Fast",
        0: "Fast",
        2: "Fast",
        3: "Normal",
        5: "Normal",
        6: "Delayed",
    }
    shipped = [order(days, shipped=DAY + timedelta(days)) for days in speed_by_days]
    result = orders.shipping_speed(spark, tables(retail_orders=[*shipped, order(99)]))
    assert sort_rows(result.select("order_id", "shipping_speed")) == sort_rows(
        [*speed_by_days.items(), (99, "Pending")]
    )


def test_stock_status_thresholds(spark, tables):
    status_by_quantity = {
        0: "Out of Stock",
        1: "Low Stock",
        10: "Low Stock",
        11: "Sufficient",
        50: "Sufficient",
    }
    status_by_quantity |= dict.fromkeys([51, -1, None], "Well Stocked")
    result = stock.stock_status(
        spark,
        tables(
            stocks=[
                (1, product_id, quantity)
                for product_id, quantity in enumerate(status_by_quantity)
            ]
        ),
    )
    assert sort_rows(result.select("quantity", "stock_status")) == sort_rows(
        status_by_quantity.items()
    )


def test_duplicate_customers_returns_all_but_first_record_per_person(spark, tables):
    customer_rows = [
        make_customer(1),
        make_customer(2, phone="2"),
        make_customer(3, city="Elko"),
        make_customer(4, first="ida"),
        make_customer(5),
    ]
    customer_rows += [make_customer(6, phone=None), make_customer(7, phone=None)]
    result = customers.duplicate_customers(
        spark, tables(retail_customers=customer_rows)
    )
    assert sort_rows(result.select("customer_id", "original_id")) == [
        (3, 1),
        (5, 1),
        (7, 6),
    ]


def test_ship_date_must_be_on_or_after_order_date(spark, table, folder):
    schema = "order_id bigint, order_date date, shipped_date date"
    maintenance.store_table(table(schema, (1, DAY, None)), f"{folder}/orders")
    maintenance.add_ship_date_rule(spark, f"{folder}/orders", f"{folder}/quarantine")
    with pytest.raises(ConstraintViolation):
        maintenance.insert_orders(
            table(schema, (2, DAY, DAY - timedelta(1))), f"{folder}/orders", "early"
        )
    maintenance.insert_orders(
        table(schema, (3, DAY, DAY)), f"{folder}/orders", "prompt"
    )
    assert sort_rows(
        StoredTable(spark, f"{folder}/orders").read().select("order_id")
    ) == [(1,), (3,)]


def test_null_model_year_forms_its_own_group(spark, tables):
    result = products.model_years(
        spark,
        tables(products=[make_product(1), make_product(2, None), make_product(3)]),
    )
    assert list(map(tuple, result.collect())) == [(None, 1), (2016, 2)]


def test_staff_continuity_follows_three_valued_logic(spark, tables):
    prior_assignments = [(1, 7), (2, 7), (2, None), (3, None), (None, 7)]
    expected = {
        (1, 7): (True, False, False),
        (1, 8): (False, True, True),
        (1, None): (None, None, None),
        (2, 7): (True, False, False),
        (2, 8): (None, None, True),
        (3, None): (None, None, True),
        (4, None): (False, True, True),
        (None, 7): (False, True, True),
    }
    rows = [
        order(-n, customer_id, ordered=date(2018, 12, 31), staff=staff)
        for n, (customer_id, staff) in enumerate(prior_assignments, 1)
    ]
    rows += [
        order(n, customer_id, ordered=date(2019, 1, 1), staff=staff)
        for n, (customer_id, staff) in enumerate(expected)
    ]
    result = orders.order_staff_continuity(spark, tables(retail_orders=rows)).drop(
        "order_id"
    )
    assert sort_rows(result) == sort_rows(
        (*pair, *flags) for pair, flags in expected.items()
    )


def test_loyalty_statements_are_applied_or_rejected_sequentially(spark, tables):
    old_date = date(2018, 1, 1)
    requests = [
        (1, 1, 10, 1, 1000, "Silver", old_date),
        (2, 1, 11, 1, 0, "Bronze", DAY),
        (3, 1, 10, 9, -1, "Silver", old_date),
    ]
    result = loyalty.loyalty_checked_changes(
        spark, tables(loyalty_requests=requests, retail_customers=[make_customer(1)])
    )
    assert sort_rows(result) == [
        (1, "refused", 1, 1, 0, 1000),
        (2, "applied", 0, 2, 0, 1000),
        (3, "refused", 1, 2, 0, 1000),
        (4, "applied", 0, 2, 1, 1000),
        (5, "refused", 2, 2, 1, 1000),
        (6, "applied", 0, 1, 1, 1000),
    ]


def test_deletes_cascade_from_customers_to_orders_and_order_items(spark, tables):
    data_dir = tables(
        retail_customers=[make_customer(1, city="Houston"), make_customer(2)],
        retail_orders=[order(10, 1), order(20, 2), order(30, None)],
        order_items=[line(10, 100), line(20, 200), line(99, 999)],
        products=[make_product(100), make_product(200), make_product(300, 2017)],
        stocks=[(1, 100, 5), (2, 100, 5), (1, 200, 5)],
    )
    outcomes = {
        row[:2]: row[2:]
        for row in related_deletes.retail_foreign_key_deletes(spark, data_dir).collect()
    }
    assert {
        key: outcome for key, outcome in outcomes.items() if outcome[1] or outcome[2]
    } == {
        (1, "retail_customers"): ("applied", 0, 1, 1),
        (1, "retail_orders"): ("applied", 0, 1, 2),
        (1, "order_items"): ("applied", 0, 1, 2),
        (2, "order_items"): ("refused", 1, 0, 2),
        (3, "products"): ("applied", 0, 1, 2),
        (3, "stocks"): ("applied", 0, 2, 1),
    }


@pytest.mark.parametrize("stop", ["loyalty_requests", "retail_customers"])
def test_customer_merge_resumes_after_interruption_and_is_idempotent(
    spark, tables, folder, stop
):
    customer_rows = [
        make_customer(1),
        make_customer(2),
        make_customer(3, email=""),
        make_customer(4, email="x"),
        make_customer(5, phone=None),
    ]
    rows_by_table = {
        "retail_customers": [*customer_rows, make_customer(6, phone=None)],
        "retail_orders": [
            order(10, 1),
            order(11, 4),
            order(12, None),
            order(13, 99),
            order(14, 6),
        ],
        "loyalty_requests": [(1, 1, None, 2, None, None, None)],
    }
    data_dir = tables(**rows_by_table)
    stored_tables = [
        StoredTable(spark, f"{folder}/merge/{name}") for name in rows_by_table
    ]
    for name, stored_table in zip(rows_by_table, stored_tables):
        stored_table.replace(read_table(spark, data_dir, name))
    with stopped_at(stop):
        customer_merge.merge_customer_records(spark, f"{folder}/merge")
    customer_merge.merge_customer_records(spark, f"{folder}/merge")
    folders_before_rerun = [stored_table.folders() for stored_table in stored_tables]
    result = customer_merge.merge_customer_records(spark, f"{folder}/merge")
    assert sort_rows(result) == [
        (1, "", 3, 2, 1),
        (5, None, 0, 0, 0),
        (6, None, 0, 1, 0),
    ]
    assert [
        stored_table.folders() for stored_table in stored_tables
    ] == folders_before_rerun
    assert sort_rows(stored_tables[1].read().select("customer_id")) == sort_rows(
        [(1,), (1,), (None,), (99,), (6,)]
    )


def test_turnover_uses_latest_fx_rate_at_or_before_each_tick(spark, tables):
    noon = utc_datetime(2020, 1, 6, 12)

    def fx_file(name: str, seconds: int, delay_days: int, base: str = "USD", **rates):
        body = json.dumps(
            {"timestamp": int(noon.timestamp()) + seconds, "base": base, "rates": rates}
        )
        return name, "fx_rates", noon + timedelta(days=delay_days), body

    def tick(offset: int, time: str, **volume):
        value = json.dumps(
            {"symbol": "A", "ts": f"2020-01-06T{time}Z", "price": 10, **volume}
        )
        return "stock_ticks", 0, offset, "A", value, noon

    fx_files = [
        fx_file("a", 0, 1, EUR=2),
        fx_file("b", 0, 0, EUR=7),
        fx_file("c", 5, 0, EUR=0),
        fx_file("d", 6, 0, "CHF", EUR=9),
    ]
    ticks = [
        tick(0, "11:59:59.999", volume=1),
        tick(1, "12:00:00.000", volume=1),
        tick(2, "12:00:09.999", volume=10),
    ]
    ticks += [
        tick(3, "12:00:10.000", volume=100),
        tick(3, "12:00:10.000", volume=100),
        tick(4, "13:00:00.000"),
    ]
    data_dir = tables(
        topic_records=ticks, landed_files=[*fx_files, fx_file("e", 10, 9, EUR=3)]
    )
    result = turnover.stock_turnover_by_currency(spark, data_dir).drop(
        "symbol", "trade_date"
    )
    assert sort_rows(result) == [("EUR", 5, 1, 20 + 200 + 3000), ("GBP", 5, 5, None)]


def test_workload_views_reflect_base_tables_across_sessions(spark, tables):
    december = date(2019, 12, 1)
    data_dir = tables(
        stores=[(1, "Web", None), (2, "Idle", "NV")],
        retail_customers=[make_customer(1)],
        retail_orders=[
            order(1, status=1),
            order(2, status=2, ordered=december),
            order(3),
            order(4, 9, status=1),
        ],
        products=[make_product(product_id) for product_id in range(4)],
        stocks=[(1, 0, 2), (1, 1, 3), (1, 2, -1), (1, 3, None), (1, 9, 0)],
    )
    result = workload_views.store_workload_views(spark, data_dir, namespace="worked")
    assert sort_rows(result) == [(1, "Web", 1, 1, DAY, 2), (2, "Idle", 0, 0, None, 0)]
    assert result.sparkSession is not spark
    assert {
        spark.catalog.getTable(f"worked.{name}").tableType
        for name in workload_views.VIEWS
    } == {"VIEW"}
