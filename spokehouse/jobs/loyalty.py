"""The loyalty card table and its constraints: row and batch inserts, validated changes and cascading deletes."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    when,
    year,
    zeroifnull,
)

from spokehouse.operators.changes import is_delete
from spokehouse.operators.claims import find_losing_claimants
from spokehouse.operators.constraints import (
    Check,
    ForeignKey,
    NotNull,
    PrimaryKey,
    passed,
    with_first_violation,
)
from spokehouse.operators.dedupe import get_earliest_per_key, get_latest_per_key
from spokehouse.operators.joins import (
    has_match,
    join_null_safe,
    left_join_skewed,
    anti_join,
)
from spokehouse.plans.materialize import materialize, create_work_folder
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.checked import ChangeRejected, ConstrainedTable
from spokehouse.sources.literals import create_values_df
from spokehouse.sources.related import RelatedTables
from spokehouse.sources.stored import StoredTable
from spokehouse.sources.tables import read_tables

log = logging.getLogger(__name__)

CARD_SCHEMA = (
    "card_number bigint, customer_id bigint, points int, tier string, join_date date"
)

# A rejected request's outcome is the name of the first rule it violates.
CUSTOMER_FOREIGN_KEY = ForeignKey(
    "unknown_customer", "customer_id", "customers", "customer_id", cascades=True
)
ROW_RULES = (
    NotNull(
        "missing_value", ["card_number", "customer_id", "points", "tier", "join_date"]
    ),
    Check("negative_points", "points >= 0"),
    Check("bad_tier", "tier IN ('Bronze', 'Silver', 'Gold')"),
    CUSTOMER_FOREIGN_KEY,
)
CARD_KEY = PrimaryKey("duplicate_card", ["card_number"])
ACCEPTED = "accepted"


class LoyaltyCards:
    """The card table, with a decision log recording the outcome of every insert request.

    Decisions are written first, then applied to the card and quarantine tables. This lets the next
    run resume an interrupted one and prevents resubmitted requests from being processed twice.
    """

    def __init__(self, customers: DataFrame, warehouse: str):
        self.spark = customers.sparkSession
        self.cards = ConstrainedTable(
            StoredTable(self.spark, f"{warehouse}/cards"), {"customers": customers}
        )
        self.decisions = StoredTable(self.spark, f"{warehouse}/card_decisions")
        self.quarantine = StoredTable(self.spark, f"{warehouse}/rejected_requests")
        self.cards.declare(CARD_SCHEMA, [*ROW_RULES, CARD_KEY])

    def offer_rows(self, requests: DataFrame) -> None:
        """Validate and insert requests individually, in request ID order."""
        validated = self.cards.judge_each(
            self._undecided(requests, "request_id"), order="request_id"
        )
        self._decide(
            validated.select(
                *requests.columns,
                coalesce("broken_rule", lit(ACCEPTED)).alias("outcome"),
            )
        )

    def offer_batches(self, requests: DataFrame) -> None:
        """Validate and insert batches in batch ID order. Any violation rejects the entire batch."""
        requests = self._undecided(requests, "batch_id")
        batch_error = when(count("broken_rule") > 0, "bad_row").when(
            count_distinct("card_number") < count("*"), "duplicate_in_batch"
        )
        validated = with_first_violation(requests, ROW_RULES, self.cards.parents)
        conflict_error = when(count("is_stored") > 0, "card_taken")
        existing_cards = self.cards.stored.read().select(
            "card_number", lit(True).alias("is_stored")
        )
        invalid_batches = materialize(
            validated.join(existing_cards, "card_number", "left")
            .groupBy("batch_id")
            .agg(coalesce(batch_error, conflict_error).alias("outcome"))
            .dropna()
        )
        conflicts = find_losing_claimants(
            requests.join(invalid_batches, "batch_id", "anti"),
            "batch_id",
            "card_number",
        )
        rejected = invalid_batches.unionByName(
            conflicts.withColumn("outcome", lit("card_taken"))
        )
        self._decide(
            join_null_safe(requests, rejected, ["batch_id"], "left").fillna(
                ACCEPTED, ["outcome"]
            )
        )

    def _undecided(self, requests: DataFrame, join_key: str) -> DataFrame:
        if not self.decisions.exists():
            return requests
        self._carry_out()
        return anti_join(requests, self.decisions.read(), join_key)

    def _decide(self, decisions: DataFrame) -> None:
        self.decisions.append(
            decisions, batch=f"offer-{len(self.decisions.batches) + 1}"
        )
        self._carry_out()

    def _carry_out(self) -> None:
        latest_batch = self.decisions.batches[-1]
        decisions = self.decisions.read_batch(latest_batch)
        is_accepted = col("outcome") == ACCEPTED
        run_concurrently(
            self.spark,
            partial(
                self.cards.insert_passed, decisions.where(is_accepted), latest_batch
            ),
            partial(
                self.quarantine.append, decisions.where(~is_accepted), latest_batch
            ),
        )


def insert_cards(
    requests: DataFrame, customers: DataFrame, warehouse: str
) -> DataFrame:
    """Validate and insert card requests row by row, and return the outcome of every request so far."""
    loyalty = LoyaltyCards(customers, warehouse)
    loyalty.offer_rows(requests)
    return loyalty.decisions.read().select("request_id", "card_number", "outcome")


def loyalty_card_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loyalty requests into an empty card table and return each request's outcome."""
    requests, customers = read_tables(
        spark, data_dir, "loyalty_requests", "retail_customers"
    )
    return insert_cards(requests, customers, create_work_folder(spark, "loyalty"))


_FAULTS_SQL = """
    SELECT *, CASE
        WHEN card_number IS NULL OR customer_id IS NULL OR points IS NULL OR tier IS NULL OR join_date IS NULL
            THEN 'missing_value'
        WHEN points < 0 THEN 'negative_points'
        WHEN tier NOT IN ('Bronze', 'Silver', 'Gold') THEN 'bad_tier'
        WHEN customer_id NOT IN (SELECT customer_id FROM retail_customers) THEN 'unknown_customer' END AS fault
    FROM loyalty_requests
"""
LOYALTY_CARD_LOAD_SQL = f"""
    SELECT request_id, card_number, coalesce(fault,
        CASE row_number() OVER (PARTITION BY card_number, fault ORDER BY request_id)
            WHEN 1 THEN 'accepted' ELSE 'duplicate_card' END) AS outcome
    FROM ({_FAULTS_SQL})
"""


def insert_card_batches(
    requests: DataFrame, customers: DataFrame, warehouse: str
) -> DataFrame:
    """Validate and insert card requests batch by batch, and return the outcome of every batch so far."""
    loyalty = LoyaltyCards(customers, warehouse)
    loyalty.offer_batches(requests)
    batches = (
        loyalty.decisions.read()
        .groupBy("batch_id", "outcome")
        .agg(count("*").alias("requests"))
    )
    return batches.select("batch_id", "requests", "outcome")


def loyalty_batch_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all loyalty request batches into an empty card table and return each batch's outcome."""
    requests, customers = read_tables(
        spark, data_dir, "loyalty_requests", "retail_customers"
    )
    return insert_card_batches(
        requests, customers, create_work_folder(spark, "loyalty")
    )


LOYALTY_BATCH_INSERT_SQL = f"""
    WITH RECURSIVE batches AS MATERIALIZED (
        SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn, count(*) AS requests,
            list(card_number) AS cards, CASE WHEN count(fault) > 0 THEN 'bad_row'
                WHEN count(DISTINCT card_number) < count(*) THEN 'duplicate_in_batch' END AS refusal
        FROM ({_FAULTS_SQL}) GROUP BY batch_id
    ), turns AS (
        SELECT 0::BIGINT AS turn, NULL::TEXT AS outcome, []::BIGINT[] AS taken
        UNION ALL
        SELECT b.turn, coalesce(refusal, if(list_has_any(taken, cards), 'card_taken', 'accepted')) AS verdict,
            CASE verdict WHEN 'accepted' THEN taken || cards ELSE taken END
        FROM turns JOIN batches b ON b.turn = turns.turn + 1
    )
    SELECT batch_id, requests, outcome FROM batches JOIN turns USING (turn)
"""


def change_cards(
    customers: DataFrame, warehouse: str, assign: Mapping[str, str], where: str = "true"
) -> None:
    """Update card columns using SQL expressions. The update is rejected if it would violate a constraint."""
    assignments = {name: expr(value) for name, value in dict(assign).items()}
    LoyaltyCards(customers, warehouse).cards.update(expr(where), assignments)


def loyalty_checked_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two merges, three updates and a delete, reporting the outcome and card table metrics after each."""
    requests, customers = read_tables(
        spark, data_dir, "loyalty_requests", "retail_customers"
    )
    cards = LoyaltyCards(customers, create_work_folder(spark, "loyalty")).cards
    key = CARD_KEY.columns
    order_by = ["request_id"]
    points = col("points")
    tier = col("tier")
    valid_requests = materialize(
        passed(with_first_violation(requests, ROW_RULES, cards.parents))
    )
    cards.insert_passed(
        get_earliest_per_key(
            valid_requests.where(year("join_date") < 2019), key, order_by
        )
    )

    statements = (
        partial(
            cards.merge,
            get_latest_per_key(requests.dropna(subset=key), key, order_by),
            key,
        ),
        partial(cards.merge, get_latest_per_key(valid_requests, key, order_by), key),
        partial(cards.update, lit(True), {"points": points - 100}),
        partial(
            cards.update, (tier == "Silver") & (points >= 1000), {"tier": lit("Gold")}
        ),
        partial(cards.update, lit(True), {"card_number": col("customer_id")}),
        partial(cards.delete, points == 0),
    )
    report = []
    for statement_no, statement in enumerate(statements, 1):
        try:
            statement()
            outcome = "applied", 0
        except ChangeRejected as exc:
            log.info("Statement %d is refused: %s", statement_no, exc)
            outcome = "refused", exc.rows
        metrics = cards.stored.read().agg(
            count("*"), count_if(tier == "Gold"), zeroifnull(F.sum(points))
        )
        report.append((statement_no, *outcome, *metrics.first()))
    schema = "statement_no int, outcome string, violations bigint, cards bigint, gold_cards bigint, total_points bigint"
    return create_values_df(spark, report, schema)


def _checked_changes_sql() -> str:
    """Build the reference query. CTE ``t<n>`` is the result of statement n if valid, otherwise ``t<n-1>``."""
    card_columns = "card_number, customer_id, points, tier, join_date"
    valid_requests = f"(FROM ({_FAULTS_SQL}) WHERE fault IS NULL)"

    def build_dedupe_sql(relation: str, condition: str, agg_func: str) -> str:
        return f"""SELECT {card_columns} FROM {relation} WHERE {condition}
            QUALIFY request_id = {agg_func}(request_id) OVER (PARTITION BY card_number)"""

    def build_upsert_sql(relation: str) -> str:
        source = build_dedupe_sql(relation, "card_number IS NOT NULL", "max")
        return f"FROM ({source}) UNION ALL FROM $before ANTI JOIN ({source}) USING (card_number)"

    staging_queries = (
        build_upsert_sql("loyalty_requests"),
        build_upsert_sql(valid_requests),
        "SELECT * REPLACE (points - 100 AS points) FROM $before",
        "SELECT * REPLACE (if(tier = 'Silver' AND points >= 1000, 'Gold', tier) AS tier) FROM $before",
        "SELECT * REPLACE (customer_id AS card_number) FROM $before",
        "FROM $before WHERE points <> 0",
    )
    ctes = [
        f"t0 AS MATERIALIZED ({build_dedupe_sql(valid_requests, 'year(join_date) < 2019', 'min')})"
    ]
    selects = []
    for n, query in enumerate(staging_queries, 1):
        validation_sql = _FAULTS_SQL.replace("loyalty_requests", f"d{n}")
        ctes.append(
            f"""d{n} AS MATERIALIZED ({query.replace("$before", f"t{n - 1}")}),
            bad{n} AS MATERIALIZED (
                FROM ({validation_sql}) QUALIFY fault IS NOT NULL OR count(*) OVER (PARTITION BY card_number) > 1),
            t{n} AS MATERIALIZED (
                FROM d{n} WHERE NOT EXISTS (FROM bad{n}) UNION ALL FROM t{n - 1} WHERE EXISTS (FROM bad{n}))"""
        )
        selects.append(
            f"""SELECT {n} AS statement_no, if(EXISTS (FROM bad{n}), 'refused', 'applied') AS outcome,
            (SELECT count(*) FROM bad{n}) AS violations, count(*) AS cards,
            count(*) FILTER (tier = 'Gold') AS gold_cards, coalesce(sum(points), 0)::BIGINT AS total_points
            FROM t{n}"""
        )
    return f"WITH {', '.join(ctes)} {' UNION ALL '.join(selects)}"


LOYALTY_CHECKED_CHANGES_SQL = _checked_changes_sql()


def delete_customers(leaving: DataFrame, warehouse: str) -> DataFrame:
    """Delete customers, cascading to their cards, and return the remaining customers with their cards, if any."""
    related = RelatedTables(leaving.sparkSession, warehouse)
    related.relate("cards", CUSTOMER_FOREIGN_KEY)
    related.delete("customers", has_match(leaving, "customer_id"))
    cards = related.table("cards").read().select("customer_id", "card_number", "tier")
    return left_join_skewed(
        related.table("customers").read().select("customer_id"), cards, "customer_id"
    )


def customer_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove customers whose latest change is a delete, and return the remaining customers and their cards."""
    customers, requests, changes = read_tables(
        spark, data_dir, "retail_customers", "loyalty_requests", "customer_changes"
    )
    warehouse = create_work_folder(spark, "loyalty")
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{warehouse}/customers").replace(customers),
        lambda: LoyaltyCards(customers, warehouse).offer_rows(requests),
    )
    delete_flags = changes.groupBy("customer_id").agg(
        max_by(is_delete(), "change_seq").alias("is_gone")
    )
    return delete_customers(delete_flags.where("is_gone"), warehouse)


CUSTOMER_CASCADE_DELETE_SQL = f"""
    SELECT customer_id, card_number, tier FROM retail_customers LEFT JOIN (
        FROM ({_FAULTS_SQL}) WHERE fault IS NULL
        QUALIFY request_id = min(request_id) OVER (PARTITION BY card_number)
    ) USING (customer_id)
    WHERE customer_id NOT IN (
        SELECT customer_id FROM customer_changes GROUP BY customer_id HAVING arg_max(op, change_seq) = 'D')
"""
