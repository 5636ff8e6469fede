"""Deduplicate bank postings, where a correction reuses the transaction ID with a later load time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, trim

from spokehouse.operators.dedupe import get_latest_per_key


def get_latest_postings(postings: DataFrame) -> DataFrame:
    """Return the most recently loaded row per transaction. Drop unused columns first, as full rows are shuffled."""
    return get_latest_per_key(postings, ["txn_id"], ["loaded_at"])


def get_current_postings(postings: DataFrame) -> DataFrame:
    """Return the result of ``get_latest_postings`` with ``txn_type`` trimmed and lowercased."""
    return get_latest_postings(postings).withColumn("txn_type", lower(trim("txn_type")))


CURRENT_POSTINGS_SQL = """
    SELECT * REPLACE (lower(trim(txn_type, ' ')) AS txn_type) FROM bank_transactions
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY loaded_at DESC) = 1
"""
