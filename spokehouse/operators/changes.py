"""Change data capture (CDC): apply change logs, build slowly changing dimensions (SCD), and diff tables.

A change record has the table's columns plus ``change_seq`` (commit order), ``changed_at`` and ``op``. The op
'D' is a delete; any other op is an upsert. Changes may be duplicated and arrive out of order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from spokehouse.operators.dedupe import get_latest_per_key
from spokehouse.operators.joins import join_null_safe, full_outer_join_as_structs
from spokehouse.operators.running import (
    KeyedWindow,
    next_value,
    previous_value,
    running_sum,
)


def is_delete() -> Column:
    return col("op") == "D"


def _typed_null(type_name: str) -> Column:
    return lit(None).cast(type_name)


def apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply the latest change per key to ``target``. Unchanged rows are never sorted."""
    latest_changes = get_latest_per_key(
        changes.select(*target.columns, "change_seq", "op"), [key], ["change_seq"]
    )
    unchanged_df = target.join(latest_changes.select(key), key, "anti")
    return unchanged_df.unionByName(
        latest_changes.where(~is_delete()).select(*target.columns)
    )


def changes_to_scd1_rows(
    changes: DataFrame, key: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Convert each change to an SCD Type 1 row with ``is_deleted`` and ``last_seq``.

    Deletes become tombstones so that an older, late-arriving change cannot reinsert the row.
    """
    values = (when(~is_delete(), col(name)).alias(name) for name in attribute_cols)
    return changes.select(
        key,
        *values,
        is_delete().alias("is_deleted"),
        col("change_seq").alias("last_seq"),
    )


def build_initial_scd1_rows(
    df: DataFrame, key: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 1 rows for an initial load. ``last_seq`` is null, so any change supersedes them."""
    return df.select(
        key,
        *attribute_cols,
        lit(False).alias("is_deleted"),
        _typed_null("bigint").alias("last_seq"),
    )


def build_initial_scd2_versions(
    df: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build the SCD Type 2 history for an initial load: one open version per row, with an unbounded start.

    ``opened_seq`` and ``closed_seq`` identify the changes that open and close a version.
    """
    return df.select(
        key,
        lit(1).cast("bigint").alias("version_no"),
        *tracked_cols,
        _typed_null("timestamp").alias("valid_from"),
        _typed_null("timestamp").alias("valid_to"),
        _typed_null("bigint").alias("opened_seq"),
        _typed_null("bigint").alias("closed_seq"),
    )


def get_states_to_replay(
    history: DataFrame,
    change_log: DataFrame,
    new_changes: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Return the states of each key that ``new_changes``, which must also be in ``change_log``, can affect.

    A late-arriving change can split a version or make a later no-op change take effect. Replay therefore
    starts at the key's last version before its earliest new change and includes all logged changes from
    that change on. ``state`` is null while the row is deleted; ``versions`` is how many versions a row represents.
    """
    first_seq = col("_first_seq")
    state = struct(*tracked_cols)
    replay_starts = new_changes.groupBy(key).agg(
        F.min("change_seq").alias("_first_seq")
    )

    prior_versions = join_null_safe(history, replay_starts, [key]).where(
        ~(col("opened_seq") >= first_seq).eqNullSafe(True)
    )
    was_deleted = (col("closed_seq") < first_seq).eqNullSafe(True)
    initial_states = get_latest_per_key(prior_versions, [key], ["version_no"]).select(
        key, "opened_seq", "valid_from", when(~was_deleted, state), "version_no"
    )

    recent_log = change_log.where(
        col("change_seq") >= new_changes.agg(F.min("change_seq")).scalar()
    )
    subsequent_states = (
        join_null_safe(recent_log, replay_starts, [key])
        .where(col("change_seq") >= first_seq)
        .select(
            key,
            "change_seq",
            "changed_at",
            when(~is_delete(), state),
            (~is_delete()).cast("bigint"),
        )
    )
    return initial_states.union(subsequent_states).toDF(
        key, "change_seq", "changed_at", "state", "versions"
    )


def build_scd2_versions(states: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 versions from the output of ``get_states_to_replay``, skipping no-op changes."""
    state = col("state")
    carries_version_count = state.isNull() & (col("versions") > 0)
    transitions = (
        KeyedWindow.of(states, [key], ["change_seq"])
        .with_columns(before=previous_value("state"))
        .where(~state.eqNullSafe(col("before")) | carries_version_count)
        .with_columns(
            version_no=running_sum("versions"),
            valid_to=next_value("changed_at"),
            closed_seq=next_value("change_seq"),
        )
    )
    return transitions.rows.where(state.isNotNull()).select(
        key,
        "version_no",
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
        col("change_seq").alias("opened_seq"),
        "closed_seq",
    )


def build_snapshot_versions(
    snapshot: DataFrame, key: str, tracked_cols: Sequence[str], snapshot_date: date
) -> DataFrame:
    """Convert each row of a full snapshot to an open version valid from ``snapshot_date``."""
    return snapshot.select(
        key,
        lit(snapshot_date).alias("valid_from"),
        _typed_null("date").alias("valid_to"),
        *tracked_cols,
    )


def apply_snapshot(
    open_versions: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Merge a full snapshot into the open versions and return the unchanged, closed and new versions."""
    snapshot_versions = build_snapshot_versions(
        snapshot, key, tracked_cols, snapshot_date
    )
    old, new = col("old"), col("new")

    def get_state(version: Column) -> Column:
        return when(
            version.isNotNull(),
            struct(*(version[name].alias(name) for name in tracked_cols)),
        )

    versions = when(get_state(old).eqNullSafe(get_state(new)), array(old)).otherwise(
        array(old.withField("valid_to", lit(snapshot_date)), new)
    )
    joined_df = full_outer_join_as_structs(
        [key],
        old=open_versions.select(*snapshot_versions.columns),
        new=snapshot_versions,
    )
    return (
        joined_df.select(explode(versions).alias("_version"))
        .dropna()
        .select("_version.*")
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that differ, with ``action`` and each side's values as ``old_*`` and ``new_*``."""
    before, after = col("old"), col("new")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    values = (
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in old_df.columns
        if name not in keys
    )
    joined_df = full_outer_join_as_structs(
        keys, old=old_df, new=new_df.select(*old_df.columns)
    )
    return joined_df.where(~before.eqNullSafe(after)).select(
        *keys, action.alias("action"), *values
    )
