"""Delete from stored tables, enforcing the CASCADE and RESTRICT actions of their foreign keys."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokehouse.operators.constraints import ConstraintViolation, ForeignKey
from spokehouse.operators.modify import delete_rows
from spokehouse.plans.materialize import materialize, scratch
from spokehouse.plans.parallel import run_concurrently
from spokehouse.sources.checked import ConstrainedTable
from spokehouse.sources.folders import Folder
from spokehouse.sources.stored import SERIES_SEPARATOR, StoredTable

# Maps (table, referenced key column) to the keys being deleted, held in a ``value`` column.
DeletedKeys = Mapping[tuple[str, str], DataFrame]


class DeleteRestricted(ConstraintViolation):
    """Raised when a non-cascading foreign key blocks a delete. ``blocking`` counts the referencing rows per table."""

    def __init__(self, blocking: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{count} rows of {name} still refer to them"
                for name, count in blocking.items()
            )
        )
        self.blocking = blocking


class RelatedTables:
    """The stored tables in a warehouse directory, whose foreign keys reference tables by subdirectory name.

    The full delete plan is computed and persisted before any table changes, so a rejected delete changes
    nothing and an interrupted one is completed by the next delete. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse
        self._plan = StoredTable(spark, f"{warehouse}/_delete/plan")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.warehouse}/{name}")

    def relate(self, child: str, foreign_key: ForeignKey) -> None:
        """Register a foreign key. Existing orphan rows are allowed; they neither cascade nor block deletes."""
        child_table = ConstrainedTable(self.table(child))
        if foreign_key not in child_table.rules:
            child_table.add_rule(foreign_key, check_stored=False)

    def delete(self, name: str, condition: Column) -> None:
        """Delete the rows matching ``condition`` and cascade recursively to dependent rows.

        Raises ``DeleteRestricted`` if a non-cascading foreign key references any of those rows.
        """
        fks_by_table = self._foreign_keys()
        self._carry_out(fks_by_table)
        with scratch(self.spark):
            deleted_keys = self._losses(name, condition, fks_by_table)
            self._refuse_if_blocked(deleted_keys, fks_by_table)
            stage_remaining_rows = partial(
                self._planned("survivors").replace,
                delete_rows(self.table(name).read(), condition),
            )
            run_concurrently(
                self.spark,
                stage_remaining_rows,
                *(
                    partial(self._planned(*key_ref).replace, keys_df)
                    for key_ref, keys_df in deleted_keys.items()
                ),
            )
        self._plan.set_properties(
            table=name,
            losses=list(deleted_keys),
            batch=f"delete{SERIES_SEPARATOR}{uuid.uuid4().hex}",
        )
        self._carry_out(fks_by_table)

    def _foreign_keys(self) -> dict[str, list[ForeignKey]]:
        rules_by_table = {
            name: ConstrainedTable(self.table(name)).rules
            for name in Folder(self.spark, self.warehouse).names()
        }
        return {
            name: [rule for rule in rules if isinstance(rule, ForeignKey)]
            for name, rules in rules_by_table.items()
        }

    def _planned(self, *parts: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.warehouse}/_delete/{'.'.join(parts)}")

    def _losses(
        self, name: str, condition: Column, fks_by_table: Mapping[str, list[ForeignKey]]
    ) -> DeletedKeys:
        """Follow cascades until no more keys to delete are found. Materializes only keys, never full rows."""
        deleted_keys, counts, queue = {}, {}, [name]
        while queue:
            parent = queue.pop(0)
            flagged_df, references_deleted = _flag_referencing_rows(
                self.table(parent).read(),
                fks_by_table[parent],
                deleted_keys,
                cascading=True,
            )
            to_delete_df = flagged_df.where(
                references_deleted | condition if parent == name else references_deleted
            )
            child_fks = [
                (child, fk)
                for child, fks in fks_by_table.items()
                for fk in fks
                if fk.parent == parent
            ]
            for column in dict.fromkeys(fk.parent_key for _, fk in child_fks):
                keys_df = materialize(
                    to_delete_df.select(col(column).alias("value")).dropna()
                )
                if (count := keys_df.count()) > counts.get((parent, column), 0):
                    deleted_keys[parent, column], counts[parent, column] = (
                        keys_df,
                        count,
                    )
                    queue += {child for child, fk in child_fks if fk.cascades} - set(
                        queue
                    )
        return deleted_keys

    def _count_referring(
        self,
        deleted_keys: DeletedKeys,
        fks_by_table: Mapping[str, list[ForeignKey]],
        cascading: bool,
    ) -> dict[str, int]:
        def count_referencing_rows(name: str) -> int:
            flagged_df, references_deleted = _flag_referencing_rows(
                self.table(name).read(), fks_by_table[name], deleted_keys, cascading
            )
            return flagged_df.where(references_deleted).count()

        affected_tables = [
            name
            for name, fks in fks_by_table.items()
            if _get_affected_foreign_keys(fks, deleted_keys, cascading)
        ]
        counts = run_concurrently(
            self.spark,
            *(partial(count_referencing_rows, name) for name in affected_tables),
        )
        return {
            name: row_count
            for name, row_count in zip(affected_tables, counts)
            if row_count
        }

    def _refuse_if_blocked(
        self, deleted_keys: DeletedKeys, fks_by_table: Mapping[str, list[ForeignKey]]
    ) -> None:
        if blocking := self._count_referring(
            deleted_keys, fks_by_table, cascading=False
        ):
            raise DeleteRestricted(blocking)

    def _carry_out(self, fks_by_table: Mapping[str, list[ForeignKey]]) -> None:
        """Apply any pending delete plan, deepest child tables first so that readers never see orphan rows."""
        plan = self._plan.properties
        if not plan or plan["batch"] in self.table(plan["table"]).batches:
            return
        deleted_keys = {
            (name, column): self._planned(name, column).read()
            for name, column in plan["losses"]
        }
        affected_tables = (
            name
            for key_ref in reversed(deleted_keys)
            for name, fks in fks_by_table.items()
            if _get_affected_foreign_keys(fks, [key_ref], True)
        )
        descendant_fks = {
            name: fks_by_table[name]
            for name in affected_tables
            if name != plan["table"]
        }

        def apply_cascade(name: str, df: DataFrame) -> None:
            flagged_df, references_deleted = _flag_referencing_rows(
                df, fks_by_table[name], deleted_keys, cascading=True
            )
            self.table(name).replace(
                flagged_df.where(~references_deleted).select(*df.columns), plan["batch"]
            )

        for name in descendant_fks:
            apply_cascade(name, self.table(name).read())
        if orphan_counts := self._count_referring(
            deleted_keys, descendant_fks, cascading=True
        ):
            raise ConstraintViolation(
                f"The delete would leave orphans: {orphan_counts}"
            )
        apply_cascade(plan["table"], self._planned("survivors").read())


def _get_affected_foreign_keys(
    fks: list[ForeignKey],
    deleted_keys: DeletedKeys | list[tuple[str, str]],
    cascading: bool,
) -> list[ForeignKey]:
    return [
        fk
        for fk in fks
        if fk.cascades == cascading and (fk.parent, fk.parent_key) in deleted_keys
    ]


def _flag_referencing_rows(
    df: DataFrame, fks: list[ForeignKey], deleted_keys: DeletedKeys, cascading: bool
) -> tuple[DataFrame, Column]:
    """Return ``df`` with helper columns, and a predicate for rows that reference a deleted key.

    Only foreign keys whose ``cascades`` flag equals ``cascading`` are considered.
    """
    flags = []
    for index, fk in enumerate(
        _get_affected_foreign_keys(fks, deleted_keys, cascading)
    ):
        key_alias = f"_lost_{index}"
        df = df.join(
            deleted_keys[fk.parent, fk.parent_key].toDF(key_alias),
            col(fk.column) == col(key_alias),
            "left",
        )
        flags.append(col(key_alias).isNotNull())
    return df, reduce(or_, flags, lit(False))
