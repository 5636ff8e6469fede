"""A stored table that persists its constraints and validates every change against them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spokehouse.operators.constraints import (
    ConstraintViolation,
    NotNull,
    ParentTables,
    PrimaryKey,
    Rule,
    Unique,
    count_invalid_rows,
    enforce_constraints,
    rule_from_json,
    rule_to_json,
    with_first_violation,
)
from spokehouse.operators.joins import join_null_safe
from spokehouse.operators.modify import delete_rows, merge_rows, update_rows
from spokehouse.plans.materialize import cached
from spokehouse.sources.literals import create_empty_df
from spokehouse.sources.stored import StoredTable


class ChangeRejected(ConstraintViolation):
    """A change would violate constraints. ``rows`` is the invalid row count; ``failures`` is the count per rule."""

    def __init__(self, rows: int, failures: Mapping[str, int]):
        super().__init__(
            ", ".join(
                f"{count} rows would break {name}" for name, count in failures.items()
            )
        )
        self.rows, self.failures = rows, failures


class ConstrainedTable:
    """A table with enforced constraints. ``parents`` holds the tables referenced by its foreign keys.

    Changes are committed or rejected atomically. Only this table's own constraints are checked: to delete
    from a table that other tables reference, use ``RelatedTables``.
    """

    def __init__(self, stored: StoredTable, parents: ParentTables | None = None):
        self.stored = stored
        self.parents = parents or {}

    def declare(self, schema: str, rules: Sequence[Rule] = ()) -> None:
        """Create an empty table with the given schema and constraints if it does not exist."""
        if not self.stored.exists():
            properties = {"rules": [rule_to_json(rule) for rule in rules]}
            self.stored.replace(
                create_empty_df(self.stored.spark, schema), properties=properties
            )

    @property
    def rules(self) -> list[Rule]:
        return [
            rule_from_json(rule) for rule in self.stored.properties.get("rules", [])
        ]

    def add_rule(self, rule: Rule, check_stored: bool = True) -> None:
        """Add or replace a rule. With ``check_stored``, raise ``ConstraintViolation`` if existing rows violate it."""
        if check_stored:
            enforce_constraints(self.stored.read(), [rule], self.parents)
        other_rules = [
            existing for existing in self.rules if existing.name != rule.name
        ]
        self.stored.set_properties(
            rules=[rule_to_json(r) for r in (*other_rules, rule)]
        )

    def insert_all(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append all rows, or raise ``ConstraintViolation`` and append none."""
        if batch in self.stored.batches:
            return
        rows = rows.to(self.stored.schema)
        key_rules, row_rules = self._split_rules()
        enforce_constraints(rows, row_rules, self.parents)
        enforce_constraints(self.stored.read().unionByName(rows), key_rules)
        self.stored.append(rows, batch)

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        batch: str | None = None,
    ) -> None:
        """Apply ``update_rows`` and commit the result, or raise ``ChangeRejected``."""
        self._replace(update_rows(self.stored.read(), condition, assignments), batch)

    def delete(self, condition: Column, batch: str | None = None) -> None:
        """Apply ``delete_rows`` and commit the result, or raise ``ChangeRejected``."""
        self._replace(delete_rows(self.stored.read(), condition), batch)

    def merge(
        self,
        source: DataFrame,
        keys: Sequence[str],
        update: Mapping[str, Column] | None = None,
        delete_when: Column | None = None,
        batch: str | None = None,
    ) -> None:
        """Apply ``merge_rows`` and commit the result, or raise ``ChangeRejected``. Defaults to a full-row upsert."""
        source_columns = {
            name: col("source")[name] for name in self.stored.schema.names
        }
        merged = merge_rows(
            self.stored.read(),
            source,
            keys,
            update or source_columns,
            source_columns,
            delete_when,
        )
        self._replace(merged.drop("action"), batch)

    def _replace(self, rows: DataFrame, batch: str | None) -> None:
        if batch in self.stored.batches:
            return
        with cached(rows):
            invalid_count, failures = count_invalid_rows(rows, self.rules, self.parents)
            if invalid_count:
                raise ChangeRejected(invalid_count, failures)
            self.stored.replace(rows, batch)

    def judge_each(self, rows: DataFrame, order: str) -> DataFrame:
        """Add ``broken_rule`` by simulating row-by-row inserts, sorted ascending by the unique column ``order``.

        An otherwise valid row is a duplicate if its key exists in the table or in an earlier valid row.
        This needs no iteration as long as the table has no unique constraint other than its primary key.
        """
        key_rules, row_rules = self._split_rules()
        if not key_rules:
            return with_first_violation(rows, row_rules, self.parents)
        if len(key_rules) > 1 or isinstance(key_rules[0], Unique):
            raise ValueError(
                "Row-by-row inserts support a primary key but no further unique keys"
            )
        pk_name = key_rules[0].name
        pk_columns = key_rules[0].columns
        validated = with_first_violation(
            rows, [*row_rules, NotNull(pk_name, pk_columns)], self.parents
        )
        is_valid = col("broken_rule").isNull()
        existing_keys = self.stored.read().select(*pk_columns, lit(None).alias(order))
        first_per_key = (
            validated.where(is_valid)
            .select(*pk_columns, order)
            .unionByName(existing_keys)
            .groupBy(*pk_columns)
            .agg(when(F.count(order) == F.count("*"), F.min(order)).alias("_holder"))
        )
        is_duplicate = is_valid & ~col(order).eqNullSafe(col("_holder"))
        violation = when(is_duplicate, pk_name).otherwise(col("broken_rule"))
        return (
            join_null_safe(validated, first_per_key, pk_columns, "left")
            .withColumn("broken_rule", violation)
            .drop("_holder")
        )

    def insert_passed(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows that have already passed validation."""
        self.stored.append(rows.to(self.stored.schema), batch)

    def _split_rules(self) -> tuple[list[Rule], list[Rule]]:
        key_rules = [
            rule for rule in self.rules if isinstance(rule, PrimaryKey | Unique)
        ]
        return key_rules, [rule for rule in self.rules if rule not in key_rules]
