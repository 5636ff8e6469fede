"""Distributed validation of table constraints, which file storage does not enforce.

Rules are plain data so that they can be stored with a table. A foreign key references its parent table
by name, and the parent DataFrames are passed in at validation time.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from spokehouse.operators.joins import join_null_safe

ParentTables = Mapping[str, DataFrame]


class ConstraintViolation(Exception):
    """Raised when rows violate an enforced constraint."""


class RowCountMismatch(Exception):
    """Raised when rows are lost or duplicated between a source and a target table."""


@dataclass(frozen=True)
class Check:
    """A SQL condition that must not be false. Rows where it evaluates to null pass."""

    name: str
    condition: str


@dataclass(frozen=True)
class NotNull:
    """All of the columns must be non-null."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class Unique:
    """The columns must form a unique key; all rows sharing a key fail. ``nulls_equal`` treats nulls as equal."""

    name: str
    columns: Sequence[str]
    nulls_equal: bool = True


@dataclass(frozen=True)
class PrimaryKey:
    """The columns must be non-null and form a unique key."""

    name: str
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """The column must be null or match a value of ``parent_key``, a unique key of the ``parent`` table.

    A referenced parent row cannot be deleted unless ``cascades`` is set, which also deletes its child rows.
    """

    name: str
    column: str
    parent: str
    parent_key: str
    cascades: bool = False


Rule = Check | NotNull | Unique | PrimaryKey | ForeignKey
_RULE_KINDS = {rule_type.__name__: rule_type for rule_type in Rule.__args__}


def rule_to_json(rule: Rule) -> dict:
    return {"kind": type(rule).__name__, "fields": asdict(rule)}


def rule_from_json(rule_json: Mapping) -> Rule:
    return _RULE_KINDS[rule_json["kind"]](**rule_json["fields"])


def flag_violations(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Add a ``broken`` struct column with a boolean violation flag for each rule."""
    joined_df, flags = df, []
    for index, rule in enumerate(rules):
        match_col = f"_found_{index}"
        match rule:
            case Check(condition=condition):
                is_violated = expr(condition).eqNullSafe(False)
            case NotNull(columns=columns):
                is_violated = _any_null(columns)
            case Unique(columns=columns, nulls_equal=nulls_equal):
                joined_df = join_null_safe(
                    joined_df,
                    _find_duplicate_keys(df, columns, nulls_equal, match_col),
                    columns,
                    "left",
                )
                is_violated = col(match_col).isNotNull()
            case PrimaryKey(columns=columns):
                joined_df = join_null_safe(
                    joined_df,
                    _find_duplicate_keys(df, columns, False, match_col),
                    columns,
                    "left",
                )
                is_violated = col(match_col).isNotNull() | _any_null(columns)
            case ForeignKey(column=column, parent=parent, parent_key=parent_key):
                parent_keys_df = (parents or {})[parent].select(
                    col(parent_key).alias(match_col)
                )
                joined_df = joined_df.join(
                    parent_keys_df, col(column) == col(match_col), "left"
                )
                is_violated = col(column).isNotNull() & col(match_col).isNull()
        flags.append(is_violated.alias(rule.name))
    return joined_df.select(*df.columns, struct(*flags).alias("broken"))


def with_first_violation(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Add ``broken_rule``: the name of the first rule the row violates, or null."""
    violated_names = (when(col("broken")[rule.name], rule.name) for rule in rules)
    first_violation = coalesce(*violated_names, lit(None).cast("string"))
    return flag_violations(df, rules, parents).select(
        *df.columns, first_violation.alias("broken_rule")
    )


def passed(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``broken_rule``, dropping that column."""
    return validated_df.where(col("broken_rule").isNull()).drop("broken_rule")


def failed(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``broken_rule``."""
    return validated_df.where(col("broken_rule").isNotNull())


def find_violations(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> DataFrame:
    """Return each row once per rule it violates, with the rule name in ``rule``."""
    flags = {rule.name: col("broken")[rule.name] for rule in rules}
    violated_names = array(*(when(flag, name) for name, flag in flags.items()))
    invalid_df = flag_violations(df, rules, parents).where(reduce(or_, flags.values()))
    return invalid_df.select(*df.columns, explode(violated_names).alias("rule")).where(
        col("rule").isNotNull()
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> dict[str, int]:
    """Count the rows that violate each rule.

    Unique and primary key violations are computed from per-key counts to avoid shuffling full rows.
    """
    count_dfs = [
        _count_key_violations(df, rule)
        for rule in rules
        if isinstance(rule, Unique | PrimaryKey)
    ]
    row_rules = [rule for rule in rules if not isinstance(rule, Unique | PrimaryKey)]
    if row_rules:
        count_dfs.append(
            find_violations(df, row_rules, parents).groupBy("rule").count()
        )
    counts_by_rule = (
        dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}
    )
    return {rule.name: counts_by_rule.get(rule.name) or 0 for rule in rules}


def count_invalid_rows(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> tuple[int, dict]:
    """Return the total number of invalid rows and the nonzero violation counts by rule."""
    flags = [col("broken")[rule.name] for rule in rules]
    count_exprs = map(count_if, (reduce(or_, flags, lit(False)), *flags))
    total, *rule_counts = flag_violations(df, rules, parents).agg(*count_exprs).first()
    return total, {rule.name: count for rule, count in zip(rules, rule_counts) if count}


def enforce_constraints(
    df: DataFrame, rules: Sequence[Rule], parents: ParentTables | None = None
) -> None:
    """Raise ``ConstraintViolation`` if any row violates any rule."""
    violation_counts = count_violations(df, rules, parents)
    messages = [
        f"{count} rows break {name}"
        for name, count in violation_counts.items()
        if count
    ]
    if messages:
        raise ConstraintViolation(", ".join(messages))


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (col(name).isNull() for name in columns))


def _find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], nulls_equal: bool, count_col: str
) -> DataFrame:
    candidates_df = df if nulls_equal else df.where(~_any_null(columns))
    return (
        candidates_df.groupBy(*columns)
        .agg(F.count("*").alias(count_col))
        .where(col(count_col) > 1)
    )


def _count_key_violations(df: DataFrame, rule: Unique | PrimaryKey) -> DataFrame:
    is_violated = col("_copies") > 1
    if isinstance(rule, PrimaryKey):
        is_violated |= _any_null(rule.columns)
    elif not rule.nulls_equal:
        is_violated &= ~_any_null(rule.columns)
    key_counts = df.groupBy(*rule.columns).agg(F.count("*").alias("_copies"))
    return key_counts.where(is_violated).agg(lit(rule.name), F.sum("_copies"))
