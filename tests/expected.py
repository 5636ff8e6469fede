"""Helpers for comparing query results against their DuckDB reference SQL."""

import inspect
from collections.abc import Callable

import duckdb
import numpy as np
import pyarrow as pa

from spokehouse.registry import get_all_queries
from spokehouse.sources.tables import SCHEMAS, table_path


def discover_queries() -> dict[str, tuple[Callable, str | None]]:
    """Return every public ``(spark, data_dir)`` query by name, paired with its ``<NAME>_SQL`` constant, if any."""
    return {
        name: (query, getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
        for name, query in get_all_queries().items()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Remove time zones and not-null constraints, which differ between Spark and DuckDB."""
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the SQL result, including row order if its last line is an ORDER BY."""
    actual, expected = _normalize_schema(actual), _normalize_schema(
        run_sql(sql, data_dir)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    is_float = {field.name: pa.types.is_floating(field.type) for field in actual.schema}
    if not sql.strip().splitlines()[-1].strip().startswith("ORDER BY"):
        sort_keys = [(name, "ascending") for name in sorted(is_float, key=is_float.get)]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if is_float[name]:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has its nulls in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_col.to_pylist(), expected_col.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} is not {expected.slice(mismatch_index, 1).to_pylist()}"
            )
