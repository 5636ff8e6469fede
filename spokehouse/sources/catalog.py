"""Register and manage file-based tables in the Spark catalog.

The tables are external, so dropping or redefining one never modifies its data files.
"""

from collections.abc import Mapping, Sequence
from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse.sources.folders import Folder
from spokehouse.sources.literals import to_struct_type
from spokehouse.sources.stored import StoredTable

_DEFINITION_PROPERTY = "spokehouse.definition"


def identifier(*parts: str) -> str:
    """Build a multipart SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_sql_literal(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def _table(name: str) -> str:
    return identifier(*name.split("."))


def _format_columns_ddl(schema: StructType | str) -> str:
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}"
        for field in to_struct_type(schema)
    )


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    path = Folder(spark, location).qualified_path
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {_quote_sql_literal(path)}"
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Other table types raise ``ValueError`` to prevent data loss."""
    if spark.catalog.tableExists(_table(name)):
        if spark.catalog.getTable(_table(name)).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {_table(name)}")


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType | str,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> bool:
    """Create or replace an external table at ``location`` with the given schema.

    An existing table with an identical definition is left unchanged, along with its partitions.
    Returns whether the table was created or replaced.
    """
    statement = f"CREATE TABLE {_table(name)} ({_format_columns_ddl(schema)}) USING {identifier(file_format)}"
    if options:
        statement += f" OPTIONS ({', '.join(f'{_quote_sql_literal(k)} = {_quote_sql_literal(v)}' for k, v in options.items())})"
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(map(identifier, partition_by))})"
    folder = Folder(spark, location)
    folder.create()
    statement += f" LOCATION {_quote_sql_literal(folder.qualified_path)}"
    definition_hash = sha256(statement.encode()).hexdigest()
    if _get_table_definition(spark, name) == definition_hash:
        return False
    drop_table(spark, name)
    spark.sql(
        f"{statement} TBLPROPERTIES ({_DEFINITION_PROPERTY} = '{definition_hash}')"
    )
    return True


def _get_table_definition(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(_table(name)):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {_table(name)}").collect()).get(
        _DEFINITION_PROPERTY
    )


def add_partitions(
    spark: SparkSession, name: str, column: str, locations: Sequence[str]
) -> None:
    """Register missing partitions and make new files visible. Each location must end in ``<column>=<value>``."""
    partition_specs = " ".join(
        f"PARTITION ({identifier(column)} = {_quote_sql_literal(path.rpartition('=')[2])}) LOCATION {_quote_sql_literal(path)}"
        for path in locations
    )
    if partition_specs:
        spark.sql(f"ALTER TABLE {_table(name)} ADD IF NOT EXISTS {partition_specs}")


def register(table: StoredTable, name: str) -> None:
    """Register the current snapshot of a stored table in the catalog. Call again after each write.

    The catalog supports one location per table or partition, so the table must have no uncompacted appends.
    """
    spark = table.spark
    partition_column = table.partition_by
    locations = table.folders()
    if partition_column is None:
        if len(locations) > 1:
            raise ValueError(f"{table.path} lies in several folders; compact it first")
        create_table(
            spark,
            name,
            table.schema,
            locations[0] if locations else f"{table.path}/empty",
        )
        return
    # Hash the locations into the definition so that any change recreates the table and drops stale partitions.
    options = {"folders": sha256("\n".join(locations).encode()).hexdigest()}
    create_table(
        spark,
        name,
        table.schema,
        f"{table.path}/empty",
        partition_by=[partition_column],
        options=options,
    )
    add_partitions(spark, name, partition_column, locations)


def add_columns(spark: SparkSession, name: str, columns: str) -> None:
    """Add nullable columns without rewriting files. The new columns are null for existing rows."""
    spark.sql(
        f"ALTER TABLE {_table(name)} ADD COLUMNS ({_format_columns_ddl(columns)})"
    )
    spark.sql(
        f"ALTER TABLE {_table(name)} UNSET TBLPROPERTIES IF EXISTS ({_DEFINITION_PROPERTY})"
    )


def reshape_table(
    spark: SparkSession,
    name: str,
    new_location: str,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> None:
    """Rename and drop columns of an unpartitioned table, preserving its name and rows.

    Parquet resolves columns by name, so the data is rewritten. The table is redefined only after the
    write completes, and the old files are left in place.
    """
    df = spark.table(_table(name))
    unknown_columns = {*(rename or {}), *drop} - set(df.columns)
    if unknown_columns:
        raise ValueError(f"{name} has no columns {sorted(unknown_columns)}")
    reshaped = df.drop(*drop).withColumnsRenamed(dict(rename or {}))
    reshaped.write.parquet(new_location)
    create_table(spark, name, reshaped.schema, new_location)
