"""Catalog entries for Parquet folders. All tables are external: dropping one keeps its files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbledger import storage


def quote_identifier(table: str) -> str:
    """Validate a ``namespace.table`` name and quote it as a SQL identifier."""
    if not re.fullmatch(r"\w+\.\w+", table, re.ASCII):
        raise ValueError(f"expected a name like namespace.table, got {table!r}")
    return ".".join(f"`{part}`" for part in table.split("."))


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """Return a table property, or None if the table or property does not exist."""
    if not spark.catalog.tableExists(table):
        return None
    return dict(
        spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(table)}").collect()
    ).get(key)


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog if it exists."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; dropping it could lose data"
            )
        spark.sql(f"DROP TABLE {quote_identifier(table)}")


def register_table(
    spark: SparkSession,
    table: str,
    folder: str,
    schema: StructType,
    clauses: Sequence[str] = (),
) -> None:
    """Create or replace ``table`` at ``folder``, creating a missing namespace in a sibling folder."""
    quoted_name = quote_identifier(table)
    namespace = table.partition(".")[0]
    folder = storage.qualify_path(spark, folder)
    db_location = f"{folder.rpartition('/')[0]}/{namespace}.db"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {quote_literal(db_location)}"
    )
    unregister_table(spark, table)
    spark.sql(
        f"CREATE TABLE {quoted_name} ({schema.toDDL()}) USING parquet {' '.join(clauses)} "
        f"LOCATION {quote_literal(folder)}"
    )


def create_external_table(
    spark: SparkSession, table: str, folder: str, schema: StructType, file_pattern: str
) -> DataFrame:
    """Register the files in ``folder`` matching ``file_pattern`` as a table, without copying them.

    Raise ValueError if a declared column is missing from the files, since it would otherwise
    silently read as null.
    """
    file_columns = spark.read.parquet(folder, pathGlobFilter=file_pattern).columns
    missing_columns = [name for name in schema.names if name not in file_columns]
    if missing_columns:
        raise ValueError(
            f"the files in {folder} lack the columns {', '.join(missing_columns)}"
        )
    register_table(
        spark,
        table,
        folder,
        schema,
        [f"OPTIONS (pathGlobFilter {quote_literal(file_pattern)})"],
    )
    return spark.table(table)
