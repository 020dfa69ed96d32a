"""Register stored tables in the Spark catalog. The tables are external, so dropping one deletes no files.

Each table or view stores a hash of its definition in its comment, so re-registering an unchanged
definition is cheap and does not affect readers.
"""

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.schemas import to_ddl
from farelake.storage.folders import Folder


class ManagedTableError(RuntimeError):
    """Raised when a name belongs to a managed table, whose files would be deleted if it were dropped."""


def create_database(name: str, folder: Folder) -> None:
    """Create the database ``name`` at ``folder`` if it does not exist."""
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(folder.uri)}"
    )


def create_table(
    name: str,
    schema: StructType,
    folder: Folder,
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Create or replace the external table ``name`` over the files currently under ``folder``, recursively."""
    spark = folder.spark
    table_options = {"recursiveFileLookup": "true", **options}
    options_sql = ", ".join(
        f"{key} {_quote_literal(value)}" for key, value in table_options.items()
    )
    definition = f"({to_ddl(schema)}) USING {file_format} OPTIONS ({options_sql}) LOCATION {_quote_literal(folder.uri)}"
    if _prepare_table_registration(spark, name, definition):
        spark.sql(
            f"CREATE TABLE {name} {definition} COMMENT '{_hash_definition(definition)}'"
        )
    else:
        _invalidate_file_cache(spark, name)


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create the view ``name``, replacing any view or external table with that name."""
    if _prepare_table_registration(spark, name, query):
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{_hash_definition(query)}' AS {query}"
        )


def _prepare_table_registration(
    spark: SparkSession, name: str, definition: str
) -> bool:
    """Return whether ``name`` is missing or outdated, dropping it if it is an outdated external table."""
    if not spark.catalog.tableExists(name):
        return True
    existing = spark.catalog.getTable(name)
    if existing.description == _hash_definition(definition):
        return False
    if existing.tableType == "MANAGED":
        raise ManagedTableError(
            f"{name} is a managed table; choose another database for the lake"
        )
    if existing.tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    return True


def _invalidate_file_cache(spark: SparkSession, name: str) -> None:
    """Invalidate the cached file listing. REFRESH TABLE would list the files eagerly, slowing every commit."""
    state = spark._jsparkSession.sessionState()
    state.catalog().invalidateCachedTable(state.sqlParser().parseTableIdentifier(name))


def _hash_definition(definition: str) -> str:
    return hashlib.sha256(definition.encode()).hexdigest()[:16]


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
