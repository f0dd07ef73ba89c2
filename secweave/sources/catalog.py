"""Helpers for registering datasets in the catalog so that SQL users can find them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def qualified(*names: str) -> str:
    """Build a qualified SQL identifier, quoting each part."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def quote_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str) -> None:
    """Create the schema if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {qualified(schema)} LOCATION {quote_literal(location)}"
    )


def parquet_table_identifier(path: str) -> str:
    """Return the SQL identifier for a Parquet path. Every query against it lists the files again."""
    return qualified("parquet", path)


def create_view(spark: SparkSession, schema: str, name: str, query: str) -> None:
    """Create or replace a persistent view for the query."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(schema, name)} AS {query}")


def projection_to_sql(projection: DataFrame) -> str:
    """Render the columns of a single `select` as SQL, so that a view and the library share one definition."""
    columns = projection._jdf.queryExecution().analyzed().projectList()
    return ", ".join(columns.apply(index).sql() for index in range(columns.size()))
