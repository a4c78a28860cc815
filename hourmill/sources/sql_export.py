"""Export rows as INSERT statements for databases that Spark cannot connect to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.functions.text import checked_name, sql_literal


def with_insert_sql(df: DataFrame, table: str) -> DataFrame:
    """Add an ``insert_sql`` column with a standard SQL statement that inserts the row into ``table``."""
    values = F.concat_ws(", ", *(sql_literal(column) for column in df.schema))
    insert_prefix = F.lit(f"INSERT INTO {checked_name(table)} VALUES (")
    return df.withColumn("insert_sql", F.concat(insert_prefix, values, F.lit(");")))


def export_inserts(df: DataFrame, table: str, folder: str) -> DataFrame:
    """Write INSERT statements to a new folder as UTF-8 text files, and return ``df`` with ``insert_sql`` added."""
    statements_df = with_insert_sql(df, table)
    statements_df.select("insert_sql").write.text(folder)
    return statements_df
