"""Profile a table's columns without exposing any of its values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus blank count and max length for strings.

    The table is scanned once. Values are pre-aggregated before the shuffle, which partitions by
    value, so neither a frequent value nor a high-cardinality column ends up in a single task.
    """
    string_casts = ", ".join(f"CAST(`{name}` AS STRING)" for name in df.columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({string_casts})) AS (position, value)")
        .groupBy("position", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "CAST(id AS INT)", "CAST(NULL AS STRING)", "0L"
    )
    column_names = F.lit(df.columns)
    is_string = F.get(
        F.lit([isinstance(field.dataType, StringType) for field in df.schema]),
        "position",
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("position")
        .agg(
            F.get(column_names, "position").alias("column_name"),
            F.sum("occurrences").alias("row_count"),
            F.expr("sum(IF(value IS NULL, occurrences, 0))").alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(
                is_string, F.expr("sum(IF(trim(value) = '', occurrences, 0))")
            ).alias("blank_count"),
            F.when(is_string, F.max(F.length("value"))).alias("max_length"),
        )
        .drop("position")
    )
