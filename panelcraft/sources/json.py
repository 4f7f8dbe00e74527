"""JSON Lines export with every column present and explicit nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines (replacing earlier contents) and read it back typed.

    Every object names every column; NULL is an explicit null and dates are
    ISO ``yyyy-mm-dd`` text. Executors write their partitions directly.
    """
    df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark, path: str, schema) -> DataFrame:
    """Read JSON Lines with a pinned schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
