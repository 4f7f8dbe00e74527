"""Headed CSV tables: the raw layer's interchange format.

Values are written verbatim: grouping commas are quoted, leading zeros and
surrounding spaces kept, NULL written as an empty field. A table is one
headed CSV dataset written by many tasks in global sort order (part files
follow the order), so no single task carries the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcraft.sources.tables import RAW_COLUMNS, RAW_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # As in standard CSV: a quote inside a quoted field is doubled, and fields may hold line breaks.
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}
# A file with line breaks inside fields cannot be split among readers, so files are kept small.
ROWS_PER_FILE = 1_000_000

RAW_ORDER = ("year", "state_alpha", "reference_period_desc")


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Write a headed CSV dataset, replacing earlier contents.

    The sort ends with a row id, so a run of identical keys (many copies of
    one row) can be split across range partitions instead of one task.
    """
    if order_by or partition_by:
        keyed = df.withColumn("_row", F.monotonically_increasing_id())
        ordered = keyed.orderBy(*partition_by, *order_by, "_row").drop("_row")
    else:
        ordered = df
    writer = ordered.write.mode("overwrite").options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_raw_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a raw series in raw column order, sorted by year, state code and period label.

    Returns the table read back with pinned types, in the same order.
    """
    write_csv(df.select(*RAW_COLUMNS), path, RAW_ORDER)
    return read_raw_csv(df.sparkSession, path).orderBy(*RAW_ORDER)


def header_schema(spark: SparkSession, path: str, schema: StructType) -> StructType:
    """The pinned schema rearranged into the file's header order.

    Columns are taken by header name; a header column the schema does not
    know is read as text.
    """
    header = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).columns
    known = {f.name: f for f in schema.fields}
    return StructType([known.get(name, StructField(name, StringType())) for name in header])


def read_raw_csv(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA,
                 by_header: bool = True) -> DataFrame:
    """Load a headed raw CSV with pinned types, taking columns by header name.

    Empty fields read as NULL; quoted commas, leading zeros and surrounding
    spaces are kept. With ``by_header=False`` the file is known to be in
    schema order (it was written so), and the header is only validated.
    """
    pinned = header_schema(spark, path, schema) if by_header else schema
    df = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(pinned).csv(path)
    return df.select(*[F.col(f.name) for f in schema.fields if f.name in pinned.fieldNames()])
