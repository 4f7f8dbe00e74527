"""Pinned schemas of the input tables, and readers that apply them.

Measures travel as text exactly as published, so every raw column but the
year is a string; leading zeros and grouping commas survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

RAW_COLUMNS = ("year", "freq_desc", "reference_period_desc", "state_name", "state_alpha",
               "state_fips", "short_desc", "unit_desc", "value")

RAW_SCHEMA = StructType(
    [StructField("year", IntegerType())]
    + [StructField(c, StringType()) for c in RAW_COLUMNS[1:]]
)

# The publisher's bulk-pull header, in file order.
LANDED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in (
        "source_desc", "sector_desc", "group_desc", "commodity_desc", "class_desc",
        "statisticcat_desc", "unit_desc", "short_desc", "domain_desc", "agg_level_desc",
        "state_fips_code", "state_alpha", "state_name", "county_code", "county_name")]
    + [StructField("year", IntegerType()), StructField("freq_desc", StringType()),
       StructField("reference_period_desc", StringType()), StructField("load_time", TimestampNTZType()),
       StructField("Value", StringType()), StructField("cv_pct", StringType())]
)

SPECS_SCHEMA = StructType(
    [StructField("spec_id", LongType()), StructField("series_name", StringType())]
    + [StructField(c, StringType()) for c in (
        "source_desc", "sector_desc", "group_desc", "commodity_desc", "class_desc",
        "statisticcat_desc", "short_desc", "freq_desc")]
    + [StructField("min_year", IntegerType())]
)

REGIONS_SCHEMA = StructType([StructField("state_alpha", StringType()), StructField("region_name", StringType())])
ARCHIVE_SCHEMA = StructType([StructField("file_id", LongType()), StructField("file_name", StringType()),
                             StructField("content", StringType())])

# Raw series tables of the dairy survey, in build order.
RAW_TABLES = ("raw_milk_production", "raw_milk_per_cow", "raw_cow_inventory", "raw_licensed_herds")
LANDED_TABLES = ("landed_state_pull", "landed_national_pull")

SCHEMAS = {
    **{name: RAW_SCHEMA for name in RAW_TABLES},
    **{name: LANDED_SCHEMA for name in LANDED_TABLES},
    "series_specs": SPECS_SCHEMA,
    "area_regions": REGIONS_SCHEMA,
    "archived_pulls": ARCHIVE_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with pinned types.

    Landed pulls keep the header of their file, in which some columns go by
    other names than usual; the other tables have the pinned columns.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    if name not in LANDED_TABLES:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    file = spark.read.parquet(path)
    types = {f.name: f.dataType for f in SCHEMAS[name].fields}
    changed = {f.name: F.col(f"`{f.name}`").cast(types[f.name]) for f in file.schema.fields
               if types.get(f.name, f.dataType) != f.dataType}
    return file.withColumns(changed) if changed else file


def read_raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four raw series tables by name."""
    return {name: read_table(spark, root, name) for name in RAW_TABLES}
