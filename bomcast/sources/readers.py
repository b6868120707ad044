"""Readers for tables with declared schemas.

A location is a Parquet path on any Hadoop file system, or ``catalog:`` followed by a name in the
session's catalog, such as ``catalog:shop.product`` for a Hive table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bomcast.sources.schemas import SALE_TIME_TYPES, SALES, TABLES

CATALOG_PREFIX = "catalog:"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def catalog_name(location: str) -> str | None:
    """Return the catalog identifier in a location, or None if the location is a path."""
    return (
        location.removeprefix(CATALOG_PREFIX)
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def table_location(source: str, table: str) -> str:
    """Return a table's location in a directory of Parquet tables or a ``catalog:`` database."""
    return f"{source}.{table}" if catalog_name(source) else f"{source}/{table}.parquet"


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Lazily load one of the known tables. No file is read until the result is used."""
    location = table_location(source, table)
    if name := catalog_name(location):
        return spark.table(name)
    return spark.read.schema(TABLES[table]).parquet(location)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a table using its stored schema."""
    name = catalog_name(location)
    return spark.table(name) if name else spark.read.parquet(location)


def read_validated(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the declared columns, failing fast if one is missing or has the wrong type.

    The Parquet reader would otherwise fill a missing column with nulls, and a job would publish
    incorrect results.
    """
    return _validate_schema(read_table(spark, location), location, schema)


def _validate_schema(df: DataFrame, location: str, schema: str) -> DataFrame:
    actual = {field.name.lower(): field.dataType.simpleString() for field in df.schema}
    expected = StructType.fromDDL(schema)
    mismatches = [
        f"{field.name} is {actual.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{location}: {'; '.join(mismatches)}")
    return df.select(*expected.names)


def read_sales(spark: SparkSession, location: str, start: date, end: date) -> DataFrame:
    """Read sales in [start, end) with the ``SALES`` schema, accepting any of ``SALE_TIME_TYPES``.

    The bounds are compared in the stored type to allow predicate pushdown. Time zone-aware
    timestamps are rejected like any other unsupported type, because their date would depend on the
    session time zone.
    """
    df = read_table(spark, location)
    stored_type = {name.lower(): dtype for name, dtype in df.dtypes}.get("create_date")
    dtype = stored_type if stored_type in SALE_TIME_TYPES else "string"
    sales = _validate_schema(
        df, location, SALES.replace("create_date string", f"create_date {dtype}")
    )
    sales_in_range = sales.filter(f"create_date >= '{start}' AND create_date < '{end}'")
    return sales_in_range.withColumn(
        "create_date", sales_in_range["create_date"].cast("string")
    )


def load_validated(
    spark: SparkSession, source: str, table: str, schema: str | None = None
) -> DataFrame:
    """Load a known table with ``read_validated``, optionally only the columns in ``schema``."""
    return read_validated(spark, table_location(source, table), schema or TABLES[table])


def read_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
