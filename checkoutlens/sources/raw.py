"""Read the raw shop tables with declared schemas.

Raw tables are stored one per ``<name>.parquet`` (file or folder) under a data
folder.  CSV exports of the same tables are read as text and cast by column
name, because the column order of a CSV is not known in advance; JSON product
catalogues may be one array document or JSON Lines.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from checkoutlens.functions.columns import sum0
from checkoutlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table from Parquet, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> dict[str, DataFrame]:
    """All (or the named) raw tables of a data folder, keyed by table name."""
    return {name: read_raw_table(spark, data_dir, name) for name in names}


def _typed(raw: DataFrame, name: str) -> DataFrame:
    """Text columns given the names and types of a raw table.  Names match in any case,
    padding and order; a missing column, empty text, NaN and whatever can't be
    read as its type become null."""
    raw = raw.toDF(*[c.strip().lower() for c in raw.columns])
    cols = []
    for field in RAW_SCHEMAS[name].fields:
        text = F.col(field.name) if field.name in raw.columns else F.lit(None).cast("string")
        value = F.nullif(text, F.lit("")).try_cast(field.dataType)
        if isinstance(field.dataType, DoubleType):
            value = F.when(~F.isnan(value), value)
        cols.append(value.alias(field.name))
    return raw.select(cols)


def read_raw_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A raw CSV export with a header.  Quotes inside a value are doubled; line breaks,
    backslashes and outer white space in quoted values are part of them.  Such a
    file can't be split, so large exports should come as a folder of files."""
    options = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "inferSchema": False, "maxCharsPerColumn": -1}
    return _typed(spark.read.csv(path, **options), name)


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue from one JSON document (an array of records, or
    one record spread over lines) or from JSON Lines.  The first non-blank
    line tells them apart: a document starts with '[' or with a lone '{'."""
    first = spark.read.text(path).where(F.trim("value") != "").limit(1).collect()
    head = first[0].value.strip() if first else ""
    document = head.startswith("[") or head == "{"
    return _typed(spark.read.json(path, multiLine=document, primitivesAsString=True), "products")


def read_exports(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """The seven raw tables from the shop's export folder: ``products.json`` and a
    ``<name>.csv``, file or folder, for each of the others."""
    csv = {name: read_raw_csv(spark, table_path(export_dir, name, "csv"), name) for name in RAW_TABLES if name != "products"}
    return {name: csv.get(name) if name in csv else read_products_json(spark, table_path(export_dir, name, "json")) for name in RAW_TABLES}


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and distinct other values of each column of a table.  Each column is
    counted by itself, so a task holds the values of one at a time."""

    def one(field: StructField) -> DataFrame:
        # In their own type, values are smaller than as text.  Both zeros are one value.
        per_value = df.groupBy(F.col(field.name).alias("value")).agg(F.count("*").alias("n"))
        return per_value.select(
            F.lit(name).alias("table"), F.lit(field.name).alias("column_name"), sum0("n").alias("rows"),
            sum0(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        )

    return reduce(DataFrame.unionByName, map(one, df.schema.fields))
