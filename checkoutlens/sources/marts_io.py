"""Writing and reading the three marts, and exporting results for BI tools."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkoutlens.sources.schemas import MART_SCHEMAS

# Timestamps keep their microseconds in CSV exports.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def mart_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def write_marts(marts: Mapping[str, DataFrame], out_dir: str, fmt: str = "parquet") -> None:
    """Write each mart to ``out_dir/<name>``, replacing any earlier copy, so a
    rerun after a stop starts over and never appends."""
    for name, df in marts.items():
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(mart_path(out_dir, name))
        else:
            writer.parquet(mart_path(out_dir, name))


def read_mart(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A written mart with its declared schema."""
    reader = spark.read.schema(MART_SCHEMAS[name])
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(mart_path(out_dir, name))
    return reader.parquet(mart_path(out_dir, name))


def read_marts(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return {name: read_mart(spark, out_dir, name, fmt) for name in MART_SCHEMAS}


def mart_row_counts(spark: SparkSession, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per written mart: its name and row count."""
    frames = [
        read_mart(spark, out_dir, name, fmt).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("bigint")
        )
        for name in MART_SCHEMAS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_results(df: DataFrame, path: str) -> None:
    """Export a small result table as one UTF-8 CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
