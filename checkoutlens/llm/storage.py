"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, or a folder in its warehouse where none is set."""
    return (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    ).rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.  Later stages then start
    from files that outlive any executor, and values that depend on the row
    order of one run are fixed."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_size(big: DataFrame, small: DataFrame, on, how: str, rows: int, most: int = 200_000) -> DataFrame:
    """``big`` joined with ``small`` of ``rows`` short rows: broadcast up to
    ``most`` rows, by a shuffle beyond that."""
    return big.join(small.hint("broadcast") if rows <= most else small.hint("merge"), on, how)
