"""Intermediate and result tables in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or None


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the checkpoint folder and
    return a DataFrame reading it back.  Without a checkpoint folder the plan
    stays lazy and is recomputed by each consumer."""
    root = checkpoint_root(df.sparkSession)
    if not root:
        return df
    path = f"{root.rstrip('/')}/checkoutlens-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables_folder(spark: SparkSession, folder: str | None = None) -> str:
    """``folder``, or the one that holds the result tables of jobs called without one."""
    root = folder or checkpoint_root(spark)
    if not root:
        raise ValueError("an output folder is needed: pass one or set spark.checkpoint.dir")
    return folder or f"{root.rstrip('/')}/checkoutlens-tables"


def replace_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """``df`` written as the table ``name`` and read back.

    In a ``folder`` it takes the place of the earlier table.  Without one it gets a
    folder of its own, and the session knows it by its name from then on, so
    results of earlier calls stay readable."""
    if folder is None:
        written = materialize(df, name)
        written.createOrReplaceTempView(name)
        return written
    df.write.mode("overwrite").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
