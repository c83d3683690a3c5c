"""Small column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def safe_div(num, den) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))



def sum0(col) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))


def digits(col) -> Column:
    """A dimension value as text; integers print as plain digits."""
    return _c(col).cast("string")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_column(x) -> Column:
    """A Column, or a SQL expression string parsed into one.  Module-level
    defaults are kept as SQL text so importing them needs no Spark session."""
    return F.expr(x) if isinstance(x, str) else x


def inline_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with each column of the one-row ``one_row`` added as a typed
    literal.  The row is computed once, here, so every later action on ``df``
    (a count, a write, a join) reuses it instead of re-running the plan that
    produced it.  One row of scalars is bounded, whatever the data size."""
    rows = one_row.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("inline_scalars needs a DataFrame of at most one row")
    values = rows[0].asDict() if rows else {}
    return df.withColumns({f.name: F.lit(values.get(f.name)).cast(f.dataType) for f in one_row.schema.fields})


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with each column of the one-row ``one_row`` added as a scalar
    subquery.  Spark evaluates the row once, merges subqueries over the same
    plan, and inlines the values: no join, whatever the size of ``df``."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})


def single_value(col) -> Column:
    """Aggregate: the one value that all non-null rows share, ``*`` where they differ."""
    return F.when(F.min(_c(col)) == F.max(_c(col)), F.min(_c(col))).when(F.min(_c(col)).isNotNull(), "*")
