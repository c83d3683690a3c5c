"""Joins of rows with the groups they belong to, however uneven the groups are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Memory that the keys of the largest groups may take when they are broadcast.
HOT_BYTES = 16 << 20


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], key_bytes: int) -> DataFrame:
    """``rows`` with the columns of their group in ``groups``, null where there is none.

    ``groups`` has one row per group with its ``group_size``.  Fewer than n groups
    can hold over 1/n of the rows each; these are broadcast, so no task receives
    one of them whole, and the others are joined by their key.  Both inputs are
    read more than once: pass stored tables.
    """
    most = max(16, HOT_BYTES // (key_bytes + 64))
    hot = F.col("group_size") > rows.count() // most
    largest = groups.where(hot)
    common = rows.join(F.broadcast(largest), keys)
    rare = rows.join(F.broadcast(largest.select(*keys)), keys, "left_anti").join(groups.where(~hot), keys, "left")
    return common.unionByName(rare)
