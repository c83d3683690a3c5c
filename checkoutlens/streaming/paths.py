"""Reads of folders that a stream may not have written yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

_NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its folder is missing or empty.  Any
    other failure is raised, so that it can't pass for an empty history."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in _NOTHING_YET:
            return None
        raise
