"""A stream takes only a folder without data for an empty history."""

import os

import pytest

from checkoutlens.streaming.paths import read_if_written


def test_only_missing_data_counts_as_none(spark, scratch):
    assert read_if_written(lambda: spark.read.parquet(os.path.join(scratch, "none"))) is None
    with pytest.raises(Exception, match="made up"):
        read_if_written(lambda: (_ for _ in ()).throw(PermissionError("made up for the test")))
