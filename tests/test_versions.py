"""Tables replaced without a gap, days replaced together, and late rows that land once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import silver
from ledgerline.sources import versions

import rows as R


def _stops(df, column):
    """The same rows, but writing them fails halfway."""
    return df.withColumn(column, F.when(F.col("n") < 2, F.col(column)).otherwise(F.raise_error(F.lit("stopped")).cast(df.schema[column].dataType)))


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    path, rows = str(tmp_path / "table"), spark.range(5).withColumnRenamed("id", "n").withColumn("kind", F.col("n") % 2)
    read = lambda: sorted(row.n for row in spark.read.parquet(versions.current_folder(spark, path)).collect())
    assert versions.replace_table(rows.limit(3), path) == 3
    opened = spark.read.parquet(versions.current_folder(spark, path))
    with pytest.raises(Exception, match="stopped"):
        versions.replace_table(_stops(rows, "kind"), path)
    assert read() == [0, 1, 2] and versions.written_rows(spark, path) == 3
    assert versions.replace_table(rows, path, by=["kind"]) == 5
    assert read() == [0, 1, 2, 3, 4] and opened.count() == 3
    assert versions.replace_table(rows.where("n > 9"), path) == 0
    assert read() == []
