"""Tables that are replaced without a gap.

Every version of a table is written to a folder of its own. Only when it is
complete does a one-line record in the table's ``current`` folder name it, and
readers follow the newest record. The record is a single small file that appears at
once, so a stop at any point leaves the previous version readable, and a plan
that already reads the previous version keeps its files.

Old versions stay until the store's retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import COMPRESSION

RECORD = "number long, folder string, row_count long"


def _newest(spark: SparkSession, path: str) -> Row | None:
    try:
        records = spark.read.schema(RECORD).json(f"{path}/current").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max(records, key=lambda record: record["number"], default=None)


def current_folder(spark: SparkSession, path: str) -> str:
    """Where the table at ``path`` has its files now; ``path`` itself for a table that was never replaced here."""
    newest = _newest(spark, path)
    return f"{path}/{newest['folder']}" if newest else path


def written_rows(spark: SparkSession, path: str) -> int:
    """Rows of the current version, as counted while it was written."""
    newest = _newest(spark, path)
    return newest["row_count"] if newest else 0


def write_counted(df: DataFrame, folder: str, by: Sequence[str] = (), dealt: bool = False) -> int:
    """Write a table to a new folder and return its number of rows, counted on the way.

    Rows are dealt out by the partition columns ``by`` first, unless they are ``dealt`` already.

    The count stands last in the plan: adaptive execution drops what lies below a
    shuffle that turns out empty, and the count with it.
    """
    seen = Observation(uuid.uuid4().hex)
    spread = df.hint("rebalance", *by) if by and not dealt else df
    spread.observe(seen, F.count(F.lit(1)).alias("row_count")).write.partitionBy(*by).parquet(folder, compression=COMPRESSION)
    return seen.get["row_count"]


def replace_table(df: DataFrame, path: str, by: Sequence[str] = (), dealt: bool = False) -> int:
    """Make ``df`` the new version of the table at ``path``; returns its number of rows.

    One writer at a time: of two that overlap, either may win, whole.
    """
    spark, newest = df.sparkSession, _newest(df.sparkSession, path)
    number = newest["number"] + 1 if newest else 1
    folder = f"versions/{number:06d}-{uuid.uuid4().hex[:12]}"
    rows = write_counted(df, f"{path}/{folder}", by, dealt)
    spark.createDataFrame([(number, folder, rows)], RECORD).coalesce(1).write.mode("append").json(f"{path}/current")
    return rows
