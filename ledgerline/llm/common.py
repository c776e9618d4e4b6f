"""Pieces that several corpus operators share."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def text_key(text: Column) -> Column:
    """A hash that, beside doc_id, tells rows apart where a doc_id repeats. A null text counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table of parameters as a literal inside the plan, so that no file or Python worker is needed."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(values))


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def running_total(rows: DataFrame, group: str, size: str, order: list[str], total: str, groups: DataFrame | None = None, bucket_rows: int = 100_000) -> DataFrame:
    """Add ``total``: the sum of ``size`` over all earlier rows of the same group.

    A group may hold most of the table, so its rows are dealt into buckets by
    hash, as many as keep a bucket at about ``bucket_rows`` even then. Each bucket
    is summed on its own and starts at the sum of the buckets before it; only one
    row per group and bucket is summed in sequence. ``groups`` may hold further
    columns for some groups, one row each. ``rows`` is read three times, so it
    should be a written table. The added columns are ``total``, ``<total>_bucket``
    and those of ``groups``.
    """
    bucket = f"{total}_bucket"
    buckets = max(128, rows.count() // bucket_rows)
    dealt = rows.withColumn(bucket, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    earlier_buckets = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, bucket)
        .agg(F.sum(size).alias("bucket_size"))
        .select(group, bucket, F.coalesce(F.sum("bucket_size").over(earlier_buckets), F.lit(0)).alias("bucket_start"))
    )
    if groups is not None:
        starts = starts.join(groups, group, "left")
    earlier_rows = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = dealt.withColumn(total, F.coalesce(F.sum(size).over(earlier_rows), F.lit(0)))
    return inside.join(starts, [group, bucket]).withColumn(total, F.col(total) + F.col("bucket_start")).drop("bucket_start")
