"""Reading the order database over JDBC.

In production the landing jobs read the order tables straight from the
database. A full read is split into ``num_partitions`` parallel range reads on
a numeric key; an incremental read sends the high-water mark to the database
as a WHERE clause (Spark pushes the literal comparison down), so only new
rows leave the database. The returned DataFrames plug into
:func:`ledgerline.sources.landing.extract_and_land` and
:func:`ledgerline.sources.landing.land_full_snapshot` like any other source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A source table; range-partitioned over ``partition_column`` when one is given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
