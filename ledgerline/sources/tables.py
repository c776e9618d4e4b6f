"""Readers for landed tables.

A landed table is one or more Parquet locations: a flat file or folder whose
rows carry ``pulled_at``, or a folder partitioned by ``pulled_at=...`` that the
landing jobs append to. Reading all of them is the union of every pull.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Scan one Parquet location with a declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, paths: Iterable[str], schema: StructType) -> DataFrame:
    """Union of every pull stored at ``paths``; locations that do not exist yet are skipped."""
    frames = []
    for path in paths:
        try:
            frames.append(read_table(spark, path, schema))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out.select(*schema.fieldNames())


def order_items(spark: SparkSession, *paths: str) -> DataFrame:
    return read_landed(spark, paths, schemas.BRONZE_ORDER_ITEMS)


def order_item_options(spark: SparkSession, *paths: str) -> DataFrame:
    return read_landed(spark, paths, schemas.BRONZE_ORDER_ITEM_OPTIONS)


def order_items_incoming(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.SOURCE_ORDER_ITEMS)


def date_dim(spark: SparkSession, *paths: str) -> DataFrame:
    return read_landed(spark, paths, schemas.BRONZE_DATE_DIM)


def extract_marks(spark: SparkSession, *paths: str) -> DataFrame:
    return read_landed(spark, paths, schemas.EXTRACT_MARKS)


class SourceTables:
    """The landed tables of one data folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        """One of the tables below by its name."""
        return getattr(self, name)()

    def order_items(self) -> DataFrame:
        return order_items(self.spark, self.path("order_items"))

    def order_item_options(self) -> DataFrame:
        return order_item_options(self.spark, self.path("order_item_options"))

    def order_items_incoming(self) -> DataFrame:
        return order_items_incoming(self.spark, self.path("order_items_incoming"))

    def order_items_next(self) -> DataFrame:
        """What the order database returns one day after ``order_items_incoming``."""
        return order_items_incoming(self.spark, self.path("order_items_next"))

    def date_dim(self) -> DataFrame:
        return date_dim(self.spark, self.path("date_dim"))

    def extract_marks(self) -> DataFrame:
        return extract_marks(self.spark, self.path("extract_marks"))
