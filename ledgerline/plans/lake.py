"""Where a run keeps the tables it writes.

A lake is one folder with a fixed layout: ``bronze/`` (landed pulls, append
only), ``silver/``, ``gold/``, ``serving/`` and ``state/`` (extraction marks,
stream progress). It lives in the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees it and lineage can be cut by
writing a table there.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.session import shared_folder
from ledgerline.sources import schemas
from ledgerline.sources.tables import read_landed, table_path
from ledgerline.sources.versions import current_folder

# Silver items are stored by location and order month, so an upsert rewrites
# only the months it touches. The partition keys are plain-character copies;
# the real values stay in the rows, so odd ids round-trip exactly.
SILVER_ITEM_PARTITIONS = ["location_key", "order_month"]


@dataclass(frozen=True)
class Lake:
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Lake":
        """A new, empty lake for one run under the shared folder."""
        return cls(f"{shared_folder(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def bronze(self, name: str) -> str:
        return self.path("bronze", name)

    def late(self, name: str) -> str:
        """Landed rows that a high-water mark had passed over; they belong to the Bronze table of that name."""
        return self.path("bronze", f"{name}_late")

    def silver(self, name: str) -> str:
        return self.path("silver", name)

    def gold(self, name: str) -> str:
        return self.path("gold", name)

    def serving(self, name: str) -> str:
        return self.path("serving", name)

    def state(self, name: str) -> str:
        return self.path("state", name)


@dataclass(frozen=True)
class Landed:
    """Every landed copy of the source tables: an existing landed folder plus the lake's own pulls.

    With ``before``, only pulls whose stamps sort before it, as an earlier run saw them.
    """

    spark: SparkSession
    source_dir: str
    lake: Lake
    before: str | None = None

    def _read(self, name: str, schema: StructType) -> DataFrame:
        pulls = read_landed(self.spark, self._paths(name), schema)
        return pulls if self.before is None else pulls.where(F.col("pulled_at") < self.before)

    def _paths(self, name: str) -> list[str]:
        return [table_path(self.source_dir, name), self.lake.bronze(name), self.lake.late(name)]

    def order_items(self) -> DataFrame:
        return self._read("order_items", schemas.BRONZE_ORDER_ITEMS)

    def order_item_options(self) -> DataFrame:
        return self._read("order_item_options", schemas.BRONZE_ORDER_ITEM_OPTIONS)

    def date_dim(self) -> DataFrame:
        return self._read("date_dim", schemas.BRONZE_DATE_DIM)

    def marks_paths(self) -> list[str]:
        return [table_path(self.source_dir, "extract_marks"), self.lake.state("extract_marks")]


def partition_token(c) -> F.Column:
    """Plain-character stand-in for a value used as a directory name."""
    token = F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"[^0-9A-Za-z_-]", "_")
    return F.when(token == "", F.lit("_")).otherwise(token)


def with_item_partitions(silver_items: DataFrame) -> DataFrame:
    return silver_items.withColumns(
        {
            "location_key": partition_token(F.col("restaurant_id")),
            "order_month": F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("_")),
        }
    )


SILVER_ITEMS_STORED = StructType(
    schemas.SILVER_ORDER_ITEMS.fields + [StructField(c, StringType(), True) for c in SILVER_ITEM_PARTITIONS]
)


def read_silver_items(spark: SparkSession, path: str, with_partitions: bool = False) -> DataFrame:
    df = spark.read.schema(SILVER_ITEMS_STORED).parquet(current_folder(spark, path))
    cols = SILVER_ITEMS_STORED.fieldNames() if with_partitions else schemas.SILVER_ORDER_ITEMS.fieldNames()
    return df.select(*cols)


def read_silver_options(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SILVER_ORDER_ITEM_OPTIONS).parquet(current_folder(spark, path))
