"""A Spark session configured for the jobs in this package."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Of all tables written here. Order lines take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Session with UTC time, adaptive execution and skew handling switched on.

    Times in the data are UTC; pinning the session zone keeps dates stable.
    Adaptive execution re-plans joins from real sizes, coalesces small shuffle
    partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors.

    On a cluster it must be configured (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a private folder, which is then also
    registered as its checkpoint directory.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and continue from it.

    Used where one expensive input feeds several branches of a plan: the
    branches then read the written columns instead of recomputing them, and a
    lost executor never forces recomputation past this point. Unlike
    ``DataFrame.checkpoint``, the input is computed once and stored columnar.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/ledgerline-tables/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
