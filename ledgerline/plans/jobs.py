"""The daily jobs: each reads its input tables, writes one table, and returns it read back.

Jobs compose the pure operators of :mod:`ledgerline.operators`; all reading
and writing happens here, at the edges. Writing a table also cuts the lineage
of the next job, so a lost executor only recomputes the current job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import utc_day, utc_instant
from ledgerline.operators import churn, clv, discount, location, loyalty, rfm, sales, silver
from ledgerline.plans.lake import (
    SILVER_ITEM_PARTITIONS,
    SILVER_ITEMS_STORED,
    Lake,
    Landed,
    read_silver_items,
    read_silver_options,
    with_item_partitions,
)
from ledgerline.session import materialize
from ledgerline.sources import schemas, sinks, snapshots, versions

GOLD_PARTITIONS = {
    "customer_clv_daily": ["snapshot_date"],
    "sales_trends_daily": ["year", "month"],
}
_PLACE = "__place"


# Silver -------------------------------------------------------------------

def _dealt_items(current: DataFrame) -> DataFrame:
    """Current item lines as Silver stores them, dealt out for its partitions.

    Rows are dealt out by a number that stands for their partition. Text ids, derived
    columns and the partition's own come afterwards, which is cheaper than to shuffle them.
    """
    day = utc_day("creation_time_utc")
    own = current.select(*silver.ITEM_KEYS, *silver.ITEM_VERSION_COLUMNS)
    dealt = own.withColumn(_PLACE, F.hash("restaurant_id", F.year(day), F.month(day))).hint("rebalance", _PLACE).drop(_PLACE)
    return with_item_partitions(silver.finished_items(dealt))


def build_silver_items(spark: SparkSession, landed: Landed, lake: Lake) -> DataFrame:
    """Rebuild the Silver item table from every landed pull (a rerun gives the same table)."""
    current = silver.current_landed_items(landed.order_items())
    versions.replace_table(_dealt_items(current), lake.silver("order_items"), SILVER_ITEM_PARTITIONS, dealt=True)
    return read_silver_items(spark, lake.silver("order_items"))


def build_silver_options(spark: SparkSession, landed: Landed, lake: Lake) -> DataFrame:
    """Rebuild the Silver option table from the newest option pull."""
    versions.replace_table(silver.silver_order_options_to_write(landed.order_item_options()), lake.silver("order_item_options"))
    return read_silver_options(spark, lake.silver("order_item_options"))


def ensure_silver_items(spark: SparkSession, lake: Lake) -> None:
    """Create an empty Silver item table when there is none yet."""
    path = lake.silver("order_items")
    if not sinks.is_complete(spark, path) and not sinks.exists(spark, path):
        empty = spark.createDataFrame([], SILVER_ITEMS_STORED)
        empty.write.partitionBy(*SILVER_ITEM_PARTITIONS).parquet(path)


def _in_partitions(keys: set[tuple]) -> Column:
    """Whether a Silver row can be in one of the partitions ``keys``; a filter on folders, which may let others through."""
    reach = F.lit(bool(keys))
    for place, name in enumerate(SILVER_ITEM_PARTITIONS):
        reach = reach & F.col(name).isin(sorted({key[place] for key in keys}))
    return reach


def upsert_silver_items(spark: SparkSession, lake: Lake, typed_increment: DataFrame, step: str | None = None) -> DataFrame:
    """Upsert typed item versions into Silver, rewriting only the partitions they touch.

    Three tables are staged before Silver changes: the old versions of the
    increment's keys, the changes, and the other rows of the partitions that the
    changes touch. Of the whole of Silver only the keys are compared with the
    increment; all columns are read just where old versions are. Last, a dynamic
    partition overwrite swaps the new content in.

    ``step`` names the increment. After a stop, the same step goes on with what
    it has staged, so it still knows the old versions when Silver has already
    lost them, and a half-done swap is done again. Without a name the increment
    is a step of its own; applying it twice changes nothing.

    Returns the old and new versions of every key in the increment (column
    ``version`` is 'old' or 'new'), so callers can refresh only what depends on
    those rows.
    """
    path = versions.current_folder(spark, lake.silver("order_items"))
    staging = lake.state(f"silver_items_staging/{step or uuid.uuid4().hex[:12]}")
    stored = read_silver_items(spark, path, with_partitions=True)

    def old_versions() -> DataFrame:
        keys = stored.select(*silver.ITEM_KEYS, *SILVER_ITEM_PARTITIONS)
        known = materialize(keys.join(typed_increment.select(*silver.ITEM_KEYS), silver.ITEM_KEYS, "left_semi"))
        near = stored.where(_in_partitions(sinks.partition_keys(known, SILVER_ITEM_PARTITIONS)))
        return near.join(known.select(*silver.ITEM_KEYS), silver.ITEM_KEYS, "left_semi").select(*stored.columns)

    old = sinks.write_once(spark, f"{staging}/old", old_versions)

    def changes() -> DataFrame:
        every = old.drop(*SILVER_ITEM_PARTITIONS).unionByName(typed_increment)
        winners = with_item_partitions(silver.current_versions(every))
        return old.withColumn("version", F.lit("old")).unionByName(winners.withColumn("version", F.lit("new")))

    changed = sinks.write_once(spark, f"{staging}/changes", changes)
    touched = sinks.partition_keys(changed, SILVER_ITEM_PARTITIONS)

    def others() -> DataFrame:
        partitions = spark.createDataFrame(sorted(touched), stored.select(*SILVER_ITEM_PARTITIONS).schema)
        near = stored.where(_in_partitions(touched)).join(F.broadcast(partitions), SILVER_ITEM_PARTITIONS, "left_semi")
        # Every stored row whose key has changed is among the old versions.
        return near.join(old.select(*silver.ITEM_KEYS), silver.ITEM_KEYS, "left_anti").select(*stored.columns)

    kept = sinks.write_once(spark, f"{staging}/others", others)
    content = kept.unionByName(changed.where(F.col("version") == "new").drop("version"))
    sinks.replace_partitions_completely(spark, content, path, SILVER_ITEM_PARTITIONS, touched, _dealt_items)
    return changed


# Gold ---------------------------------------------------------------------

def _silver(spark: SparkSession, lake: Lake) -> tuple[DataFrame, DataFrame]:
    return (
        read_silver_items(spark, lake.silver("order_items")),
        read_silver_options(spark, lake.silver("order_item_options")),
    )


def _write_gold(spark: SparkSession, lake: Lake, name: str, df: DataFrame) -> DataFrame:
    versions.replace_table(df, lake.gold(name), GOLD_PARTITIONS.get(name, ()))
    return read_gold(spark, lake, name, df.schema)


def read_gold(spark: SparkSession, lake: Lake, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(versions.current_folder(spark, lake.gold(name)))
    return df if schema is None else df.select(*schema.fieldNames())


def running_clv_from_silver(items: DataFrame, options: DataFrame) -> DataFrame:
    lines = clv.line_total_revenue(items, clv.option_revenue_per_line(options))
    return clv.running_clv(clv.customer_daily_spend(lines))


def clv_job(spark: SparkSession, lake: Lake) -> DataFrame:
    """Daily CLV from the Silver tables of the lake."""
    items, options = _silver(spark, lake)
    return write_clv(spark, lake, items, options.repartition(*silver.ORDER))


def write_clv(spark: SparkSession, lake: Lake, items: DataFrame, options: DataFrame) -> DataFrame:
    """Daily CLV: running values tagged against today's approximate cutoffs.

    The running values (one row per customer and order day) are written to
    the checkpoint folder once; the cutoff pass and the tagging both read them.
    """
    return write_tagged_clv(spark, lake, materialize(running_clv_from_silver(items, options)))


def write_tagged_clv(spark: SparkSession, lake: Lake, running: DataFrame) -> DataFrame:
    """Daily CLV from running values, which are read twice and so should be a written table."""
    cutoffs = clv.clv_cutoffs_approx(latest_clv_from_gold(running.where(F.col("user_id").isNotNull())))
    return _write_gold(spark, lake, "customer_clv_daily", clv.customer_clv_daily(running, cutoffs))


def rfm_job(spark: SparkSession, lake: Lake, as_of: dt.date | str) -> DataFrame:
    items, _ = _silver(spark, lake)
    table = rfm.customer_rfm_segments(rfm.rfm_scores(rfm.rfm_base(items, as_of)))
    return _write_gold(spark, lake, "customer_rfm_segments", table)


def churn_job(spark: SparkSession, lake: Lake, as_of: dt.date | str) -> DataFrame:
    items, _ = _silver(spark, lake)
    return _write_gold(spark, lake, "customer_churn_indicators", churn.customer_churn_indicators(items, as_of))


def sales_job(spark: SparkSession, lake: Lake, landed: Landed) -> DataFrame:
    items, _ = _silver(spark, lake)
    table = sales.sales_trends_daily(sales.daily_sales(items), sales.current_calendar(landed.date_dim()))
    return _write_gold(spark, lake, "sales_trends_daily", table)


def latest_clv_from_gold(gold_clv: DataFrame) -> DataFrame:
    """Each customer's CLV on their latest snapshot day; an aggregate, so most rows go before the shuffle."""
    latest = F.max_by("clv_to_date", "snapshot_date")
    return gold_clv.where(F.col("snapshot_date").isNotNull()).groupBy("user_id").agg(latest.cast("decimal(38,2)").alias("clv_to_date"))


def loyalty_job(spark: SparkSession, lake: Lake) -> DataFrame:
    """Runs after the CLV job: it reads each customer's latest CLV from Gold."""
    items, _ = _silver(spark, lake)
    gold_clv = read_gold(spark, lake, "customer_clv_daily")
    customers = loyalty.loyalty_customers(items, latest_clv_from_gold(gold_clv))
    return _write_gold(spark, lake, "loyalty_program_comparison", loyalty.loyalty_program_comparison(customers))


def location_job(spark: SparkSession, lake: Lake) -> DataFrame:
    items, _ = _silver(spark, lake)
    table = location.location_performance(location.location_metrics(items))
    return _write_gold(spark, lake, "location_performance", table)


def discount_job(spark: SparkSession, lake: Lake) -> DataFrame:
    items, options = _silver(spark, lake)
    orders = discount.order_revenue(items, discount.discount_flags(options))
    return _write_gold(spark, lake, "discount_effectiveness", discount.discount_effectiveness(orders))


# Serving -----------------------------------------------------------------

CLV, DAY = "customer_clv_daily", "snapshot_date"
# Tiers and load times are no figures: every run recomputes them for all days.
CLV_FIGURES = [name for name in schemas.SERVING[CLV].fieldNames() if name not in {DAY, "clv_tier", "insert_date"}]


def _clv_to_serve(gold_clv: DataFrame, run_time: str, days: Sequence[dt.date] | None = None) -> DataFrame:
    """Dated Gold rows in the serving table's shape; with ``days``, only the partitions of those days are read."""
    rows = clv.serving_clv_rows(gold_clv, utc_instant(run_time), days)
    return sinks.conform(rows, schemas.SERVING[CLV]).where(F.col(DAY).isNotNull())


def publish_clv_snapshot(spark: SparkSession, lake: Lake, days: Sequence[dt.date], run_time: str) -> int:
    """Replace the chosen days of the serving CLV table with the Gold snapshots of those days; returns the rows written.

    All chosen days change at once. A day without Gold rows is cleared, other days
    are untouched, and a rerun or a retry leaves exactly one copy. Backfill by
    passing a range of days.
    """
    if not days:
        return 0
    rows = _clv_to_serve(read_gold(spark, lake, CLV), run_time, days)
    digests = materialize(snapshots.day_digests(rows, DAY, CLV_FIGURES))
    return snapshots.replace_days(rows, lake.serving(CLV), DAY, days, digests)


def _find_changed_days(spark: SparkSession, lake: Lake, gold_clv: DataFrame, run_time: str) -> tuple[list[dt.date], DataFrame]:
    digests = materialize(snapshots.day_digests(_clv_to_serve(gold_clv, run_time), DAY, CLV_FIGURES))
    return snapshots.differing_days(snapshots.listed_days(spark, lake.serving(CLV)), digests), digests


def publish_changed_days(spark: SparkSession, lake: Lake, run_time: str) -> int:
    """Replace every day of the serving CLV table whose figures differ from Gold; returns the rows written.

    An option or a late line can change any old day, and all later days of the same
    customer. The first time, every day is published. Unchanged days keep their tiers.
    """
    gold_clv = read_gold(spark, lake, CLV)
    days, digests = _find_changed_days(spark, lake, gold_clv, run_time)
    return snapshots.replace_days(_clv_to_serve(gold_clv, run_time, days), lake.serving(CLV), DAY, days, digests) if days else 0


def republish_changed_days(spark: SparkSession, lake: Lake, run_time: str) -> DataFrame:
    """As :func:`publish_changed_days`, but returns the changed days with their numbers of rows and of changed rows.

    Old and new rows are compared on those days only.
    """
    gold_clv = read_gold(spark, lake, CLV)
    days, digests = _find_changed_days(spark, lake, gold_clv, run_time)
    rows = _clv_to_serve(gold_clv, run_time, days)
    published = read_serving(spark, lake, CLV).where(F.col(DAY).isin([F.lit(day) for day in days]))
    changed = materialize(clv.changed_days(published, rows))
    if days:
        snapshots.replace_days(rows, lake.serving(CLV), DAY, days, digests)
    return changed


def read_serving(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    schema, path = schemas.SERVING[name], lake.serving(name)
    if name == CLV:
        return snapshots.read_days(spark, path, schema, DAY)
    return spark.read.schema(schema).parquet(versions.current_folder(spark, path)).select(*schema.fieldNames())


SERVING_FROM_GOLD = [
    "customer_rfm_segments",
    "customer_churn_indicators",
    "sales_trends_daily",
    "loyalty_program_comparison",
    "location_performance",
    "discount_effectiveness",
]


def reload_serving_table(spark: SparkSession, lake: Lake, name: str) -> int:
    """Replace one of the other serving tables by its Gold table in the declared shape; returns the rows written."""
    return versions.replace_table(sinks.conform(read_gold(spark, lake, name), schemas.SERVING[name]), lake.serving(name))


def refresh_serving_tables(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reload the six other serving tables; returns each one's number of rows and its columns, as written.

    The reloads are independent and write to separate folders, so they are
    submitted together.
    """

    def reload(name: str) -> tuple[str, int, str]:
        rows = reload_serving_table(spark, lake, name)
        written = spark.read.parquet(versions.current_folder(spark, lake.serving(name)))
        return name, rows, ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in written.schema)

    with ThreadPoolExecutor(max_workers=len(SERVING_FROM_GOLD)) as pool:
        counts = list(pool.map(reload, SERVING_FROM_GOLD))
    return spark.createDataFrame(counts, "table_name string, row_count long, column_list string")
