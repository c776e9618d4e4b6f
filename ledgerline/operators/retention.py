"""Customer retention by the month of the first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import round_ratio


def retention_cohorts(silver_items: DataFrame, as_of: dt.date | str) -> DataFrame:
    """How many customers of each first-order month order again in each later month, and what they spend.

    Every month up to that of ``as_of`` has a row, with zeros if nobody ordered.
    Lines become one row per customer and month before any customer's months are
    looked at together.
    """
    end = F.lit(str(as_of)).cast("date")
    month = F.trunc("order_date", "month").alias("month")
    spent = silver_items.where(F.col("user_id").isNotNull() & (F.col("order_date") <= end)).groupBy("user_id", month).agg(F.sum("line_revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    active = (
        spent.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
    )
    # From here on there is one row per pair of months.
    by_cohort = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("cohort_size"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "revenue")))).alias("by_month"),
    )
    months = F.sequence("cohort_month", F.trunc(end, "month"), F.expr("interval 1 month"))
    every = by_cohort.select("cohort_month", "cohort_size", "by_month", F.posexplode(months).alias("months_since", "month"))
    found = F.try_element_at("by_month", F.col("month"))
    counted = every.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        F.coalesce(found["active"], F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(found["revenue"], F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
    return counted.withColumn("retention", round_ratio("active_customers", "cohort_size", 0, 0, 4, 5))
