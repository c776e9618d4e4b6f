"""Sales trends: item revenue and orders by day (or week), location and menu category.

Revenue here is item revenue without options. An order with lines in two
categories counts once in each, so order counts do not add across categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.latest import latest_per_key
from ledgerline.operators.silver import newest_pull
from ledgerline.sources.schemas import CALENDAR_COLUMNS

GROUP = ["restaurant_id", "item_category"]


def daily_sales(silver_items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per order day, location and category (NULLs are groups)."""
    return silver_items.groupBy(F.col("order_date").alias("sales_date"), *GROUP).agg(
        F.sum("line_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )


def weekly_sales(silver_items: DataFrame) -> DataFrame:
    """Revenue and distinct orders per week (starting Monday), location and category."""
    dated = silver_items.where(F.col("order_date").isNotNull())
    return dated.groupBy(F.trunc("order_date", "week").alias("week_start"), *GROUP).agg(
        F.sum("line_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )


def current_calendar(landed_calendar: DataFrame) -> DataFrame:
    """The newest calendar pull, one row per date; older pulls never multiply rows."""
    newest = newest_pull(landed_calendar)
    return latest_per_key(newest, ["date_key"], [F.col(c).asc_nulls_last() for c in CALENDAR_COLUMNS]).select(
        "date_key", *CALENDAR_COLUMNS
    )


def sales_trends_daily(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The Gold sales table: daily sales in serving types with calendar attributes.

    Dates missing from the calendar keep NULL calendar columns. The calendar
    is one row per day, so adaptive execution broadcasts it once it has seen
    its real size; no hint is forced.
    """
    joined = daily.join(calendar, daily["sales_date"] == calendar["date_key"], "left")
    return joined.select(
        "sales_date",
        "restaurant_id",
        "item_category",
        F.col("total_revenue").cast("decimal(12,2)").alias("total_revenue"),
        F.col("order_count").cast("int").alias("order_count"),
        *CALENDAR_COLUMNS,
    )
