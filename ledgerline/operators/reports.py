"""Report queries behind the dashboard pages, run over the Gold tables.

Only each query's (small) result leaves the cluster; nothing pulls a whole
Gold table into one process.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_BINS = 40
TOP_LOCATIONS = 15


# Segmentation page -------------------------------------------------------

def segment_kpis(rfm: DataFrame) -> DataFrame:
    return rfm.agg(
        F.count_distinct("user_id").alias("customers"),
        F.count_if(F.col("segment") == "VIP").alias("vip_customers"),
        F.count_if(F.col("segment") == "Churn Risk").alias("churn_risk_customers"),
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Customers per segment, largest first (the order is part of the result)."""
    counted = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customer_count"))
    return counted.orderBy(F.col("customer_count").desc(), F.col("segment").asc())


def segment_points(rfm: DataFrame) -> DataFrame:
    return rfm.select("user_id", "frequency", "monetary", "recency_days", "segment")


# Churn page --------------------------------------------------------------

def churn_kpis(churn: DataFrame) -> DataFrame:
    at_risk = F.count_if(F.col("is_at_risk"))
    return churn.agg(
        at_risk.alias("at_risk_customers"),
        F.try_divide(at_risk.cast("double"), F.count(F.lit(1)).cast("double")).alias("at_risk_share"),
        F.avg(F.col("days_since_last_order").cast("double")).alias("avg_days_inactive"),
        F.avg(F.col("avg_inter_order_gap_days").cast("double")).alias("avg_gap_days"),
    )


def inactivity_histogram(churn: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Days since last order in ``bins`` equal-width bins from the minimum to the maximum.

    The range is a one-row scalar subquery; the maximum lands in the last
    bin, and equal values all land in bin 1.
    """
    days = churn.where(F.col("days_since_last_order").isNotNull()).select(
        F.col("days_since_last_order").cast("long").alias("d")
    )
    span = days.agg(F.struct(F.min("d").alias("lo"), F.max("d").alias("hi")).alias("r")).select("r").scalar()
    lo = span.getField("lo")
    total = span.getField("hi") - lo
    width = total / F.lit(bins)
    # Whole numbers, so that a value on an edge always opens the higher bin.
    place = F.floor((F.col("d") - lo) * bins / F.nullif(total, F.lit(0)))
    bin_no = F.least(F.coalesce(place, F.lit(0)) + 1, F.lit(bins)).cast("int")
    counted = days.groupBy(bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("customer_count"))
    start = lo.cast("double") + (F.col("bin") - 1).cast("double") * width
    return counted.select("bin", start.alias("bin_start"), (start + width).alias("bin_end"), "customer_count")


def at_risk_customers(churn: DataFrame) -> DataFrame:
    """At-risk customers, longest inactive first (the order is part of the result)."""
    return (
        churn.where(F.col("is_at_risk"))
        .select("user_id", "days_since_last_order", "avg_inter_order_gap_days", "spend_change_pct")
        .orderBy(F.col("days_since_last_order").desc(), F.col("user_id").asc_nulls_last())
    )


# Loyalty and discount pages ----------------------------------------------

def loyalty_report(loyalty: DataFrame) -> DataFrame:
    program = F.when(F.col("is_loyalty"), "Loyalty").when(~F.col("is_loyalty"), "Non-Loyalty")
    return loyalty.select(
        "is_loyalty", program.alias("program"), "avg_spend", "repeat_orders", "avg_clv", "customer_count"
    )


def discount_report(discounts: DataFrame) -> DataFrame:
    order_type = F.when(F.col("has_discount"), "Discounted").when(~F.col("has_discount"), "Full Price")
    return discounts.select(
        "has_discount", order_type.alias("order_type"), "order_count", "avg_order_revenue", "total_revenue"
    )


# Sales page --------------------------------------------------------------

def sales_categories(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL categories in code-point order (the order is part of the result)."""
    return (
        sales.select("item_category")
        .where(F.col("item_category").isNotNull())
        .distinct()
        .orderBy("item_category")
    )


def filter_categories(sales: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Sales rows of the chosen categories; an empty choice keeps every row."""
    if not categories:
        return sales
    return sales.where(F.col("item_category").isin(list(categories)))


def daily_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("sales_date").isNotNull())
        .groupBy("sales_date")
        .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("revenue"))
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("total_revenue").cast("decimal(38,2)").alias("revenue"))
    )


def weekend_revenue(sales: DataFrame) -> DataFrame:
    """Mean revenue per sales row (as the dashboard shows it) and the true mean per day."""
    rows = sales.where(F.col("is_weekend").isNotNull())
    per_day = rows.groupBy("is_weekend", "sales_date").agg(
        F.sum("total_revenue").alias("day_revenue"),
        F.count("total_revenue").alias("__row_n"),
    )
    out = per_day.groupBy("is_weekend").agg(
        (F.sum("day_revenue").cast("double") / F.sum("__row_n")).alias("avg_row_revenue"),
        F.avg(F.col("day_revenue").cast("double")).alias("avg_daily_revenue"),
    )
    day_type = F.when(F.col("is_weekend"), "Weekend").otherwise("Weekday")
    return out.select("is_weekend", day_type.alias("day_type"), "avg_row_revenue", "avg_daily_revenue")


# Location page -----------------------------------------------------------

def location_kpis(locations: DataFrame) -> DataFrame:
    """Location count, top revenue and the interpolated median of average order value.

    The median runs over one value per location, which stays small.
    """
    return locations.agg(
        F.count(F.lit(1)).alias("location_count"),
        F.max("total_revenue").alias("max_revenue"),
        F.median(F.col("avg_order_value").cast("double")).alias("median_avg_order_value"),
    )


def top_locations(locations: DataFrame, n: int = TOP_LOCATIONS) -> DataFrame:
    """The best ``n`` locations by rank (a top-k report; the order is part of the result)."""
    return locations.orderBy(
        F.col("revenue_rank").asc_nulls_last(), F.col("restaurant_id").asc_nulls_last()
    ).limit(n)


def traffic_vs_ticket(locations: DataFrame) -> DataFrame:
    return locations.select("restaurant_id", "orders_per_day", "avg_order_value", "total_revenue")
