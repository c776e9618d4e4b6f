"""Churn indicators: inactivity, order cadence and spend trend per customer.

All history up to ``as_of`` is used, so long-lapsed customers appear. Lines are
first reduced to one row per customer and active day; the cadence and both
spend periods then come out of a single aggregate over those rows, so the
items are scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import round_ratio

RISK_DAYS = 45
PERIOD_DAYS = 30


def _date(as_of: dt.date | str) -> Column:
    return F.lit(str(as_of)).cast("date")


def order_gaps(silver_items: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One row per customer and active day up to ``as_of``: day spend and days since the previous active day."""
    end = _date(as_of)
    days = (
        silver_items.where(F.col("order_date").isNotNull() & (F.col("order_date") <= end))
        .groupBy("user_id", "order_date")
        .agg(F.sum("line_revenue").cast("decimal(38,2)").alias("day_spend"))
    )
    previous = F.lag("order_date").over(Window.partitionBy("user_id").orderBy("order_date"))
    return days.withColumn("previous_order_date", previous).withColumn(
        "gap_days", F.datediff("order_date", "previous_order_date")
    )


def _period_sum(start: Column, end_exclusive: Column | None, end_inclusive: Column | None) -> Column:
    inside = F.col("order_date") >= start
    if end_exclusive is not None:
        inside = inside & (F.col("order_date") < end_exclusive)
    if end_inclusive is not None:
        inside = inside & (F.col("order_date") <= end_inclusive)
    # The customer-less rows never match a customer, so they get no spend.
    known = F.col("user_id").isNotNull()
    return F.coalesce(F.sum(F.when(inside & known, F.col("day_spend"))), F.lit(0)).cast("decimal(38,2)")


def cadence_and_periods(gaps: DataFrame, as_of: dt.date | str, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Per customer: last order day, mean gap (2 places) and spend in the recent and prior periods.

    Recent is ``as_of - period_days`` through ``as_of`` (31 dates); prior the
    ``period_days`` dates before that. Missing spend is 0.
    """
    end = _date(as_of)
    recent_start = F.date_sub(end, period_days)
    prior_start = F.date_sub(end, 2 * period_days)
    return gaps.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        round_ratio(F.sum("gap_days"), F.count("gap_days"), 0, 0, 2, 8).alias("avg_inter_order_gap_days"),
        _period_sum(recent_start, None, end).alias("recent_spend"),
        _period_sum(prior_start, recent_start, None).alias("prior_spend"),
    )


def order_cadence(gaps: DataFrame) -> DataFrame:
    """Each customer's last order day and mean gap between active days (NULL for one day)."""
    return gaps.groupBy("user_id").agg(
        F.max("order_date").alias("last_order_date"),
        round_ratio(F.sum("gap_days"), F.count("gap_days"), 0, 0, 2, 8).alias("avg_inter_order_gap_days"),
    )


def period_spend(gaps: DataFrame, as_of: dt.date | str, period_days: int = PERIOD_DAYS) -> DataFrame:
    return cadence_and_periods(gaps, as_of, period_days).select("user_id", "recent_spend", "prior_spend")


def spend_change_pct(recent: Column, prior: Column) -> Column:
    """(recent - prior) / prior x 100, rounded once to 2 places; NULL unless prior > 0."""
    return F.when(prior > 0, round_ratio((recent - prior) * 100, prior, 2, 2, 2, 12))


def spend_change(periods: DataFrame) -> DataFrame:
    return periods.select(
        "user_id",
        "recent_spend",
        "prior_spend",
        spend_change_pct(F.col("recent_spend"), F.col("prior_spend")).alias("spend_change_pct"),
    )


def customer_churn_indicators(
    silver_items: DataFrame, as_of: dt.date | str, risk_days: int = RISK_DAYS, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """The Gold churn table: days inactive, cadence, spend trend and the at-risk flag."""
    summary = cadence_and_periods(order_gaps(silver_items, as_of), as_of, period_days)
    days = F.datediff(_date(as_of), F.col("last_order_date"))
    return summary.select(
        "user_id",
        days.alias("days_since_last_order"),
        F.col("avg_inter_order_gap_days").cast("decimal(8,2)").alias("avg_inter_order_gap_days"),
        spend_change_pct(F.col("recent_spend"), F.col("prior_spend")).alias("spend_change_pct"),
        (days > risk_days).alias("is_at_risk"),
    )


def order_gap_trend(gaps: DataFrame) -> DataFrame:
    """Per customer with two or more gaps: by how many days each gap exceeds the one before, on the whole.

    This is the slope of the least-squares line of the gaps over their numbers,
    from exact sums. A positive slope means that the customer is slowing down.
    """
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date")).cast("long")
    numbered = gaps.where(F.col("user_id").isNotNull() & F.col("gap_days").isNotNull()).withColumn("number", number)
    sums = numbered.groupBy("user_id").agg(
        F.count("*").alias("gap_count"),
        F.sum("number").alias("x"),
        F.sum("gap_days").alias("y"),
        F.sum(F.col("number") * F.col("gap_days")).alias("xy"),
        F.sum(F.col("number") * F.col("number")).alias("xx"),
    )
    n = F.col("gap_count")
    slope = round_ratio(n * F.col("xy") - F.col("x") * F.col("y"), n * F.col("xx") - F.col("x") * F.col("x"), 0, 0, 4, 12)
    return sums.where(n >= 2).select("user_id", "gap_count", slope.alias("gap_slope"))
