"""Customer lifetime value: running spend per customer and order day, with tiers.

CLV here is historical spend including options (discounts lower it), kept as
a sparse per-customer, per-day running total. Lines are aggregated to one row
per customer and day before the running window, so even the shared walk-in
account contributes at most one row per day to its window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import round_ratio
from ledgerline.operators.quantiles import approx_quantiles, exact_quantiles
from ledgerline.operators.silver import same_line

MONEY = "decimal(38,2)"
TIER_FRACTIONS = {"p20": 0.2, "p80": 0.8}
TIER_RELATIVE_ERROR = 0.01


def option_revenue_per_line(silver_options: DataFrame) -> DataFrame:
    """Sum of option price x option quantity per order line; not scaled by the item quantity."""
    return silver_options.groupBy("order_id", "lineitem_id").agg(
        F.sum(F.col("option_price") * F.col("option_quantity")).cast(MONEY).alias("option_revenue")
    )


def line_total_revenue(silver_items: DataFrame, option_revenue: DataFrame) -> DataFrame:
    """Each current line's revenue plus its options. A NULL line revenue voids its options.

    Both sides are dealt out by order, and the few lines of an order are told apart
    afterwards. So counting a day's orders needs no shuffle of all lines of its own.
    """
    lines = silver_items.select("order_id", "lineitem_id", "user_id", "order_date", "line_revenue")
    of_line = option_revenue.select(F.col("order_id").alias("__order"), F.col("lineitem_id").alias("__line"), "option_revenue")
    joined = lines.join(of_line, same_line("__order", "__line"), "left")
    option = F.coalesce(F.col("option_revenue"), F.lit(0)).cast(MONEY)
    return joined.select(
        "order_id",
        "lineitem_id",
        "user_id",
        "order_date",
        "line_revenue",
        option.alias("option_revenue"),
        (F.col("line_revenue") + option).cast(MONEY).alias("total_revenue"),
    )


def customer_daily_spend(line_totals: DataFrame) -> DataFrame:
    """Spend (with options) and distinct orders per customer and order day."""
    return line_totals.groupBy("user_id", "order_date").agg(
        F.sum("total_revenue").cast(MONEY).alias("daily_spend"),
        F.count_distinct("order_id").alias("daily_order_count"),
    )


def _customer_window() -> Window:
    return Window.partitionBy("user_id").orderBy(F.col("snapshot_date").asc_nulls_first())


def running_clv(daily: DataFrame) -> DataFrame:
    """Running spend and order count per customer on every day they ordered.

    A row without a date sorts before every date, so its spend enters all of
    the customer's dated rows. Values can fall on days with net negative spend.
    """
    upto = _customer_window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = F.sum("daily_spend").over(upto).cast(MONEY)
    return daily.withColumnRenamed("order_date", "snapshot_date").select(
        "user_id",
        "snapshot_date",
        "daily_spend",
        "daily_order_count",
        cumulative.alias("cumulative_spend"),
        F.sum("daily_order_count").over(upto).alias("order_count_to_date"),
        cumulative.alias("clv_to_date"),
    )


def latest_clv(running: DataFrame) -> DataFrame:
    """Each known customer's most recent dated snapshot.

    Uses a window on the same customer partitioning as the running total, so
    it adds no shuffle when computed right after it.
    """
    dated = running.where(F.col("user_id").isNotNull() & F.col("snapshot_date").isNotNull())
    last = F.max("snapshot_date").over(Window.partitionBy("user_id"))
    return (
        dated.withColumn("__last", last)
        .where(F.col("snapshot_date") == F.col("__last"))
        .select("user_id", "snapshot_date", "clv_to_date", "order_count_to_date")
    )


def clv_cutoffs_exact(latest: DataFrame) -> DataFrame:
    """Exact 20th and 80th percentile of latest CLV (lower, value-from-population)."""
    return exact_quantiles(latest, "clv_to_date", TIER_FRACTIONS)


def clv_cutoffs_approx(latest: DataFrame, relative_error: float = TIER_RELATIVE_ERROR) -> DataFrame:
    """Both tier cutoffs from one approximate-percentile pass over latest CLV."""
    return approx_quantiles(latest, "clv_to_date", TIER_FRACTIONS, relative_error)


def tier(value: Column, p20: Column, p80: Column) -> Column:
    """'High' at or above p80, else 'Low' at or below p20, else 'Medium' (NULL is 'Medium')."""
    return F.when(value >= p80, "High").when(value <= p20, "Low").otherwise("Medium")


def with_tiers(rows: DataFrame, cutoffs: DataFrame, value: str = "clv_to_date") -> DataFrame:
    """Tag every row against one pair of cutoffs; without cutoffs every row is 'Medium'.

    The cutoffs travel as a scalar subquery, evaluated once and shared by both
    comparisons, so no join is needed.
    """
    cut = cutoffs.select(F.struct("p20", "p80")).scalar()
    return rows.withColumn(
        "clv_tier", tier(F.col(value), cut.getField("p20"), cut.getField("p80"))
    )


def tier_changes(latest: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Each customer's latest value judged by the cutoffs before and after a run recomputed them.

    ``before`` and ``after`` each hold one row of cutoffs, or none, which makes everyone 'Medium'.
    """
    value = latest.select("user_id", F.col("clv_to_date").cast("decimal(38,2)").alias("clv_to_date"))
    once = with_tiers(value, before).withColumnRenamed("clv_tier", "tier_before")
    return with_tiers(once, after).withColumnRenamed("clv_tier", "tier_after")


def customer_clv_daily(running: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The Gold CLV table: running values in serving types, tagged High, Medium or Low.

    Without cutoffs (no customer has a known value) the table stays empty.
    """
    known = cutoffs.select(F.struct("p20", "p80")).scalar().isNotNull()
    tagged = with_tiers(running.where(known), cutoffs)
    return tagged.select(
        "user_id",
        "snapshot_date",
        F.col("daily_spend").cast("decimal(12,2)").alias("daily_spend"),
        F.col("daily_order_count").cast("int").alias("daily_order_count"),
        F.col("cumulative_spend").cast("decimal(12,2)").alias("cumulative_spend"),
        F.col("order_count_to_date").cast("int").alias("order_count_to_date"),
        F.col("clv_to_date").cast("decimal(12,2)").alias("clv_to_date"),
        "clv_tier",
    )


def clv_serving_columns(running: DataFrame, run_time: Column) -> DataFrame:
    """Adds the serving table's declared columns to running CLV rows.

    avg_order_value is running spend over running orders, rounded once to cents;
    days_since_first_order counts from the customer's first dated snapshot.
    """
    first = F.min("snapshot_date").over(Window.partitionBy("user_id"))
    return running.select(
        "user_id",
        "snapshot_date",
        F.col("cumulative_spend").cast("decimal(12,2)").alias("cumulative_spend"),
        F.col("order_count_to_date").cast("int").alias("order_count_to_date"),
        round_ratio("cumulative_spend", "order_count_to_date", 2, 0, 2, 10).alias("avg_order_value"),
        F.datediff("snapshot_date", first).alias("days_since_first_order"),
        run_time.cast("timestamp").alias("insert_date"),
    )


def serving_clv_rows(gold_clv: DataFrame, run_time: Column, days: Sequence | None = None) -> DataFrame:
    """Gold CLV rows in the serving table's column order, with its declared extra columns.

    With ``days``, only those snapshot days are read (the Gold table is
    partitioned by day). Each customer's first order day comes from a
    two-column aggregate over all of Gold, combined map-side, instead of a
    window that would shuffle every Gold row.
    """
    first = gold_clv.groupBy("user_id").agg(F.min("snapshot_date").alias("__first"))
    rows = gold_clv
    if days is not None:
        rows = rows.where(F.col("snapshot_date").isin([F.lit(str(d)).cast("date") for d in days]))
    joined = rows.join(first.withColumnRenamed("user_id", "__user"), rows["user_id"].eqNullSafe(F.col("__user")), "left")
    return joined.select(
        "user_id",
        "snapshot_date",
        "daily_spend",
        "daily_order_count",
        "cumulative_spend",
        "order_count_to_date",
        round_ratio("cumulative_spend", "order_count_to_date", 2, 0, 2, 10).alias("avg_order_value"),
        "clv_to_date",
        "clv_tier",
        F.datediff("snapshot_date", "__first").alias("days_since_first_order"),
        run_time.cast("timestamp").alias("insert_date"),
    )


def changed_days(published: DataFrame, current: DataFrame) -> DataFrame:
    """Days on which the published serving rows no longer match the current ones.

    One row per such day: ``row_count`` rows now, and ``changed_rows`` customers
    with a row on one side only or with a different figure. Tiers and load
    times are no figures: every run recomputes them.
    """
    keys = ["user_id", "snapshot_date"]
    figures = F.struct(*[c for c in current.columns if c not in {*keys, "clv_tier", "insert_date"}])
    was = published.select(F.col("user_id").alias("old_user"), F.col("snapshot_date").alias("old_day"), figures.alias("was"))
    now = current.where(F.col("snapshot_date").isNotNull()).select(*keys, figures.alias("now"))
    same_row = F.col("user_id").eqNullSafe(F.col("old_user")) & (F.col("snapshot_date") == F.col("old_day"))
    return (
        now.join(was, same_row, "full")
        .groupBy(F.coalesce("snapshot_date", "old_day").alias("snapshot_date"))
        .agg(F.count("now").alias("row_count"), F.count_if(~F.col("now").eqNullSafe(F.col("was"))).alias("changed_rows"))
        .where("changed_rows > 0")
    )


def clv_history(running: DataFrame, user_ids: Sequence[str]) -> DataFrame:
    """How the chosen customers' value evolved, one row per dated snapshot."""
    return running.where(
        F.col("user_id").isin(list(user_ids)) & F.col("snapshot_date").isNotNull()
    ).select("user_id", "snapshot_date", "daily_spend", "cumulative_spend", "order_count_to_date")


def clv_decreases(running: DataFrame) -> DataFrame:
    """Days on which a customer's running spend fell below the previous dated snapshot."""
    dated = running.where(F.col("snapshot_date").isNotNull())
    previous = F.lag("cumulative_spend").over(Window.partitionBy("user_id").orderBy("snapshot_date"))
    return (
        dated.withColumn("previous_cumulative_spend", previous)
        .where(F.col("cumulative_spend") < F.col("previous_cumulative_spend"))
        .select("user_id", "snapshot_date", "previous_cumulative_spend", "cumulative_spend", "daily_spend")
    )
