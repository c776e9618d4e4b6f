"""Data-quality reports: they return the offending rows or counts and never fail a run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import is_plain_decimal, parse_utc_time, pull_date, utc_date


def duplicate_keys(df: DataFrame, keys: Sequence[str], *extra: Column) -> DataFrame:
    """Key values occurring in more than one row, with their row count and any extra aggregates.

    A plain grouped count: partial counts are combined map-side, so a key
    with very many copies costs one row per map task in the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), *extra)
    return counted.where(F.col("row_count") > 1)


def duplicate_item_keys(landed_items: DataFrame) -> DataFrame:
    """Order-line keys landed more than once, before deduplication."""
    return duplicate_keys(
        landed_items,
        ["order_id", "lineitem_id"],
        F.count_distinct("pulled_at").alias("pull_count"),
        F.min("pulled_at").alias("first_pull"),
        F.max("pulled_at").alias("last_pull"),
    )


def invalid_item_values(landed_items: DataFrame) -> DataFrame:
    """One row per landed row and value that cannot be typed (kept as NULL in Silver).

    Both checks run in one scan: each row yields an array of its bad values,
    which is exploded.
    """
    bad_time = F.col("creation_time_utc").isNotNull() & parse_utc_time("creation_time_utc").isNull()
    bad_price = F.col("item_price").isNotNull() & ~is_plain_decimal("item_price")
    issues = F.array(
        F.when(bad_time, F.struct(F.lit("creation_time_utc").alias("bad_column"), F.col("creation_time_utc").alias("raw_value"))),
        F.when(bad_price, F.struct(F.lit("item_price").alias("bad_column"), F.col("item_price").alias("raw_value"))),
    )
    flagged = landed_items.where(bad_time | bad_price).select(
        "order_id", "lineitem_id", "pulled_at", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")
    )
    return flagged.select("order_id", "lineitem_id", "pulled_at", "issue.bad_column", "issue.raw_value")


def late_arrivals(landed_items: DataFrame) -> DataFrame:
    """Per pull: rows landed and rows whose order day is more than one day older than the pull."""
    day = pull_date("pulled_at")
    order_day = utc_date("creation_time_utc")
    return landed_items.groupBy("pulled_at").agg(
        F.first(day).alias("pull_date"),
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_if(order_day < F.date_sub(day, 1)).alias("late_rows"),
    ).select("pulled_at", "pull_date", "landed_rows", "late_rows")


def orphan_options(silver_options: DataFrame, silver_items: DataFrame) -> DataFrame:
    """Current options whose order line is not among the current items."""
    lines = silver_items.select("order_id", "lineitem_id")
    return silver_options.join(lines, ["order_id", "lineitem_id"], "left_anti").drop("pulled_at")


def missing_required_keys(gold: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rows of each Gold result with NULL in a column its serving table declares NOT NULL.

    One small aggregate per table, stacked; every pair appears, 0 included.
    """
    parts = []
    for table, columns in required.items():
        counts = gold[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])
            ).alias("s")
        )
        parts.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _labelled_sum(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.agg(F.sum(column).cast("decimal(38,2)").alias("value")).select(F.lit(label).alias("measure"), "value")


def revenue_reconciliation(
    silver_items: DataFrame,
    daily: DataFrame,
    locations: DataFrame,
    discounts: DataFrame,
    line_totals: DataFrame,
) -> DataFrame:
    """Item revenue totals across Silver and three Gold tables, plus revenue with options.

    The four item totals must be equal; ``is_consistent`` says whether they are.
    """
    measures = [
        _labelled_sum(silver_items, "line_revenue", "silver_revenue"),
        _labelled_sum(daily, "total_revenue", "sales_revenue"),
        _labelled_sum(locations, "total_revenue", "location_revenue"),
        _labelled_sum(discounts, "total_revenue", "discount_revenue"),
        _labelled_sum(line_totals, "total_revenue", "revenue_with_options"),
    ]
    stacked = measures[0]
    for m in measures[1:]:
        stacked = stacked.unionByName(m)

    def pick(label: str) -> Column:
        return F.max(F.when(F.col("measure") == label, F.col("value"))).alias(label)

    wide = stacked.agg(*[pick(x) for x in ["silver_revenue", "sales_revenue", "location_revenue", "discount_revenue", "revenue_with_options"]])
    same = (
        F.col("silver_revenue").eqNullSafe(F.col("sales_revenue"))
        & F.col("silver_revenue").eqNullSafe(F.col("location_revenue"))
        & F.col("silver_revenue").eqNullSafe(F.col("discount_revenue"))
    )
    return wide.withColumn("is_consistent", same)


def lost_late_rows(incoming: DataFrame, landed_items: DataFrame, mark: Column) -> DataFrame:
    """Source rows at or below the high-water mark whose line never landed.

    A strict ``> mark`` extraction will never pick them up. One row per line
    key, with its latest such time and the user and location of that row.
    """
    at_or_below = incoming.withColumn("__t", parse_utc_time("creation_time_utc")).where(F.col("__t") <= mark)
    # Copies of one key collapse map-side, so a heavily repeated key cannot skew the join.
    landed_keys = landed_items.select("order_id", "lineitem_id").distinct()
    lost = at_or_below.join(landed_keys, ["order_id", "lineitem_id"], "left_anti")
    return lost.groupBy("order_id", "lineitem_id").agg(
        F.max("__t").alias("creation_time_utc"),
        F.max_by(F.struct("user_id", "restaurant_id"), "__t").alias("__who"),
    ).select("order_id", "lineitem_id", "creation_time_utc", "__who.user_id", "__who.restaurant_id")
