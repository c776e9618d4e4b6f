"""Declared schemas of landed (Bronze), Silver and serving tables.

Landed tables are always read with a declared schema, so ids such as '007'
stay text and ``pulled_at`` stays a string even when it is a partition column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Item lines as the order database returns them.
SOURCE_ORDER_ITEMS = _schema(
    ("user_id", StringType()),
    ("order_id", LongType()),
    ("lineitem_id", LongType()),
    ("restaurant_id", StringType()),
    ("creation_time_utc", StringType()),
    ("item_price", StringType()),
    ("item_quantity", IntegerType()),
    ("item_category", StringType()),
    ("is_loyalty", BooleanType()),
)

# Landed copies carry the stamp of the pull that landed them.
BRONZE_ORDER_ITEMS = StructType(SOURCE_ORDER_ITEMS.fields + [StructField("pulled_at", StringType(), True)])

SOURCE_ORDER_ITEM_OPTIONS = _schema(
    ("order_id", LongType()),
    ("lineitem_id", LongType()),
    ("option_group_name", StringType()),
    ("option_name", StringType()),
    ("option_price", DecimalType(10, 2)),
    ("option_quantity", IntegerType()),
)
BRONZE_ORDER_ITEM_OPTIONS = StructType(
    SOURCE_ORDER_ITEM_OPTIONS.fields + [StructField("pulled_at", StringType(), True)]
)

SOURCE_DATE_DIM = _schema(
    ("date_key", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_month", IntegerType()),
    ("week", IntegerType()),
    ("day_name", StringType()),
    ("is_weekend", BooleanType()),
    ("is_holiday", BooleanType()),
)
BRONZE_DATE_DIM = StructType(SOURCE_DATE_DIM.fields + [StructField("pulled_at", StringType(), True)])

EXTRACT_MARKS = _schema(("table_name", StringType()), ("last_watermark", StringType()))
# Append-only log of marks: each run adds a row stamped with its pull stamp.
EXTRACT_MARKS_LOG = _schema(
    ("table_name", StringType()), ("last_watermark", StringType()), ("written_at", StringType())
)

SILVER_ORDER_ITEMS = _schema(
    ("user_id", StringType()),
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("restaurant_id", StringType()),
    ("creation_time_utc", TimestampType()),
    ("order_date", DateType()),
    ("item_price", DecimalType(10, 2)),
    ("item_quantity", IntegerType()),
    ("item_category", StringType()),
    ("is_loyalty", BooleanType()),
    ("line_revenue", DecimalType(21, 2)),
    ("pulled_at", StringType()),
)

SILVER_ORDER_ITEM_OPTIONS = _schema(
    ("order_id", StringType()),
    ("lineitem_id", StringType()),
    ("option_group_name", StringType()),
    ("option_name", StringType()),
    ("option_price", DecimalType(10, 2)),
    ("option_quantity", IntegerType()),
    ("pulled_at", StringType()),
)

CALENDAR_COLUMNS = ["year", "month", "day_of_month", "week", "day_name", "is_weekend", "is_holiday"]

# Serving tables: declared columns, order and types. Keys are NOT NULL.
SERVING = {
    "customer_clv_daily": _schema(
        ("user_id", StringType()),
        ("snapshot_date", DateType()),
        ("daily_spend", DecimalType(12, 2)),
        ("daily_order_count", IntegerType()),
        ("cumulative_spend", DecimalType(12, 2)),
        ("order_count_to_date", IntegerType()),
        ("avg_order_value", DecimalType(10, 2)),
        ("clv_to_date", DecimalType(12, 2)),
        ("clv_tier", StringType()),
        ("days_since_first_order", IntegerType()),
        ("insert_date", TimestampType()),
    ),
    "customer_rfm_segments": _schema(
        ("user_id", StringType()),
        ("recency_days", IntegerType()),
        ("frequency", IntegerType()),
        ("monetary", DecimalType(12, 2)),
        ("r_score", ShortType()),
        ("f_score", ShortType()),
        ("m_score", ShortType()),
        ("segment", StringType()),
        ("last_order_date", DateType()),
    ),
    "customer_churn_indicators": _schema(
        ("user_id", StringType()),
        ("days_since_last_order", IntegerType()),
        ("avg_inter_order_gap_days", DecimalType(8, 2)),
        ("spend_change_pct", DecimalType(12, 2)),
        ("is_at_risk", BooleanType()),
    ),
    "sales_trends_daily": _schema(
        ("sales_date", DateType()),
        ("restaurant_id", StringType()),
        ("item_category", StringType()),
        ("total_revenue", DecimalType(12, 2)),
        ("order_count", IntegerType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day_of_month", IntegerType()),
        ("week", IntegerType()),
        ("day_name", StringType()),
        ("is_weekend", BooleanType()),
        ("is_holiday", BooleanType()),
    ),
    "loyalty_program_comparison": _schema(
        ("is_loyalty", BooleanType()),
        ("avg_spend", DecimalType(10, 2)),
        ("repeat_orders", IntegerType()),
        ("avg_clv", DecimalType(12, 2)),
        ("customer_count", IntegerType()),
    ),
    "location_performance": _schema(
        ("restaurant_id", StringType()),
        ("total_revenue", DecimalType(12, 2)),
        ("avg_order_value", DecimalType(10, 2)),
        ("orders_per_day", DecimalType(10, 2)),
        ("revenue_rank", IntegerType()),
    ),
    "discount_effectiveness": _schema(
        ("has_discount", BooleanType()),
        ("order_count", IntegerType()),
        ("avg_order_revenue", DecimalType(10, 2)),
        ("total_revenue", DecimalType(14, 2)),
    ),
}

# Columns each serving table declares NOT NULL.
SERVING_REQUIRED = {
    "customer_clv_daily": ["user_id", "snapshot_date"],
    "customer_rfm_segments": ["user_id"],
    "customer_churn_indicators": ["user_id"],
    "sales_trends_daily": ["sales_date"],
    "loyalty_program_comparison": ["is_loyalty"],
    "location_performance": ["restaurant_id"],
    "discount_effectiveness": ["has_discount"],
}
