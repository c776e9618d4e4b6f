"""Small landed tables built in the tests. All ids, prices and times are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources import schemas


def items(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Landed item rows; unspecified columns get plain defaults."""
    defaults = {
        "user_id": "1",
        "order_id": 1,
        "lineitem_id": 1,
        "restaurant_id": "001",
        "creation_time_utc": "2024-01-01 12:00:00.000",
        "item_price": "10.00",
        "item_quantity": 1,
        "item_category": "Entrees",
        "is_loyalty": False,
        "pulled_at": "20240102T030000",
    }
    names = schemas.BRONZE_ORDER_ITEMS.fieldNames()
    data = [tuple({**defaults, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.BRONZE_ORDER_ITEMS)


def options(spark: SparkSession, rows: list[dict]) -> DataFrame:
    from decimal import Decimal

    defaults = {
        "order_id": 1,
        "lineitem_id": 1,
        "option_group_name": "Add-ons",
        "option_name": "cheese",
        "option_price": Decimal("1.00"),
        "option_quantity": 1,
        "pulled_at": "20240630T030000",
    }
    names = schemas.BRONZE_ORDER_ITEM_OPTIONS.fieldNames()
    data = []
    for r in rows:
        full = {**defaults, **r}
        if isinstance(full["option_price"], str):
            full["option_price"] = Decimal(full["option_price"])
        data.append(tuple(full[n] for n in names))
    return spark.createDataFrame(data, schemas.BRONZE_ORDER_ITEM_OPTIONS)


def at(day: str, time: str = "12:00:00.000") -> str:
    return f"{day} {time}"
