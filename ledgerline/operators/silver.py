"""Silver: typed, deduplicated item lines and option rows.

Landed pulls repeat keys (identical repeats inside a pull, retried pulls with
corrected values, late lines). Silver keeps exactly one current version per
natural key and never drops a row for a bad value: unparsable times and prices
become NULL and stay.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import id_text, parse_price, parse_utc_time, utc_day
from ledgerline.operators.latest import latest_per_key
from ledgerline.sources import schemas

# The account that all customers without one of their own share.
WALK_IN = "0"

ITEM_KEYS = ["order_id", "lineitem_id"]
OPTION_KEYS = ["order_id", "lineitem_id", "option_group_name", "option_name"]
# Rows of one order stay together: they repeat most of each other's values, which
# compresses well, and figures per order then need no further shuffle.
ORDER = ["order_id"]

# Newest pull first; ties go to the latest time, then the highest price,
# quantity and category, then the remaining columns, all with NULLs last.
ITEM_VERSION_COLUMNS = [
    "pulled_at",
    "creation_time_utc",
    "item_price",
    "item_quantity",
    "item_category",
    "user_id",
    "restaurant_id",
    "is_loyalty",
]
# Among repeats of one option key: the highest price, then the highest quantity.
OPTION_VERSION_COLUMNS = ["option_price", "option_quantity"]
_PULL = "__pull"


def same_line(order: str, line: str) -> Column:
    """Join condition: ``order_id`` and ``lineitem_id`` equal the columns of these names on the other side.

    The line is compared as a range, since Spark deals rows out by all columns that are
    compared for equality, and rows of one order are to stay together.
    """
    return (F.col("order_id") == F.col(order)) & F.col("lineitem_id").between(F.col(line), F.col(line))


def _descending(columns: list[str]) -> list:
    return [F.col(c).desc_nulls_last() for c in columns]


def with_text_ids(rows: DataFrame) -> DataFrame:
    """Order and line ids as text, as all cleaned tables have them."""
    return rows.withColumns({name: id_text(name) for name in ITEM_KEYS})


def type_order_items(landed: DataFrame) -> DataFrame:
    """Typed item lines with ``order_date`` and ``line_revenue``; filters nothing."""
    return with_derived(with_text_ids(_parsed(landed)))


def _parsed(landed: DataFrame) -> DataFrame:
    """Typed item lines whose order and line ids are still as they landed."""
    return landed.select(
        F.col("user_id").cast("string").alias("user_id"),
        "order_id",
        "lineitem_id",
        F.col("restaurant_id").cast("string").alias("restaurant_id"),
        parse_utc_time("creation_time_utc").alias("creation_time_utc"),
        parse_price("item_price").alias("item_price"),
        F.col("item_quantity").cast("int").alias("item_quantity"),
        F.col("item_category").cast("string").alias("item_category"),
        F.col("is_loyalty").cast("boolean").alias("is_loyalty"),
        F.col("pulled_at").cast("string").alias("pulled_at"),
    )


def with_derived(parsed: DataFrame) -> DataFrame:
    """Adds ``order_date`` and ``line_revenue``, which follow from an item line's other columns; further columns come last."""
    revenue = (F.col("item_price") * F.col("item_quantity")).cast("decimal(21,2)")
    derived = parsed.withColumns({"order_date": utc_day("creation_time_utc"), "line_revenue": revenue})
    names = schemas.SILVER_ORDER_ITEMS.fieldNames()
    return derived.select(*names, *[name for name in parsed.columns if name not in names])


def current_versions(items: DataFrame) -> DataFrame:
    """One row per order line: its newest version under the item tie rule.

    The derived columns are worked out afterwards. So they are not shuffled, and
    every branch of a plan shuffles the same columns, which Spark then does once.
    """
    return with_derived(_newest(items))


def _newest(items: DataFrame) -> DataFrame:
    own = items.select(*ITEM_KEYS, *ITEM_VERSION_COLUMNS)
    return latest_per_key(own, ITEM_KEYS, _descending(ITEM_VERSION_COLUMNS), ORDER)


def silver_order_items(landed_items: DataFrame) -> DataFrame:
    """The current Silver item table from every landed pull."""
    return current_versions(with_text_ids(_parsed(landed_items)))


def current_landed_items(landed_items: DataFrame) -> DataFrame:
    """The current item lines with their ids as they landed and without derived columns.

    For a table that is written next: ids that landed as numbers take less room in a shuffle
    and are sorted faster than their text. :func:`finished_items` makes Silver rows of them.
    """
    return _newest(_parsed(landed_items))


def finished_items(current: DataFrame) -> DataFrame:
    """Silver rows from those of :func:`current_landed_items`."""
    return with_derived(with_text_ids(current))


def order_items_after_each(pulls: Sequence[DataFrame]) -> list[DataFrame]:
    """The current Silver item table after each of ``pulls``, which land one after the other.

    Rows that have not landed yet are left out only after all rows have been dealt out by
    order. So the tables share one shuffle where they are used in one plan.
    """
    numbered = [with_text_ids(_parsed(pull)).withColumn(_PULL, F.lit(number)) for number, pull in enumerate(pulls)]
    landed = reduce(DataFrame.unionByName, numbered).select(*ITEM_KEYS, *ITEM_VERSION_COLUMNS, _PULL)

    def after(number: int) -> DataFrame:
        here = F.col(_PULL) <= number
        newest = latest_per_key(landed, ITEM_KEYS, [here.desc(), *_descending(ITEM_VERSION_COLUMNS)], ORDER)
        return with_derived(newest.where(here).drop(_PULL))

    return [after(number) for number in range(len(pulls))]


def newest_pull(landed: DataFrame) -> DataFrame:
    """Rows of the newest pull (largest ``pulled_at``) of a fully landed table."""
    newest = landed.select(F.max("pulled_at")).scalar()
    return landed.where(F.col("pulled_at") == newest)


def _parsed_options(landed: DataFrame) -> DataFrame:
    return landed.select(
        "order_id",
        "lineitem_id",
        F.col("option_group_name").cast("string").alias("option_group_name"),
        F.col("option_name").cast("string").alias("option_name"),
        F.col("option_price").cast("decimal(10,2)").alias("option_price"),
        F.col("option_quantity").cast("int").alias("option_quantity"),
        F.col("pulled_at").cast("string").alias("pulled_at"),
    )


def silver_order_options(landed_options: DataFrame) -> DataFrame:
    """The current Silver option table: newest pull, positive quantities, one row per option key.

    Negative prices are discounts and stay. Options whose line is missing from
    the items stay too; revenue joins ignore them.
    """
    return _current_options(with_text_ids(_parsed_options(newest_pull(landed_options))))


def silver_order_options_to_write(landed_options: DataFrame) -> DataFrame:
    """As :func:`silver_order_options`, but ids become text only after the shuffle, as in :func:`current_landed_items`."""
    return with_text_ids(_current_options(_parsed_options(newest_pull(landed_options))))


def _current_options(typed: DataFrame) -> DataFrame:
    valid = typed.where(F.col("option_quantity") > 0)
    return latest_per_key(valid, OPTION_KEYS, _descending(OPTION_VERSION_COLUMNS), ORDER).select(
        *schemas.SILVER_ORDER_ITEM_OPTIONS.fieldNames()
    )
