"""Plans that shuffle order lines once, and sort nothing before they do. All rows are made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerline.operators import clv, silver
from ledgerline.plans import jobs
from ledgerline.plans.lake import Lake, Landed
from ledgerline.sources import versions
from rows import items, options


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _landed(spark):
    return items(spark, [{"lineitem_id": n} for n in (1, 2, 2)]), options(spark, [{"lineitem_id": n, "option_price": "-1.00"} for n in (1, 3)])


def test_versions_are_not_sorted_before_the_shuffle(spark):
    landed_items, landed_options = _landed(spark)
    for table in (silver.silver_order_items(landed_items), silver.silver_order_options(landed_options)):
        below = _plan(table).split("Exchange hashpartitioning", 1)[1]
        assert "- Sort [" not in below and "WindowGroupLimit" not in below


def test_line_totals_keep_orders_together(spark):
    """Options join and a day's orders are counted without another shuffle of the lines."""
    lines = clv.line_total_revenue(silver.silver_order_items(_landed(spark)[0]), clv.option_revenue_per_line(silver.silver_order_options(_landed(spark)[1])))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(clv.customer_daily_spend(lines)))
    assert sorted(re.sub(r"#\d+", "", key) for key in keys) == ["order_id", "order_id", "user_id, order_date"]


def test_silver_is_written_with_its_derived_columns(spark, tmp_path):
    items(spark, [{"creation_time_utc": "1969-12-31 23:59:59.999", "item_quantity": 3}]).write.parquet(f"{tmp_path}/order_items.parquet")
    lake = Lake(f"{tmp_path}/lake")
    row = jobs.build_silver_items(spark, Landed(spark, str(tmp_path), lake), lake).first()
    assert (str(row.order_date), row.line_revenue) == ("1969-12-31", 30)
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zstd.parquet").load(lake.silver("order_items")).count() == 1


def test_states_after_several_pulls_share_one_shuffle(spark, tmp_path):
    """Corrected, late and unchanged lines are current in the right states."""
    landed = [
        [{"lineitem_id": 1}, {"lineitem_id": 2, "item_price": "3.00"}],
        [{"lineitem_id": 2, "item_price": "2.00", "pulled_at": "20240103T030000"}],
        [{"lineitem_id": 3, "pulled_at": "20240104T030000"}, {"lineitem_id": 2, "item_price": "9.00", "pulled_at": "20240101T030000"}],
    ]
    for number, rows in enumerate(landed):
        items(spark, rows).write.parquet(f"{tmp_path}/{number}")
    states = silver.order_items_after_each([spark.read.parquet(f"{tmp_path}/{number}") for number in range(3)])
    together = states[0].withColumn("state", F.lit(0))
    for number in (1, 2):
        together = together.unionByName(states[number].withColumn("state", F.lit(number)))
    found = sorted((row.state, row.lineitem_id, int(row.line_revenue)) for row in together.collect())
    assert found == [(0, "1", 10), (0, "2", 3), (1, "1", 10), (1, "2", 2), (2, "1", 10), (2, "2", 2), (2, "3", 10)]
    final = _plan(together).split("Initial Plan")[0]
    assert len(re.findall(r"- Exchange hashpartitioning\(order_id", final)) == 1


def test_tables_are_written_from_narrow_shuffles(spark, tmp_path, monkeypatch):
    """Ids that landed as numbers become text, and partition columns are made, after the last shuffle."""
    landed_items, landed_options = _landed(spark)
    landed_items.write.parquet(f"{tmp_path}/order_items.parquet")
    landed_options.write.parquet(f"{tmp_path}/order_item_options.parquet")
    lake, plans, write = Lake(f"{tmp_path}/lake"), [], versions.replace_table
    monkeypatch.setattr(versions, "replace_table", lambda df, *args, **named: plans.append(_plan(df)) or write(df, *args, **named))
    landed = Landed(spark, str(tmp_path), lake)
    lines, choices = jobs.build_silver_items(spark, landed, lake), jobs.build_silver_options(spark, landed, lake)
    assert sorted((row.order_id, row.lineitem_id) for row in lines.collect()) == [("1", "1"), ("1", "2")]
    assert sorted((row.order_id, row.lineitem_id) for row in choices.collect()) == [("1", "1"), ("1", "3")]
    for plan in plans:
        above, below = plan.split("Exchange ", 1)
        assert "cast(lineitem_id" in above and "cast(lineitem_id" not in below
        assert "location_key" not in below and "order_month" not in below
