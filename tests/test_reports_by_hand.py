"""Quality reports, weekly sales, cohorts and promotions on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerline.functions import parse_utc_time
from ledgerline.operators import clv, quality, reports, retention, sales, silver

import rows as R


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_only_unlanded_lines_at_or_below_the_mark_are_lost(spark):
    mark = "2024-01-10 12:00:00.000"
    source = [
        {"lineitem_id": 1, "creation_time_utc": "2024-01-10 12:00:00.000", "user_id": "at"},  # exactly at the mark
        {"lineitem_id": 2, "creation_time_utc": "2024-01-10 12:00:00.001"},  # after it
        {"lineitem_id": 3, "creation_time_utc": R.at("2024-01-02")},  # has landed
        {"lineitem_id": 4, "creation_time_utc": R.at("2024-01-03"), "user_id": "old"},
        {"lineitem_id": 4, "creation_time_utc": R.at("2024-01-04"), "user_id": "new"},
        {"lineitem_id": 5, "creation_time_utc": "N/A"},
    ]
    lost = quality.lost_late_rows(R.items(spark, source).drop("pulled_at"), R.items(spark, [{"lineitem_id": 3}]), parse_utc_time(F.lit(mark)))
    assert sorted((row.lineitem_id, row.creation_time_utc.day, row.user_id) for row in lost.collect()) == [(1, 10, "at"), (4, 4, "new")]


def test_a_row_is_late_from_the_second_day_on(spark):
    days = ["2024-01-09", "2024-01-08", "2024-01-07"]
    landed = R.items(spark, [{"lineitem_id": n, "creation_time_utc": R.at(day), "pulled_at": "20240109T030000"} for n, day in enumerate(days)])
    assert _rows(quality.late_arrivals(landed)) == [("20240109T030000", dt.date(2024, 1, 9), 3, 1)]


def test_repeated_keys_count_rows_and_pulls(spark):
    pulls = [(1, "20240102T030000"), (1, "20240102T030000"), (1, "20240103T030000"), (2, "20240102T030000")]
    landed = R.items(spark, [{"lineitem_id": line, "pulled_at": pull} for line, pull in pulls])
    assert _rows(quality.duplicate_item_keys(landed)) == [(1, 1, 3, 2, "20240102T030000", "20240103T030000")]


def test_options_without_their_line_are_orphans(spark):
    options = silver.silver_order_options(R.options(spark, [{"lineitem_id": 1}, {"lineitem_id": 2}, {"order_id": 2, "lineitem_id": 1}]))
    orphans = quality.orphan_options(options, silver.silver_order_items(R.items(spark, [{"lineitem_id": 1}])))
    assert sorted((row.order_id, row.lineitem_id) for row in orphans.collect()) == [("1", "2"), ("2", "1")]


def test_missing_keys_are_counted_per_column(spark):
    gold = {"a": spark.createDataFrame([(None, 1), (None, 2), (3, None)], "x int, y int"), "b": spark.createDataFrame([], "z int")}
    assert _rows(quality.missing_required_keys(gold, {"a": ["x", "y"], "b": ["z"]})) == [("a", "x", 2), ("a", "y", 1), ("b", "z", 0)]


def test_reconciliation_notices_one_differing_total(spark):
    table = lambda column, *values: spark.createDataFrame([(D(value),) for value in values], f"{column} decimal(12,2)")
    lines, total = table("line_revenue", "3.00", "4.00"), lambda *values: table("total_revenue", *values)
    check = lambda located: quality.revenue_reconciliation(lines, total("7.00"), total(located), total("5.00", "2.00"), total("8.00")).first()
    assert tuple(check("7.00")) == (D("7.00"),) * 4 + (D("8.00"), True)
    assert not check("7.01").is_consistent


def test_weeks_start_on_monday_and_orders_count_once(spark):
    # 2024-01-07 is a Sunday.
    lines = [("2024-01-07", 1, 1), ("2024-01-08", 2, 1), ("2024-01-14", 2, 2), ("2024-01-14", 3, 1)]
    items = R.items(spark, [{"creation_time_utc": R.at(day), "order_id": order, "lineitem_id": line} for day, order, line in lines] + [{"order_id": 9, "creation_time_utc": None}])
    found = sales.weekly_sales(silver.silver_order_items(items)).collect()
    assert sorted((row.week_start, row.total_revenue, row.order_count) for row in found) == [(dt.date(2024, 1, 1), 10, 1), (dt.date(2024, 1, 8), 30, 2)]


def test_location_figures(spark):
    places = [("a", D("5.00"), D("10.00"), 3), ("b", D("9.00"), D("20.00"), 1), ("c", D("9.00"), D("40.00"), 1), (None, D("8.00"), None, 2)]
    table = spark.createDataFrame(places, "restaurant_id string, total_revenue decimal(12,2), avg_order_value decimal(12,2), revenue_rank int")
    assert tuple(reports.location_kpis(table).first()) == (4, D("9.00"), 20.0)
    assert [row.restaurant_id for row in reports.top_locations(table, n=3).collect()] == ["b", "c", None]


def test_serving_columns_count_from_the_first_dated_order(spark):
    days = [("1", None, "1.00", 1), ("1", dt.date(2024, 1, 5), "9.00", 2), ("1", dt.date(2024, 1, 8), "10.00", 1)]
    daily = spark.createDataFrame([(u, day, D(spend), n) for u, day, spend, n in days], "user_id string, order_date date, daily_spend decimal(38,2), daily_order_count long")
    found = clv.clv_serving_columns(clv.running_clv(daily), F.lit("2024-07-01 03:00:00").cast("timestamp")).where("snapshot_date is not null")
    # (1 + 9) / 3 orders, then (1 + 9 + 10) / 4.
    assert sorted((row.snapshot_date.day, row.avg_order_value, row.days_since_first_order) for row in found.collect()) == [(5, D("3.33"), 0), (8, D("5.00"), 3)]


def test_cohorts_keep_months_without_orders(spark):
    orders = [("1", "2024-01-05"), ("1", "2024-03-01"), ("2", "2024-01-31"), ("2", "2024-04-01"), ("3", "2024-03-02"), (None, "2024-02-01")]
    items = silver.silver_order_items(R.items(spark, [{"user_id": user, "order_id": n, "creation_time_utc": R.at(day)} for n, (user, day) in enumerate(orders)]))
    found = retention.retention_cohorts(items, dt.date(2024, 3, 31)).collect()
    assert sorted((row.cohort_month.month, row.months_since, row.cohort_size, row.active_customers, row.revenue, row.retention) for row in found) == [
        (1, 0, 2, 2, 20, 1), (1, 1, 2, 0, 0, 0), (1, 2, 2, 1, 10, D("0.5")), (3, 0, 1, 1, 10, 1),
    ]
