"""Segment moves, joining effects and forecasts on a few rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import forecast

ITEMS = "user_id string, order_id string, order_date date, line_revenue decimal(21,2), is_loyalty boolean"


def _items(spark, rows):
    """Silver items from (user, order, day, revenue[, loyalty])."""
    full = [(user, order, day and dt.date.fromisoformat(day), revenue, bool(flag)) for user, order, day, revenue, *flag in rows]
    return spark.createDataFrame([], ITEMS).unionByName(
        spark.createDataFrame(full, ITEMS.replace("decimal(21,2)", "int")).withColumn("line_revenue", F.col("line_revenue").cast("decimal(21,2)"))
    )


def test_churn_forecast_learns_from_complete_periods_only(spark):
    start, day = dt.date(2023, 6, 1), dt.date(2024, 3, 31)
    # Regular customers order every week until the end, the others stopped after a few.
    regular = [(f"r{user}", "o", str(start + dt.timedelta(days=7 * week + user % 7)), 1) for user in range(20) for week in range(43)]
    stopped = [(f"s{user}", "o", str(start + dt.timedelta(days=9 * user + 7 * week)), 1) for user in range(20) for week in range(4)]
    late = [("r1", "o", "2024-04-03", 1), ("unknown", "o", "2024-04-03", 1), ("r2", "o", "2024-05-16", 1)]
    plain = {r.user_id: r for r in forecast.churn_forecast(_items(spark, regular + stopped), day).collect()}
    more = {r.user_id: r for r in forecast.churn_forecast(_items(spark, regular + stopped + late), day).collect()}
    assert plain.keys() == more.keys() and len(plain) == 40
    assert all(abs(plain[user].churn_probability - more[user].churn_probability) < 1e-6 for user in plain)
    assert max(plain[f"r{n}"].churn_probability for n in range(20)) < min(plain[f"s{n}"].churn_probability for n in range(20))
    assert [user for user, row in more.items() if not row.has_churned] == ["r1"]


def test_churn_forecast_is_made_of_built_in_expressions(spark):
    start = dt.date(2023, 6, 1)
    rows = [(f"{user}", "o", str(start + dt.timedelta(days=7 * week)), 1) for user in range(10) for week in range(4 * user + 4)]
    found = forecast.churn_forecast(_items(spark, rows), dt.date(2024, 3, 31))
    plan = found._jdf.queryExecution().toString()
    assert "UDF" not in plan and "exp(" in plan.lower()
    assert all(0 < row.churn_probability < 1 for row in found.collect())


def test_churn_forecast_without_a_complete_period(spark):
    found = forecast.churn_forecast(_items(spark, [("1", "a", "2024-03-30", 1)]), dt.date(2024, 3, 31)).collect()
    assert list(map(tuple, found)) == [("1", 0.5, True)]


def test_sales_forecast_repeats_a_steady_week(spark):
    day = dt.date(2024, 3, 31)
    days = [day - dt.timedelta(days=back) for back in range(56)]
    rows = [(d, "001", 70 if d.weekday() == 5 else 0) for d in days] + [(day, None, 12), (dt.date(2024, 4, 6), "001", 50), (dt.date(2024, 4, 6), "002", 50)]
    items = spark.createDataFrame(rows, "order_date date, restaurant_id string, line_revenue int").withColumn("line_revenue", F.col("line_revenue").cast("decimal(21,2)"))
    found = {(r.restaurant_id, r.sales_date): r for r in forecast.location_sales_forecast(items, day).collect()}
    assert len(found) == 2 * 28 and {place for place, _ in found} == {"001", None}
    saturday, sunday = found["001", dt.date(2024, 4, 6)], found["001", dt.date(2024, 4, 7)]
    # Eight Saturdays at 70 and four usual days at 10.
    assert (saturday.earlier_revenue, round(saturday.predicted_revenue, 6), saturday.actual_revenue) == (70, 50, 50)
    assert round(sunday.predicted_revenue, 6) == round(40 / 12, 6)
    # A location that opened on the last day has one day to go by.
    assert found[None, dt.date(2024, 4, 1)].predicted_revenue == 12
