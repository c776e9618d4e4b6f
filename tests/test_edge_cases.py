"""Hand-built cases for boundaries and dirty values, one behaviour per test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import churn, clv, reports, sales, silver

import rows as R

D = dt.date


def _silver(spark, item_rows):
    return silver.silver_order_items(R.items(spark, item_rows))


def _running(spark, item_rows, option_rows=()):
    items = _silver(spark, item_rows)
    opts = silver.silver_order_options(R.options(spark, list(option_rows))) if option_rows else None
    if opts is None:
        opts = silver.silver_order_options(R.options(spark, [{"option_quantity": 0}]))
    return clv.running_clv(clv.customer_daily_spend(clv.line_total_revenue(items, clv.option_revenue_per_line(opts))))


def test_bad_price_and_time_become_null_and_row_stays(spark):
    out = _silver(spark, [{"item_price": "x", "creation_time_utc": "31/12/2023 19:02"}]).first()
    assert out.item_price is None and out.creation_time_utc is None and out.order_date is None
    assert out.line_revenue is None


def test_impossible_and_empty_times_are_null(spark):
    got = _silver(
        spark,
        [
            {"lineitem_id": 1, "creation_time_utc": "2024-02-30 12:00:00.000"},
            {"lineitem_id": 2, "creation_time_utc": ""},
            {"lineitem_id": 3, "creation_time_utc": "2024-02-29 23:59:59.999"},
        ],
    ).orderBy("lineitem_id")
    dates = [r.order_date for r in got.collect()]
    assert dates == [None, None, D(2024, 2, 29)]


def test_third_decimal_rounds_half_away_from_zero(spark):
    got = _silver(spark, [{"lineitem_id": 1, "item_price": "4.545"}, {"lineitem_id": 2, "item_price": "-4.545"}])
    prices = sorted(r.item_price for r in got.collect())
    assert prices == [Decimal("-4.55"), Decimal("4.55")]


def test_newer_pull_wins(spark):
    got = _silver(
        spark,
        [
            {"item_price": "10.00", "pulled_at": "20240102T030000"},
            {"item_price": "12.00", "pulled_at": "20240103T030000"},
        ],
    ).collect()
    assert len(got) == 1 and got[0].item_price == Decimal("12.00")


def test_ids_stay_text(spark):
    got = _silver(spark, [{"restaurant_id": "007"}, {"lineitem_id": 2, "restaurant_id": "7 "}]).collect()
    assert sorted(r.restaurant_id for r in got) == ["007", "7 "]
    assert {r.order_id for r in got} == {"1"}


def test_option_quantity_filter_keeps_discounts(spark):
    got = silver.silver_order_options(
        R.options(
            spark,
            [
                {"option_name": "a", "option_quantity": 0},
                {"option_name": "b", "option_quantity": -1},
                {"option_name": "c", "option_quantity": None},
                {"option_name": "d", "option_price": "-2.00", "option_quantity": 1},
            ],
        )
    ).collect()
    assert [(r.option_name, r.option_price) for r in got] == [("d", Decimal("-2.00"))]


def test_options_use_newest_pull_only(spark):
    got = silver.silver_order_options(
        R.options(
            spark,
            [
                {"option_name": "old", "pulled_at": "20231001T030000"},
                {"option_name": "new", "pulled_at": "20240630T030000"},
            ],
        )
    ).collect()
    assert [r.option_name for r in got] == ["new"]


def test_line_revenue_with_options(spark):
    running = _running(
        spark,
        [{"item_price": "10.00", "item_quantity": 2}],
        [
            {"option_name": "x", "option_price": "1.50", "option_quantity": 2},
            {"option_name": "y", "option_price": "-2.00", "option_quantity": 1},
            {"lineitem_id": 99, "option_name": "orphan", "option_price": "5.00"},
        ],
    )
    assert running.first().daily_spend == Decimal("21.00")


def test_running_spend_can_fall_and_is_reported(spark):
    running = _running(
        spark,
        [
            {"order_id": 1, "creation_time_utc": R.at("2024-01-01"), "item_price": "10.00"},
            {"order_id": 2, "creation_time_utc": R.at("2024-01-02"), "item_price": "-2.00"},
        ],
    )
    values = [r.cumulative_spend for r in running.orderBy("snapshot_date").collect()]
    assert values == [Decimal("10.00"), Decimal("8.00")]
    assert clv.clv_decreases(running).count() == 1


def test_running_spend_adds_up_in_date_order(spark):
    # Pulled out of order; two orders share a day and one is a comp.
    days = [("2024-03-09", "8.25"), ("2024-03-01", "19.99"), ("2024-03-09", "-3.00"), ("2024-02-29", "0.01")]
    rows = [{"order_id": n, "creation_time_utc": R.at(day), "item_price": price} for n, (day, price) in enumerate(days)]
    values = [(r.clv_to_date, r.order_count_to_date) for r in _running(spark, rows).orderBy("snapshot_date").collect()]
    assert values == [(Decimal("0.01"), 1), (Decimal("20.00"), 2), (Decimal("25.25"), 4)]


def test_undated_spend_enters_every_dated_row(spark):
    running = _running(
        spark,
        [
            {"order_id": 1, "creation_time_utc": "N/A", "item_price": "5.00"},
            {"order_id": 2, "creation_time_utc": R.at("2024-01-02"), "item_price": "10.00"},
        ],
    )
    got = {r.snapshot_date: r.cumulative_spend for r in running.collect()}
    assert got == {None: Decimal("5.00"), D(2024, 1, 2): Decimal("15.00")}


def _latest(spark, values):
    rows = [(user, D(2024, 1, 1), None if value is None else Decimal(value), 1) for user, value in values.items()]
    return spark.createDataFrame(rows, "user_id string, snapshot_date date, clv_to_date decimal(38,2), order_count_to_date bigint")


def test_tiers_at_and_between_the_cutoffs(spark):
    # Ten known values: the second and the eighth are the cutoffs.
    latest = _latest(spark, {str(n): f"{n}.50" for n in range(1, 11)} | {"none": None})
    tiers = {r.user_id: r.clv_tier for r in clv.with_tiers(latest, clv.clv_cutoffs_exact(latest)).collect()}
    assert [tiers[str(n)] for n in range(1, 11)] == ["Low"] * 2 + ["Medium"] * 5 + ["High"] * 3
    assert tiers["none"] == "Medium"


def test_equal_cutoffs_make_everyone_high(spark):
    latest = _latest(spark, {"a": "7.00", "b": "7.00", "c": "7.00"})
    assert {r.clv_tier for r in clv.with_tiers(latest, clv.clv_cutoffs_exact(latest)).collect()} == {"High"}


def test_customers_without_cutoffs_are_medium_but_not_in_gold(spark):
    latest = _latest(spark, {"a": None, "b": None})
    assert [r.clv_tier for r in clv.with_tiers(latest, clv.clv_cutoffs_exact(latest)).collect()] == ["Medium"] * 2


def test_tier_changes_judge_one_value_twice(spark):
    latest = _latest(spark, {"a": "5.00", "b": "50.00"})
    cutoffs = [spark.createDataFrame([(Decimal(low), Decimal(high))], "p20 decimal(38,2), p80 decimal(38,2)") for low, high in (("5", "40"), ("2", "60"))]
    found = {r.user_id: (r.tier_before, r.tier_after) for r in clv.tier_changes(latest, *cutoffs).collect()}
    assert found == {"a": ("Low", "Medium"), "b": ("High", "Medium")}


def test_values_followed_by_a_line_end_are_not_typed(spark):
    # Made up: a price and a time with a line end behind them.
    row = _silver(spark, [{"item_price": "12.49\n", "creation_time_utc": R.at("2024-01-01") + "\n"}]).first()
    assert row.item_price is None and row.order_date is None


def test_histogram_edge_opens_the_higher_bin(spark):
    churn_rows = spark.createDataFrame([(0,), (33,), (44,)], "days_since_last_order int")
    assert {r.bin for r in reports.inactivity_histogram(churn_rows).collect()} == {1, 31, 40}


def test_single_customer_is_high_and_no_rows_without_customers(spark):
    one = spark.createDataFrame(
        [("1", D(2024, 1, 1), Decimal("5.00"), 1)],
        "user_id string, snapshot_date date, clv_to_date decimal(38,2), order_count_to_date bigint",
    )
    assert clv.with_tiers(one, clv.clv_cutoffs_approx(one)).first().clv_tier == "High"
    empty = one.limit(0)
    assert clv.clv_cutoffs_exact(empty).count() == 0
    assert clv.with_tiers(empty, clv.clv_cutoffs_approx(empty)).count() == 0


def test_null_customer_is_left_out_of_latest(spark):
    running = _running(spark, [{"user_id": None}, {"user_id": "2", "order_id": 2}])
    assert [r.user_id for r in clv.latest_clv(running).collect()] == ["2"]


def test_mean_gap_and_single_day(spark):
    items = _silver(
        spark,
        [
            {"order_id": 1, "lineitem_id": 1, "creation_time_utc": R.at("2024-01-01")},
            {"order_id": 2, "lineitem_id": 2, "creation_time_utc": R.at("2024-01-01")},
            {"order_id": 3, "lineitem_id": 3, "creation_time_utc": R.at("2024-01-02")},
            {"order_id": 4, "lineitem_id": 4, "creation_time_utc": R.at("2024-01-05")},
            {"user_id": "2", "order_id": 5, "lineitem_id": 5, "creation_time_utc": R.at("2024-01-05")},
        ],
    )
    got = {r.user_id: r.avg_inter_order_gap_days for r in churn.order_cadence(churn.order_gaps(items, D(2024, 6, 30))).collect()}
    assert got == {"1": Decimal("2.00"), "2": None}


def test_spend_periods_and_change(spark):
    as_of = D(2024, 6, 30)

    def day(n: int) -> str:
        return (as_of - dt.timedelta(days=n)).isoformat()

    items = _silver(
        spark,
        [
            {"order_id": 1, "lineitem_id": 1, "creation_time_utc": R.at(day(30)), "item_price": "1.00"},
            {"order_id": 2, "lineitem_id": 2, "creation_time_utc": R.at(day(31)), "item_price": "10.00"},
            {"order_id": 3, "lineitem_id": 3, "creation_time_utc": R.at(day(60)), "item_price": "100.00"},
            {"order_id": 4, "lineitem_id": 4, "creation_time_utc": R.at(day(61)), "item_price": "1000.00"},
        ],
    )
    p = churn.spend_change(churn.period_spend(churn.order_gaps(items, as_of), as_of)).first()
    assert (p.recent_spend, p.prior_spend) == (Decimal("1.00"), Decimal("110.00"))
    assert p.spend_change_pct == Decimal("-99.09")


def test_spend_change_needs_prior_spend(spark):
    periods = spark.createDataFrame(
        [("a", Decimal("5.00"), Decimal("0.00")), ("b", Decimal("0.00"), Decimal("50.00"))],
        "user_id string, recent_spend decimal(38,2), prior_spend decimal(38,2)",
    )
    got = {r.user_id: r.spend_change_pct for r in churn.spend_change(periods).collect()}
    assert got == {"a": None, "b": Decimal("-100.00")}


def test_at_risk_after_45_days(spark):
    as_of = D(2024, 6, 30)
    items = _silver(
        spark,
        [
            {"user_id": "45", "creation_time_utc": R.at((as_of - dt.timedelta(days=45)).isoformat())},
            {"user_id": "46", "order_id": 2, "creation_time_utc": R.at((as_of - dt.timedelta(days=46)).isoformat())},
        ],
    )
    got = {r.user_id: r.is_at_risk for r in churn.customer_churn_indicators(items, as_of).collect()}
    assert got == {"45": False, "46": True}


def test_calendar_pulled_twice_and_missing_day(spark):
    cal_schema = "date_key date, year int, month int, day_of_month int, week int, day_name string, is_weekend boolean, is_holiday boolean, pulled_at string"
    cal = spark.createDataFrame(
        [
            (D(2024, 1, 1), 2024, 1, 1, 1, "Monday", False, True, p)
            for p in ("20231001T030000", "20240630T030000")
        ],
        cal_schema,
    )
    items = _silver(
        spark,
        [
            {"order_id": 1, "creation_time_utc": R.at("2024-01-01")},
            {"order_id": 2, "creation_time_utc": R.at("2024-01-02")},
        ],
    )
    trends = sales.sales_trends_daily(sales.daily_sales(items), sales.current_calendar(cal))
    assert trends.count() == 2
    assert reports.monthly_revenue(trends).first().revenue == Decimal("10.00")


def test_histogram_edges(spark):
    churn_rows = spark.createDataFrame([(str(i), d) for i, d in enumerate([0, 10, 40])], "user_id string, days_since_last_order int")
    got = {r.bin: r.customer_count for r in reports.inactivity_histogram(churn_rows).collect()}
    assert got == {1: 1, 11: 1, 40: 1}
    same = spark.createDataFrame([("a", 5), ("b", 5)], "user_id string, days_since_last_order int")
    assert [(r.bin, r.customer_count) for r in reports.inactivity_histogram(same).collect()] == [(1, 2)]


def test_weekend_row_and_daily_means(spark):
    trends = spark.createDataFrame(
        [
            (D(2024, 1, 6), "a", Decimal("10"), True),
            (D(2024, 1, 6), "b", Decimal("30"), True),
            (D(2024, 1, 7), "a", Decimal("20"), True),
        ],
        "sales_date date, item_category string, total_revenue decimal(12,2), is_weekend boolean",
    )
    r = reports.weekend_revenue(trends).first()
    assert (r.day_type, r.avg_row_revenue, r.avg_daily_revenue) == ("Weekend", 20.0, 30.0)


def test_dedupe_leaves_unique_keys(spark):
    running = _running(spark, [{"order_id": 1}, {"order_id": 1}, {"user_id": "2", "order_id": 2, "lineitem_id": 2}])
    keys = running.groupBy("user_id", "snapshot_date").count()
    assert keys.where(F.col("count") > 1).count() == 0 and running.count() == 2


def test_parsing_does_not_depend_on_the_session_time_zone(spark):
    rows = [{"creation_time_utc": "2024-01-01 23:30:00.000"}]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = _silver(spark, rows).selectExpr("order_date", "unix_timestamp(creation_time_utc) AS t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    utc = _silver(spark, rows).selectExpr("order_date", "unix_timestamp(creation_time_utc) AS t").first()
    assert west == utc
    assert utc.order_date == D(2024, 1, 1)
