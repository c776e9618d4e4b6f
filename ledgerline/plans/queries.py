"""Named queries over a folder of landed tables.

Each function takes a Spark session and the folder holding the landed tables
(``order_items.parquet``, ``order_item_options.parquet``, ...) and returns a
DataFrame. Report and metric queries are lazy plans over the landed data.
Job queries (Silver and Gold builds, landing, publishing) run the job in a
fresh lake under the session's checkpoint folder and return what they wrote,
read back.

The parameters below are the defaults a daily run uses for the data as of the
end of June 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import (
    churn,
    clv,
    forecast,
    quality,
    reports,
    retention,
    sales,
    silver,
)
from ledgerline.functions import parse_utc_time, utc_instant
from ledgerline.plans import jobs
from ledgerline.plans.lake import Lake, Landed, read_silver_items
from ledgerline.session import materialize
from ledgerline.sources import schemas
from ledgerline.sources.tables import SourceTables, read_landed

# Reporting date for recency, churn and the serving load.
AS_OF = dt.date(2024, 6, 30)
# Stamp and UTC time of the run that lands the next pull and loads serving tables.
RUN_STAMP = "20240701T030000"
RUN_TIME = "2024-07-01 03:00:00"
# Stamp of the run one day later.
NEXT_RUN_STAMP = "20240702T030000"
NEXT_RUN_TIME = "2024-07-02 03:00:00"
# The last publish saw only pulls with stamps before this one.
LAST_PUBLISH = "20240630"
# Day at whose end spend is forecast.
FORECAST_DAY = dt.date(2024, 3, 31)
# Days at whose end churn and the locations' sales are forecast.
CHURN_FORECAST_DAY = dt.date(2024, 5, 15)
SALES_FORECAST_DAY = dt.date(2024, 5, 31)
# Month ends at which segments are compared, each with the one before.
MONTH_ENDS = [dt.date(2023 + month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in range(6, 19)]
# Customers whose CLV history is charted.
CLV_HISTORY_USERS = ["0", "1000000001", "1000000002"]
# Categories chosen in the sales page filter.
CHOSEN_CATEGORIES = ["Entrees", "Drinks"]
# Days the serving CLV table is republished for.
PUBLISH_DAYS = [dt.date(2024, 6, 20) + dt.timedelta(days=i) for i in range(10)]


# Shared building blocks ---------------------------------------------------

def _silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_order_items(SourceTables(spark, data_dir).order_items())


def _silver_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_order_options(SourceTables(spark, data_dir).order_item_options())


def _line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    options = clv.option_revenue_per_line(_silver_options(spark, data_dir))
    return clv.line_total_revenue(_silver_items(spark, data_dir), options)


def _running(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.running_clv(clv.customer_daily_spend(_line_totals(spark, data_dir)))


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.latest_clv(_running(spark, data_dir))


def _churn(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return churn.customer_churn_indicators(_silver_items(spark, data_dir), as_of)


def _gaps(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return churn.order_gaps(_silver_items(spark, data_dir), as_of)


def _daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(_silver_items(spark, data_dir))


def _sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = sales.current_calendar(SourceTables(spark, data_dir).date_dim())
    return sales.sales_trends_daily(_daily_sales(spark, data_dir), calendar)


def _silver_lake(spark: SparkSession, data_dir: str, label: str) -> tuple[Lake, Landed]:
    lake = Lake.fresh(spark, label)
    landed = Landed(spark, data_dir, lake)
    jobs.build_silver_items(spark, landed, lake)
    jobs.build_silver_options(spark, landed, lake)
    return lake, landed


# CLV ------------------------------------------------------------------------

def option_revenue_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.option_revenue_per_line(_silver_options(spark, data_dir))


def line_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _line_totals(spark, data_dir)


def customer_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.customer_daily_spend(_line_totals(spark, data_dir))


def running_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _running(spark, data_dir)


def latest_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def clv_cutoffs_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_cutoffs_exact(_latest(spark, data_dir))


def clv_cutoffs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_cutoffs_approx(_latest(spark, data_dir))


def customer_clv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CLV job: builds Silver, writes the Gold CLV table by snapshot day, returns it."""
    lake, _ = _silver_lake(spark, data_dir, "customer_clv_daily")
    return jobs.clv_job(spark, lake)


def clv_serving_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_serving_columns(_running(spark, data_dir), utc_instant(RUN_TIME))


def clv_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_history(_running(spark, data_dir), CLV_HISTORY_USERS)


def clv_decreases(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_decreases(_running(spark, data_dir))


# RFM ------------------------------------------------------------------------


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RFM job: builds Silver, writes the Gold RFM table, returns it."""
    lake, _ = _silver_lake(spark, data_dir, "customer_rfm_segments")
    return jobs.rfm_job(spark, lake, AS_OF)


# Churn ----------------------------------------------------------------------

def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gaps(spark, data_dir)


def order_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.order_gap_trend(_gaps(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.retention_cohorts(_silver_items(spark, data_dir), AS_OF)


def order_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.order_cadence(_gaps(spark, data_dir))


def period_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.period_spend(_gaps(spark, data_dir), AS_OF)


def spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.spend_change(churn.period_spend(_gaps(spark, data_dir), AS_OF))


def customer_churn_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn job: builds Silver, writes the Gold churn table, returns it."""
    lake, _ = _silver_lake(spark, data_dir, "customer_churn_indicators")
    return jobs.churn_job(spark, lake, AS_OF)


def churn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_kpis(_churn(spark, data_dir))


def inactivity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inactivity_histogram(_churn(spark, data_dir))


def at_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.at_risk_customers(_churn(spark, data_dir))


def clv_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiers before and after two consecutive runs, each of which lands another pull of items.

    The customers' values before and after the runs are written together, so that the order
    lines and their options are shuffled once for all three.
    """
    tables = SourceTables(spark, data_dir)
    options = materialize(clv.option_revenue_per_line(_silver_options(spark, data_dir)))
    stamps = [RUN_STAMP, NEXT_RUN_STAMP]
    new = [pull.withColumn("pulled_at", F.lit(stamp)) for stamp, pull in zip(stamps, (tables.order_items_incoming(), tables.order_items_next()))]
    values = []
    for run, items in enumerate(silver.order_items_after_each([tables.order_items(), *new])):
        lines = clv.line_total_revenue(items, options)
        values.append(clv.latest_clv(clv.running_clv(clv.customer_daily_spend(lines))).withColumn("run", F.lit(run)))
    written = materialize(values[0].unionByName(values[1]).unionByName(values[2]))
    latest = [written.where(F.col("run") == run).drop("run") for run in range(len(values))]
    cutoffs = [materialize(clv.clv_cutoffs_exact(one)) for one in latest]
    runs = [
        clv.tier_changes(latest[run], cutoffs[run - 1], cutoffs[run]).select(F.lit(stamp).alias("run_stamp"), "*")
        for run, stamp in enumerate(stamps, 1)
    ]
    return runs[0].unionByName(runs[1])


# Customer view ---------------------------------------------------------------


def customer_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's expected spend over the next 90 days, beside what they then spent."""
    used = ["user_id", "order_date", "line_revenue"]
    return forecast.customer_spend_forecast(materialize(_silver_items(spark, data_dir).select(*used)), FORECAST_DAY)


def churn_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to stay away for the next 45 days, beside whether they did."""
    return forecast.churn_forecast(_silver_items(spark, data_dir), CHURN_FORECAST_DAY)


def location_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's expected revenue per day over the next four weeks, beside the real one."""
    return forecast.location_sales_forecast(_silver_items(spark, data_dir), SALES_FORECAST_DAY)


# Sales ----------------------------------------------------------------------

def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_sales(spark, data_dir)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.weekly_sales(_silver_items(spark, data_dir))


def sales_trends_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales job: builds Silver, writes the Gold sales table by year and month, returns it."""
    lake, landed = _silver_lake(spark, data_dir, "sales_trends_daily")
    return jobs.sales_job(spark, lake, landed)


def sales_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_categories(_sales_trends(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.filter_categories(_sales_trends(spark, data_dir), CHOSEN_CATEGORIES)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(_sales_trends(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(_sales_trends(spark, data_dir))


def weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_revenue(_sales_trends(spark, data_dir))


# Loyalty --------------------------------------------------------------------


def loyalty_program_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loyalty job: runs the CLV job first, then writes the Gold loyalty table."""
    lake, _ = _silver_lake(spark, data_dir, "loyalty_program_comparison")
    jobs.clv_job(spark, lake)
    return jobs.loyalty_job(spark, lake)


# Location -------------------------------------------------------------------


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location job: builds Silver, writes the Gold location table, returns it."""
    lake, _ = _silver_lake(spark, data_dir, "location_performance")
    return jobs.location_job(spark, lake)


# Discount -------------------------------------------------------------------


def discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discount job: builds Silver, writes the Gold discount table, returns it."""
    lake, _ = _silver_lake(spark, data_dir, "discount_effectiveness")
    return jobs.discount_job(spark, lake)


# Silver, landing and quality -------------------------------------------------

def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the Silver item table (partitioned by location) and returns it read back."""
    lake = Lake.fresh(spark, "silver_order_items")
    return jobs.build_silver_items(spark, Landed(spark, data_dir, lake), lake)


def silver_order_options(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.fresh(spark, "silver_order_options")
    return jobs.build_silver_options(spark, Landed(spark, data_dir, lake), lake)


def merge_incoming_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the source's newest item rows into Silver (twice, to show it is idempotent)."""
    lake = Lake.fresh(spark, "merge_incoming_into_silver")
    landed = Landed(spark, data_dir, lake)
    jobs.build_silver_items(spark, landed, lake)
    incoming = SourceTables(spark, data_dir).order_items_incoming().withColumn("pulled_at", F.lit(RUN_STAMP))
    typed = silver.type_order_items(incoming)
    jobs.upsert_silver_items(spark, lake, typed)
    jobs.upsert_silver_items(spark, lake, typed)
    return read_silver_items(spark, lake.silver("order_items"))


def invalid_item_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_item_values(SourceTables(spark, data_dir).order_items())


def duplicate_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_item_keys(SourceTables(spark, data_dir).order_items())


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(SourceTables(spark, data_dir).order_items())


def orphan_options(spark: SparkSession, data_dir: str) -> DataFrame:
    # Cleaning keeps every line, so the landed keys are the current ones.
    landed_lines = SourceTables(spark, data_dir).order_items().select("order_id", "lineitem_id").distinct()
    return quality.orphan_options(_silver_options(spark, data_dir), landed_lines)


# Publishing -----------------------------------------------------------------

def publish_clv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the CLV job, publishes the chosen days twice, returns those days of the serving table."""
    lake, _ = _silver_lake(spark, data_dir, "publish_clv_snapshot")
    jobs.clv_job(spark, lake)
    jobs.publish_clv_snapshot(spark, lake, PUBLISH_DAYS, RUN_TIME)
    jobs.publish_clv_snapshot(spark, lake, PUBLISH_DAYS, RUN_TIME)
    chosen = [F.lit(str(d)).cast("date") for d in PUBLISH_DAYS]
    return jobs.read_serving(spark, lake, "customer_clv_daily").where(F.col("snapshot_date").isin(chosen))


def republish_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes CLV as of the last publish, then again from all pulls; returns the days that changed in between."""
    lake = Lake.fresh(spark, "republish_changed_days")
    views = [Landed(spark, data_dir, lake, before=LAST_PUBLISH), Landed(spark, data_dir, lake)]
    landed = views[1].order_items()
    published = F.coalesce(F.col("pulled_at") < LAST_PUBLISH, F.lit(False))
    values = []
    # The running values of both states are written together, so that the order lines are shuffled once.
    for run, items in enumerate(silver.order_items_after_each([landed.where(published), landed.where(~published)])):
        options = silver.silver_order_options(views[run].order_item_options())
        values.append(jobs.running_clv_from_silver(items, options).withColumn("run", F.lit(run)))
    written = materialize(values[0].unionByName(values[1]))
    for run in range(len(values)):
        jobs.write_tagged_clv(spark, lake, written.where(F.col("run") == run).drop("run"))
        changed = jobs.republish_changed_days(spark, lake, RUN_TIME)
    return changed


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds Silver and the six other Gold tables, reloads their serving tables, returns row counts and columns."""
    lake, landed = _silver_lake(spark, data_dir, "refresh_serving_tables")
    jobs.clv_job(spark, lake)
    jobs.rfm_job(spark, lake, AS_OF)
    jobs.churn_job(spark, lake, AS_OF)
    jobs.sales_job(spark, lake, landed)
    jobs.loyalty_job(spark, lake)
    jobs.location_job(spark, lake)
    jobs.discount_job(spark, lake)
    return jobs.refresh_serving_tables(spark, lake)
