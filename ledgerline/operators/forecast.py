"""Forecasts from order history: customers' spend, customers who stay away, and locations' revenue.

The models for customers learn from periods that are already complete: what
was known of customers before a period against what they did in it. The same
figures, taken at the reporting date, then give the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.silver import WALK_IN
from ledgerline.session import materialize

MONEY = "decimal(38,2)"
HISTORY = ["recent", "earlier", "usual"]
HABITS = ["away", "gap", "lateness", "lately", "often"]


def spend_around(silver_items: DataFrame, day: dt.date, days: int) -> DataFrame:
    """Per customer known by ``day``: spend in the last period, the one before, a usual one, and the next one."""
    age, spend = F.datediff(F.lit(day), "order_date"), F.col("line_revenue")

    def between(low: int, high: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(low, high), spend)), F.lit(0)).cast(MONEY)

    all_time = F.coalesce(F.sum(F.when(age >= 0, spend)), F.lit(0)).cast("double")
    return (
        silver_items.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(age).alias("first_age"),
            between(0, days - 1).alias("recent"),
            between(days, 2 * days - 1).alias("earlier"),
            (all_time * days / F.greatest(F.max(age) + 1, F.lit(days))).alias("usual"),
            between(-days, -1).alias("next"),
        )
        .where("first_age >= 0")
        .drop("first_age")
    )


def customer_spend_forecast(silver_items: DataFrame, day: dt.date, days: int = 90) -> DataFrame:
    """Each known customer's spend in the ``days`` up to ``day``, the forecast for the next ones, and what came.

    Only orders up to ``day`` enter the forecast. The shared walk-in account is
    forecast too, but not learned from. Without any complete period to learn
    from, the forecast repeats the last one.
    """
    vector = VectorAssembler(inputCols=HISTORY, outputCol="history")
    known = silver_items.where(F.col("order_date") <= F.lit(day))
    past = spend_around(known, day - dt.timedelta(days=days), days).where(F.col("user_id") != WALK_IN)
    now = spend_around(silver_items, day, days)
    if past.isEmpty():
        forecast = now.withColumn("prediction", F.col("recent").cast("double"))
    else:
        learned = vector.transform(past.withColumn("next", F.col("next").cast("double")))
        forecast = LinearRegression(featuresCol="history", labelCol="next").fit(learned).transform(vector.transform(now))
    return forecast.select(
        "user_id",
        F.col("recent").alias("previous_spend"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted_spend"),
        F.col("next").alias("actual_spend"),
    )


def visits_around(silver_items: DataFrame, ends: list[dt.date], days: int) -> DataFrame:
    """Per ``end`` and customer known by then: order habits up to it, and whether they stay away for the next ``days``."""
    visits = silver_items.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select("user_id", "order_date").distinct()
    near = F.filter(F.array(*map(F.lit, ends)), lambda end: F.col("order_date") <= F.date_add(end, days))
    age = F.datediff("end", "order_date")
    known = (
        visits.withColumn("end", F.explode(near))
        .groupBy("end", "user_id")
        .agg(
            F.min(F.when(age >= 0, age)).alias("last"),
            F.max(age).alias("first"),
            F.count_if(age >= 0).alias("visits"),
            F.count_if(age.between(0, 2 * days - 1)).alias("recent_visits"),
            (F.count_if(age < 0) == 0).alias("has_churned"),
        )
        .where("visits > 0")
    )
    gap = (F.col("first") + days) / F.col("visits")
    return known.select(
        "end",
        "user_id",
        "has_churned",
        F.log1p("last").alias("away"),
        F.log(gap).alias("gap"),
        F.log1p(F.col("last") / gap).alias("lateness"),
        F.log1p("recent_visits").alias("lately"),
        F.log1p("visits").alias("often"),
    )


def churn_forecast(silver_items: DataFrame, day: dt.date, days: int = 45, periods: int = 3) -> DataFrame:
    """How likely each customer known by ``day`` is to order nothing in the next ``days``, and whether they did not.

    The model learns from the last ``periods`` periods complete by ``day``; later
    orders only enter the outcome. Where these periods hold one kind of customer
    only, the forecast is their share, drawn towards one half by two made-up customers.
    """
    ends = [day - dt.timedelta(days=days * back) for back in range(periods + 1)]
    customers = materialize(visits_around(silver_items, ends, days))
    now, past = customers.where(F.col("end") == F.lit(day)), customers.where(F.col("end") < F.lit(day))
    total, churned = past.agg(F.count("*"), F.count_if("has_churned")).first()
    if churned in (0, total):
        probability = F.lit((churned + 1) / (total + 2))
    else:
        vector = VectorAssembler(inputCols=HABITS, outputCol="habits")
        learned = vector.transform(past.withColumn("outcome", F.col("has_churned").cast("double")))
        model = LogisticRegression(featuresCol="habits", labelCol="outcome", regParam=0.001).fit(learned)
        # The model is a handful of numbers: as an expression it needs no vectors, and no functions of the model to be sent to tasks.
        odds = sum((F.col(habit) * weight for habit, weight in zip(HABITS, model.coefficients.tolist())), F.lit(model.intercept))
        probability = 1 / (1 + F.exp(-odds))
    return now.select("user_id", probability.alias("churn_probability"), "has_churned")


def location_sales_forecast(silver_items: DataFrame, day: dt.date, days: int = 28, weeks: int = 8, pull: int = 4) -> DataFrame:
    """Each location's expected revenue on each of the ``days`` after ``day``, beside that of four weeks earlier and the real one.

    The forecast is the mean of the same weekday over the last ``weeks``, drawn
    towards the location's mean day as if that had been seen ``pull`` times. Days
    before a location's first sale do not count; later ones without sales count as 0.
    """
    sales = silver_items.where(F.col("order_date") <= F.lit(day + dt.timedelta(days=days)))
    daily = sales.groupBy("restaurant_id", "order_date").agg(F.coalesce(F.sum("line_revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    start = F.lit(day - dt.timedelta(days=7 * weeks - 1))
    known = F.col("order_date") <= F.lit(day)
    used = F.col("order_date") >= start
    locations = (
        daily.groupBy("restaurant_id")
        .agg(
            F.min("order_date").alias("opened"),
            F.coalesce(F.sum(F.when(known & used, F.col("revenue"))), F.lit(0)).cast("double").alias("recent"),
            # At most one entry per day of the weeks looked at and of the forecast.
            F.map_from_entries(F.collect_list(F.when(used, F.struct("order_date", "revenue")))).alias("by_day"),
        )
        .where(F.col("opened") <= F.lit(day))
        .withColumn("usual", F.col("recent") / (F.datediff(F.lit(day), F.greatest("opened", start)) + 1))
    )
    revenue_on = lambda date: F.coalesce(F.try_element_at("by_day", date), F.lit(0)).cast(MONEY)
    coming = F.sequence(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=days)))
    ahead = F.ceil(F.datediff("sales_date", F.lit(day)) / 7).cast("int")
    same_weekday = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda back: F.date_sub("sales_date", 7 * (ahead + back)))
    seen = F.filter(same_weekday, lambda date: date >= F.col("opened"))
    total = F.aggregate(seen, F.lit(0.0), lambda sum_, date: sum_ + revenue_on(date).cast("double"))
    return locations.withColumn("sales_date", F.explode(coming)).select(
        "sales_date",
        "restaurant_id",
        revenue_on(F.date_sub("sales_date", 28)).alias("earlier_revenue"),
        ((total + pull * F.col("usual")) / (F.size(seen) + pull)).alias("predicted_revenue"),
        revenue_on(F.col("sales_date")).alias("actual_revenue"),
    )
