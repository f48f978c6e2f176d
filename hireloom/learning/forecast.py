"""Forecasting each department's daily applications."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.departments import with_department
from hireloom.functions.numbers import or_zero
from hireloom.session import checkpoint, measure

RECENT_WEEKS = 5
SHARE_HALF_LIFE_DAYS = 21


def forecast_applications(
    jobs: DataFrame, applications: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return ``forecast`` and ``actual`` counts per department and date from ``start``, fitting on earlier dates.

    Department-level daily counts are too noisy to estimate weekly seasonality, so the forecast is
    top-down: the recent company-wide median for the weekday, which is robust to spikes and outages,
    times the department's share of applications, exponentially weighted toward recent dates.
    """
    is_history = F.col("apply_date") < start
    age_days = F.datediff(F.lit(start), "apply_date")
    weight = F.when(
        is_history, F.col("actual") * F.pow(0.5, age_days / SHARE_HALF_LIFE_DAYS)
    )
    daily_counts = checkpoint(
        with_department(
            applications.where(F.col("apply_date") < start + timedelta(horizon_days)),
            jobs,
        )
        .groupBy("department", "apply_date")
        .agg(F.count("*").alias("actual"))
    )
    total_weight = measure(daily_counts, weight=F.sum(weight))["weight"] or 1
    shares = (
        daily_counts.where(is_history)
        .groupBy("department")
        .agg((F.sum(weight) / total_weight).alias("share"))
    )
    company_totals = F.lit(_company_forecast(daily_counts, start, horizon_days))
    return (
        shares.select(
            "department",
            "share",
            F.posexplode(company_totals).alias("day_no", "company_total"),
        )
        .withColumn("apply_date", F.date_add(F.lit(start), "day_no"))
        .join(daily_counts, ["department", "apply_date"], "left")
        .select(
            "department",
            F.col("apply_date").alias("forecast_date"),
            or_zero("actual").alias("actual"),
            (F.col("share") * F.col("company_total")).alias("forecast"),
        )
    )


def _company_forecast(
    daily_counts: DataFrame, start: date, horizon_days: int
) -> list[float]:
    offset = F.datediff("apply_date", F.lit(start))
    totals = dict(
        daily_counts.where(offset.between(-7 * RECENT_WEEKS, -1))
        .groupBy(offset)
        .sum("actual")
        .collect()
    )
    week_lags = range(1, RECENT_WEEKS + 1)
    weekday_medians = [
        median(totals.get(weekday - 7 * lag, 0) for lag in week_lags)
        for weekday in range(7)
    ]
    return [float(weekday_medians[day % 7]) for day in range(horizon_days)]
