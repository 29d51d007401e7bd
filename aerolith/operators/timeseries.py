"""Time series of observations by measurement time (UTC days and months)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.config import POLLUTANTS
from aerolith.functions.numeric import exact_mean
from aerolith.functions.time import day_of_unix_seconds, month_of_unix_seconds


def _measured(kept: DataFrame, *required: str) -> DataFrame:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return kept.where(cond)


def daily_means(kept: DataFrame, measure: str = "PM10", digits: int | None = 1) -> DataFrame:
    """Readings and mean of ``measure`` per country and UTC day of measurement."""
    rows = _measured(kept, "pollution_dt").select("country", day_of_unix_seconds("pollution_dt").alias("day"), measure)
    mean = exact_mean(measure, digits) if digits is not None else F.avg(measure)
    return rows.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("readings"), mean.alias(f"avg_{measure}")
    )


def monthly_means(kept: DataFrame, measures: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Readings and unrounded means of every pollutant per country and month."""
    rows = _measured(kept, "pollution_dt").select(
        "country", month_of_unix_seconds("pollution_dt").alias("month"), *measures
    )
    return rows.groupBy("country", "month").agg(
        F.count(F.lit(1)).alias("readings"), *[F.avg(m).alias(m) for m in measures]
    )


def _daily_pm10(kept: DataFrame) -> DataFrame:
    rows = _measured(kept, "pollution_dt", "PM10").select(
        "country", day_of_unix_seconds("pollution_dt").alias("day"), "PM10"
    )
    return rows.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("PM10").alias("s"), F.avg("PM10").alias("mean")
    )


def rolling_mean(kept: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean PM10 per country for each day with readings.

    Days are aggregated first, so the window runs over at most one row per
    country and day; every reading weighs the same.
    """
    daily = _daily_pm10(kept).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("country").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "country", "day",
        F.sum("n").over(w).cast("bigint").alias(f"readings_{days}d"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias(f"avg_PM10_{days}d"),
    )


def exceedance_days(kept: DataFrame, limit: float = 50.0) -> DataFrame:
    """Days with readings, days whose mean PM10 exceeds ``limit``, first such day."""
    daily = _daily_pm10(kept)
    over = F.col("mean") > F.lit(limit)
    return daily.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(over).alias("exceed_days"),
        F.min(F.when(over, F.col("day"))).alias("first_exceed_day"),
    )


def trend(kept: DataFrame) -> DataFrame:
    """Least-squares slope of daily mean PM10 on day number, per country."""
    daily = _daily_pm10(kept).withColumn("x", F.unix_date("day").cast("double"))
    g = daily.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_sxy("mean", "x").alias("sxy"),
        F.regr_sxx("mean", "x").alias("sxx"),
    )
    return g.select("country", "days",
                    F.when(F.col("days") >= 2, F.try_divide("sxy", "sxx")).alias("slope_per_day"))


def day_night(kept: DataFrame) -> DataFrame:
    """PM10 and NO2 means measured between sunrise and sunset versus at night."""
    rows = _measured(kept, "pollution_dt", "sunrise", "sunset")
    daylight = (F.col("sunrise") <= F.col("pollution_dt")) & (F.col("pollution_dt") < F.col("sunset"))
    return rows.select("country", F.when(daylight, "day").otherwise("night").alias("period"), "PM10", "NO2") \
        .groupBy("country", "period").agg(
            F.count(F.lit(1)).alias("readings"), F.avg("PM10").alias("avg_PM10"), F.avg("NO2").alias("avg_NO2")
        )


def hour_of_day(kept: DataFrame) -> DataFrame:
    """PM10, NO2 and O3 means by local hour of measurement."""
    rows = _measured(kept, "pollution_dt", "timezone")
    hour = F.floor(F.pmod(F.col("pollution_dt") + F.col("timezone"), F.lit(86400)) / 3600).cast("int")
    return rows.select(hour.alias("local_hour"), "PM10", "NO2", "O3").groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("PM10").alias("avg_PM10"), F.avg("NO2").alias("avg_NO2"), F.avg("O3").alias("avg_O3"),
    )


def month_rank_change(kept: DataFrame) -> DataFrame:
    """Monthly PM10 rank of each country and its move since the previous month."""
    rows = _measured(kept, "pollution_dt", "PM10").select(
        "country", month_of_unix_seconds("pollution_dt").alias("month"), "PM10"
    )
    monthly = rows.groupBy("month", "country").agg(F.avg("PM10").alias("mean_pm10"))
    ranked = monthly.withColumn(
        "rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("mean_pm10").desc())).cast("int")
    )
    by_country = Window.partitionBy("country").orderBy("month")
    prev_month = F.lag("month").over(by_country)
    prev_rank = F.lag("rank").over(by_country)
    out = ranked.select(
        "month", "country", "mean_pm10", "rank",
        F.when(prev_month == F.add_months("month", -1), prev_rank).alias("prev_rank"),
    )
    return out.withColumn("change", (F.col("prev_rank") - F.col("rank")).cast("int"))
