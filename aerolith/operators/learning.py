"""Trained models: air-quality index classifier, location clusters, PM10 forecast.

Features are built with DataFrame expressions and the models are Spark ML
estimators, so training runs distributed over the partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aerolith.config import POLLUTANTS
from aerolith.functions.time import day_of_unix_seconds
from aerolith.operators.records import explode_items, once_per_record, parsed_records
from aerolith.sinks.tables import write_table
from aerolith.workspace import job_dir

AQI_FEATURES = ("temperature", "pressure", "humidity", "visibility", "wind_speed", "cloudiness",
                "lat", "lon", "month", "hour")


def _stored(examples: DataFrame, name: str) -> DataFrame:
    """The examples as a table of this run, which every training pass reads instead of the raw data."""
    return write_table(examples, job_dir(examples.sparkSession, name, fresh=True))


def aqi_examples(records: DataFrame) -> DataFrame:
    """One labelled example per pollution item: weather and place -> aqi.

    ``holdout`` puts about a fifth of the records aside by a hash of their
    position, so the split is the same on every run and every cluster.
    """
    parsed = once_per_record(parsed_records(records), "env")
    items = explode_items(parsed, "env.pollution.list", "topic", "partition", "offset", "env",
                          pos="item_no", item="item")
    w = F.col("env.weather")
    dt = F.col("item.dt")
    ex = items.select(
        "topic", "partition", "offset", "item_no",
        F.col("item.main.aqi").alias("aqi"),
        w["main"]["temp"].alias("temperature"),
        w["main"]["pressure"].cast("double").alias("pressure"),
        w["main"]["humidity"].cast("double").alias("humidity"),
        w["visibility"].cast("double").alias("visibility"),
        w["wind"]["speed"].alias("wind_speed"),
        w["clouds"]["all"].cast("double").alias("cloudiness"),
        F.col("env.pollution.coord.lat").alias("lat"),
        F.col("env.pollution.coord.lon").alias("lon"),
        F.month(day_of_unix_seconds(dt)).cast("double").alias("month"),
        F.floor(F.pmod(dt, F.lit(86400)) / 3600).cast("double").alias("hour"),
    ).where(F.col("aqi").isNotNull())
    bucket = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(5))
    return ex.withColumn("holdout", bucket == 0)


def aqi_classifier(records: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> DataFrame:
    """Train on the training records and score every held-out item.

    Missing feature values are filled with the training medians. Returns the
    held-out items with their true ``aqi``, the ``prediction`` and
    ``correct``.
    """
    ex = _stored(aqi_examples(records), "aqi-examples")
    feats = list(AQI_FEATURES)
    filled = [f"{c}_f" for c in feats]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                               seed=seed),
    ])
    train = ex.where(~F.col("holdout")).withColumn("label", F.col("aqi").cast("double"))
    model = pipeline.fit(train)
    scored = model.transform(ex.where(F.col("holdout")).withColumn("label", F.col("aqi").cast("double")))
    return scored.select(
        "topic", "partition", "offset", "item_no", "aqi",
        F.col("prediction").cast("int").alias("prediction"),
        (F.col("prediction").cast("int") == F.col("aqi")).alias("correct"),
    )


def location_profiles(obs: DataFrame) -> DataFrame:
    """Mean of every pollutant per exact sampled location."""
    rows = obs.where(F.col("Lat").isNotNull() & F.col("Lon").isNotNull())
    return rows.groupBy("Lat", "Lon").agg(F.count(F.lit(1)).alias("readings"), *[F.avg(p).alias(p) for p in POLLUTANTS])


def profile_clusters(obs: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Cluster locations by their standardised pollutant profile (k-means)."""
    prof = _stored(location_profiles(obs), "location-profiles")
    feats = list(POLLUTANTS)
    filled = [f"{c}_f" for c in feats]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", initSteps=2, maxIter=20, tol=1e-4),
    ])
    model = pipeline.fit(prof)
    return model.transform(prof).select("Lat", "Lon", "readings", F.col("cluster").cast("int").alias("cluster"), *feats)


def daily_country_series(kept: DataFrame) -> DataFrame:
    """Daily PM10 and weather means per country with lagged features."""
    rows = kept.where(F.col("pollution_dt").isNotNull() & F.col("PM10").isNotNull())
    daily = rows.groupBy("country", day_of_unix_seconds("pollution_dt").alias("day")).agg(
        F.avg("PM10").alias("pm10"), F.avg("temperature").alias("temperature"),
        F.avg("wind_speed").alias("wind_speed"), F.avg("humidity").alias("humidity"),
        F.count(F.lit(1)).alias("readings"),
    ).withColumn("d", F.unix_date("day"))
    by_day = Window.partitionBy("country").orderBy("d")
    week = by_day.rangeBetween(-6, 0)
    return daily.select(
        "*",
        F.avg("pm10").over(week).alias("pm10_7d"),
        F.lead("pm10").over(by_day).alias("next_pm10"),
        F.lead("d").over(by_day).alias("next_d"),
    )


FORECAST_FEATURES = ("pm10", "pm10_7d", "temperature", "wind_speed", "humidity")


def forecast_next_day(kept: DataFrame) -> DataFrame:
    """Next-day mean PM10 per country from its recent days and weather.

    A linear model maps today's mean, the trailing 7-day mean and today's
    weather to tomorrow's mean; it is trained on every country-day whose next
    calendar day has readings and applied to each country's latest day.
    """
    series = _stored(daily_country_series(kept), "daily-series")
    feats = list(FORECAST_FEATURES)
    filled = [f"{c}_f" for c in feats]
    train = series.where(F.col("next_d") == F.col("d") + 1).withColumn("label", F.col("next_pm10"))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    model = pipeline.fit(train)
    latest = series.where(F.col("next_d").isNull())
    scored = model.transform(latest)
    return scored.select(
        "country", F.col("day").alias("last_day"), F.date_add("day", 1).alias("forecast_day"),
        F.col("pm10").alias("last_pm10"), F.col("prediction").alias("forecast_pm10"),
    )


def forecast_backtest(kept: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Held-out error of the next-day forecast against persistence.

    Trains on country-days before the last ``holdout_days`` days of the data
    and predicts every later country-day whose next day has readings. Returns
    one row: ``cases``, ``mae`` of the model and ``mae_persistence`` of
    predicting tomorrow's mean with today's.
    """
    series = _stored(daily_country_series(kept), "daily-series").where(F.col("next_d") == F.col("d") + 1).withColumn(
        "label", F.col("next_pm10")
    )
    cutoff = series.select(F.max("d")).scalar() - F.lit(holdout_days)
    feats = list(FORECAST_FEATURES)
    filled = [f"{c}_f" for c in feats]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=feats, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    model = pipeline.fit(series.where(F.col("d") <= cutoff))
    scored = model.transform(series.where(F.col("d") > cutoff))
    return scored.agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.col("pm10") - F.col("label"))).alias("mae_persistence"),
    )
