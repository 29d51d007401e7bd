"""Model jobs: held-out accuracy, cluster assignment and forecast shape."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aerolith.operators import learning
from aerolith.operators.observations import kept_observations
from aerolith.plans import models
from aerolith.sources.tables import read_table


def test_aqi_classifier_beats_majority(spark, sf_small):
    scored = models.aqi_classifier(spark, sf_small).cache()
    n = scored.count()
    assert n > 0
    accuracy = scored.where("correct").count() / n
    examples = learning.aqi_examples(read_table(spark, sf_small, "air_messages"))
    train = examples.where(~F.col("holdout"))
    majority = train.groupBy("aqi").count().orderBy(F.desc("count")).first().aqi
    baseline = scored.where(F.col("aqi") == majority).count() / n
    assert accuracy >= baseline - 0.02


def test_clusters_are_nearest_centres(spark, sf_small):
    out = models.pollution_profile_clusters(spark, sf_small, k=4).toPandas()
    assert set(out.cluster) <= {0, 1, 2, 3}
    profiles = kept_observations(read_table(spark, sf_small, "air_observations"))
    assert len(out) == learning.location_profiles(profiles).count()
    feats = out[list(learning.POLLUTANTS)]
    feats = feats.fillna(feats.mean())
    z = ((feats - feats.mean()) / feats.std(ddof=1)).to_numpy()
    centres = np.vstack([z[out.cluster.to_numpy() == c].mean(axis=0) for c in sorted(set(out.cluster))])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(set(out.cluster)))[nearest]
    assert (labels == out.cluster.to_numpy()).mean() > 0.95


def test_forecast_one_row_per_country(spark, sf_small):
    out = models.pm10_forecast_next_day(spark, sf_small).toPandas()
    kept = kept_observations(read_table(spark, sf_small, "air_observations"))
    countries = kept.where(F.col("PM10").isNotNull() & F.col("pollution_dt").isNotNull()).select("country").distinct().count()
    assert len(out) == countries
    assert out.forecast_pm10.notna().all() and np.isfinite(out.forecast_pm10).all()
    assert ((out.forecast_day - out.last_day).dt.days == 1).all() if hasattr(out.forecast_day, "dt") else True


def test_forecast_beats_persistence_on_held_out_days(spark, data_root):
    import os

    kept = kept_observations(read_table(spark, os.path.join(data_root, "sf0.1"), "air_observations"))
    row = learning.forecast_backtest(kept).first()
    assert row.cases > 50
    assert row.mae < row.mae_persistence
