"""Quality and time-series jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from aerolith.operators import state
from aerolith.sources.tables import read_table
TIMESERIES = [
    "daily_country_pm10", "monthly_country_pollutants", "rolling_7day_country_pm10", "pm10_exceedance_days",
    "pm10_trend_by_country", "day_night_pm10", "hour_of_day_profile", "country_month_rank_change",
    "latest_reading_per_location",
]


def test_latest_state_ignores_batch_split(spark, odd_dir):
    obs = read_table(spark, odd_dir, "air_observations")
    whole = state.latest_per_location(obs)
    first, second = obs.randomSplit([0.5, 0.5], seed=7)
    merged = state.merge_latest(state.latest_per_location(second), first)
    assert whole.exceptAll(merged).count() == 0 and merged.exceptAll(whole).count() == 0
