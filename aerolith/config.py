"""Default parameters of the analyses.

These values define what the published analyses compute; every operator takes
them as overridable arguments.
"""

from __future__ import annotations

from dataclasses import dataclass

# Country keys left out of every analysis, compared exactly (case-sensitive).
EXCLUDED_COUNTRY_CODES: tuple[str, ...] = ("DZ", "IQ", "TN")

# Message key used when a weather reply carries no country.
NO_COUNTRY = "no country"


@dataclass(frozen=True)
class Box:
    """A latitude/longitude rectangle in degrees."""

    south: float
    north: float
    west: float
    east: float

    @property
    def mid_lat(self) -> float:
        return (self.north - self.south) / 2 + self.south

    @property
    def mid_lon(self) -> float:
        return (self.east - self.west) / 2 + self.west


# The sampling box over Europe.
EUROPE_BOX = Box(
    south=36.11895420075611,
    north=67.09803998799359,
    west=-5.557125374268824,
    east=41.40564145542043,
)

# Weather factors and pollutants that are correlated: each weather factor
# with each of the six pollutants, plus temperature with O3 (37 pairs).
WEATHER_FACTORS: tuple[str, ...] = (
    "temperature", "pressure", "humidity", "visibility", "wind_speed", "cloudiness",
)
CORRELATED_POLLUTANTS: tuple[str, ...] = ("PM10", "CO", "NO", "NO2", "SO2", "PM2_5")
CORRELATION_PAIRS: tuple[tuple[str, str], ...] = tuple(
    (w, p) for w in WEATHER_FACTORS for p in CORRELATED_POLLUTANTS
) + (("temperature", "O3"),)

# All pollutant columns of the observation table, in table order.
POLLUTANTS: tuple[str, ...] = ("CO", "NO", "NO2", "O3", "SO2", "PM2_5", "PM10", "NH3")

# Half-width in degrees of the box that matches readings to a capital.
CAPITAL_RADIUS = 0.1

# Decimal places of a map cell and of published means.
CELL_DIGITS = 1
MEAN_DIGITS = 1

# Rows kept by the ranking reports.
TOP_K = 10

# Time zone in which sweep start times are shown.
SWEEP_TIME_ZONE = "Europe/Warsaw"

# Mean sphere radius used for great-circle distances, in km.
EARTH_RADIUS_KM = 6371.0088

# Names of the four published result tables.
RESULT_TABLES: tuple[str, ...] = (
    "HighPollution", "Correlation", "CapitalPollution", "Distribution",
)
