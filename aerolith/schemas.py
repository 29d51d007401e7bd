"""Schemas of messages, observations and published results."""

from __future__ import annotations

from pyspark.sql import types as T

_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The message envelope {"pollution": ..., "weather": ...}; every field nullable.
POLLUTION_ITEM = _struct(
    ("main", _struct(("aqi", _I))),
    (
        "components",
        _struct(("co", _D), ("no", _D), ("no2", _D), ("o3", _D),
                ("so2", _D), ("pm2_5", _D), ("pm10", _D), ("nh3", _D)),
    ),
    ("dt", _L),
)
WEATHER_CONDITION = _struct(("id", _I), ("main", _S), ("description", _S), ("icon", _S))
ENVELOPE_SCHEMA = _struct(
    (
        "pollution",
        _struct(("coord", _struct(("lon", _D), ("lat", _D))),
                ("list", T.ArrayType(POLLUTION_ITEM, True))),
    ),
    (
        "weather",
        _struct(
            ("coord", _struct(("lon", _D), ("lat", _D))),
            ("weather", T.ArrayType(WEATHER_CONDITION, True)),
            ("base", _S),
            ("main", _struct(("temp", _D), ("feels_like", _D), ("temp_min", _D),
                             ("temp_max", _D), ("pressure", _I), ("humidity", _I))),
            ("visibility", _I),
            ("wind", _struct(("speed", _D), ("deg", _I))),
            ("clouds", _struct(("all", _I))),
            ("dt", _L),
            ("sys", _struct(("type", _I), ("id", _I), ("country", _S),
                            ("sunrise", _L), ("sunset", _L))),
            ("timezone", _I),
            ("name", _S),
        ),
    ),
)

# The flat observation table: one row per message and pollution item.
OBSERVATION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("timestamp", T.TimestampType()),
    ("country", _S),
    ("location_name", _S),
    ("Lon", _D),
    ("Lat", _D),
    ("CO", _D),
    ("NO", _D),
    ("NO2", _D),
    ("O3", _D),
    ("SO2", _D),
    ("PM2_5", _D),
    ("PM10", _D),
    ("NH3", _D),
    ("pollution_dt", _L),
    ("weather_lon", _D),
    ("weather_lat", _D),
    ("weather_description", _S),
    ("temperature", _D),
    ("pressure", _I),
    ("humidity", _I),
    ("visibility", _I),
    ("wind_speed", _D),
    ("cloudiness", _I),
    ("sys_country", _S),
    ("sunrise", _L),
    ("sunset", _L),
    ("timezone", _I),
)
OBSERVATION_SCHEMA = _struct(*OBSERVATION_FIELDS)
OBSERVATION_COLUMNS: tuple[str, ...] = tuple(n for n, _ in OBSERVATION_FIELDS)

# Raw message records as a stream source delivers them.
RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", _S, True),
    T.StructField("partition", _I, True),
    T.StructField("offset", _L, True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", _I, True),
])
RECORD_KEY = ("topic", "partition", "offset")
