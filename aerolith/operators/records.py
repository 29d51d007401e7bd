"""Message records: decode, parse, flatten, and record-level reports.

The pipeline from a raw record to observation rows is

    records -> decode key/value -> parse the envelope against a declared schema
            -> distinct by (topic, partition, offset) and what is needed of it
            -> explode pollution items -> 27 flat columns

and runs without Python on the executors. The same functions serve batch
backfills and streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.text import is_json_object, utf8_text
from aerolith.functions.time import floor_unix_seconds
from aerolith.schemas import ENVELOPE_SCHEMA, OBSERVATION_COLUMNS, RECORD_KEY

# Strict parser options: standard JSON only.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                 "mode": "PERMISSIVE"}


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record position (topic, partition, offset).

    A replayed delivery repeats a record at the same position; it counts
    once. A record stored at a position never changes, so replays are
    identical rows and a distinct over the record columns removes them with
    a hash aggregation (no sort of the payloads).
    """
    cols = [c for c in ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
            if c in records.columns]
    return records.select(*cols).distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value bytes to UTF-8 text, keeping the record time."""
    return records.select(
        utf8_text("key").alias("key"),
        F.col("timestamp"),
        utf8_text("value").alias("value"),
    )


def _loose(kind: T.DataType) -> T.DataType:
    """The schema to read first: texts with their JSON type, list elements unread."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _loose(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(T.StringType())
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _typed(value: Column, kind: T.DataType) -> Column:
    """What was read by :func:`_loose`, in its declared type.

    Numbers and objects are no text, and an element that does not fit its list
    is an element without values.
    """
    if isinstance(kind, T.StructType):
        fields = [_typed(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        # Two steps, so that an element is read once and not for each of its fields.
        read = F.transform(value, lambda x: F.from_json(x, _loose(kind.elementType), _JSON_OPTIONS))
        return F.transform(read, lambda x: _typed(x, kind.elementType))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def parse_envelopes(messages: DataFrame, text: str = "value") -> DataFrame:
    """Add ``env``, the typed envelope; NULL unless ``text`` is one JSON object.

    A field whose JSON type does not fit is NULL, the rest is kept.
    """
    loose = F.when(is_json_object(text), F.from_json(text, _loose(ENVELOPE_SCHEMA), _JSON_OPTIONS))
    return messages.withColumn("_loose", loose).withColumn("env", _typed(F.col("_loose"), ENVELOPE_SCHEMA)).drop("_loose")


def parsed_records(records: DataFrame, *cols: Column) -> DataFrame:
    """Records with decoded ``key``, ``value`` text and ``env``, replays included; ``cols`` are added.

    ``env`` is NULL unless the value is a single well-formed JSON object.
    """
    base = records.select(
        *RECORD_KEY,
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        *cols,
    )
    return parse_envelopes(base)


def once_per_record(parsed: DataFrame, *cols: Column | str) -> DataFrame:
    """``cols`` of every parsed record, with its position, time and key; replays count once.

    Only these columns and a hash of the message text are shuffled, never the text.
    """
    return parsed.select(*RECORD_KEY, "timestamp", "key", F.xxhash64("value").alias("_text"), *cols).distinct()


def explode_items(parsed: DataFrame, array_path: str, *cols: str, pos: str = "_pos", item: str = "item") -> DataFrame:
    """One row per element of the array at ``array_path``; none for empty or NULL arrays.

    Written as an outer explode followed by a filter on the generated
    position: an inner explode makes Spark infer a size filter below the
    parse, which would parse every message twice.
    """
    exploded = parsed.select(*cols, F.posexplode_outer(F.col(array_path)).alias(pos, item))
    return exploded.where(F.col(pos).isNotNull())


def _item_columns() -> list[Column]:
    """The 27 columns of one pollution ``item``, in table order."""
    w = F.col("env.weather")
    return [
        F.col("timestamp"),
        F.col("key").alias("country"),
        w["name"].alias("location_name"),
        F.col("env.pollution.coord.lon").alias("Lon"),
        F.col("env.pollution.coord.lat").alias("Lat"),
        F.col("item.components.co").alias("CO"),
        F.col("item.components.no").alias("NO"),
        F.col("item.components.no2").alias("NO2"),
        F.col("item.components.o3").alias("O3"),
        F.col("item.components.so2").alias("SO2"),
        F.col("item.components.pm2_5").alias("PM2_5"),
        F.col("item.components.pm10").alias("PM10"),
        F.col("item.components.nh3").alias("NH3"),
        F.col("item.dt").alias("pollution_dt"),
        w["coord"]["lon"].alias("weather_lon"),
        w["coord"]["lat"].alias("weather_lat"),
        F.get(w["weather"], 0)["description"].alias("weather_description"),
        w["main"]["temp"].alias("temperature"),
        w["main"]["pressure"].alias("pressure"),
        w["main"]["humidity"].alias("humidity"),
        w["visibility"].alias("visibility"),
        w["wind"]["speed"].alias("wind_speed"),
        w["clouds"]["all"].alias("cloudiness"),
        w["sys"]["country"].alias("sys_country"),
        w["sys"]["sunrise"].alias("sunrise"),
        w["sys"]["sunset"].alias("sunset"),
        w["timezone"].alias("timezone"),
    ]


def flatten_envelopes(parsed: DataFrame) -> DataFrame:
    """One observation row per pollution item, 27 columns in table order.

    Messages whose list is empty, missing or NULL give no rows.
    """
    items = explode_items(parsed, "env.pollution.list", "timestamp", "key", "env")
    return items.select(*_item_columns()).select(*OBSERVATION_COLUMNS)


def record_items(records: DataFrame) -> DataFrame:
    """Observation rows with the record they come from, its size and ``item_pos``.

    A record without items has one row, with the ``reason`` and its ``value``;
    the text of other records is left out. Replays count once; they are removed
    after the parse, by a hash of the text, so texts are not shuffled.
    """
    parsed = parsed_records(records, F.octet_length("value").alias("value_bytes"), F.xxhash64("key", "value").alias("_text"))
    items = parsed.select("*", F.posexplode_outer("env.pollution.list").alias("item_pos", "item"))
    reason = _reject_reason()
    return items.select(
        *RECORD_KEY, "_text", "value_bytes", "item_pos", reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"), *_item_columns(),
    ).distinct().drop("_text")


def records_to_observations(records: DataFrame) -> DataFrame:
    """Raw message records to the flat observation table."""
    return flatten_envelopes(once_per_record(parsed_records(records), "env"))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that give no observation row, with the reason.

    ``not_json``: value NULL, empty, not standard JSON or not an object.
    ``no_items``: pollution or its list missing, NULL, not an array or empty.
    """
    return reject_reasons(parsed_records(records)).distinct()


def _reject_reason() -> Column:
    n_items = F.size(F.col("env.pollution.list"))
    return (
        F.when(F.col("env").isNull(), F.lit("not_json"))
        .when(F.col("env.pollution.list").isNull() | (n_items == 0), F.lit("no_items"))
    )


def reject_reasons(parsed: DataFrame) -> DataFrame:
    """Rejected rows of already parsed records (with their position columns)."""
    # The one-row inline keeps the filter on ``reason`` above the parse, so
    # Spark does not push it down and parse every message a second time.
    row = F.struct(F.col("topic"), F.col("partition"), F.col("offset"), F.col("key"), F.col("value"),
                   _reject_reason().alias("reason"))
    return parsed.select(F.inline(F.array(row))).where(F.col("reason").isNotNull())


def replayed_records(records: DataFrame) -> DataFrame:
    """Record positions delivered more than once, with the number of copies.

    Copies of a record are identical, so the key bytes and the record time
    are grouping columns and the aggregation stays hash-based.
    """
    return (
        records.groupBy(*RECORD_KEY, "key", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*RECORD_KEY, utf8_text("key").alias("key"), "timestamp", "copies")
    )


def producer_retries(records: DataFrame) -> DataFrame:
    """Messages sent more than once: equal key and value bytes at new offsets."""
    recs = distinct_records(records.select("topic", "partition", "offset", "key", "value",
                                           "timestamp"))
    return (
        recs.groupBy("key", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("copies") >= 2)
        .select(utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                "copies", "first_ts", "last_ts")
    )


def late_messages(records: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per key: parsed messages, how many arrived late, and the worst lateness."""
    latest_dt = F.array_max(F.transform(F.col("env.pollution.list"), lambda i: i["dt"]))
    lateness = floor_unix_seconds("timestamp") - latest_dt
    # Counting non-NULL values instead of filtering keeps the parse in one
    # projection (a filter would be pushed below it and parse again).
    per_record = once_per_record(parsed_records(records), lateness.alias("lateness_s"))
    out = per_record.groupBy("key").agg(
        F.count("lateness_s").alias("records"),
        F.count_if(F.col("lateness_s") > late_after_s).alias("late"),
        F.max("lateness_s").alias("max_lateness_s"),
    )
    return out.where(F.col("records") > 0)


def partition_key_skew(records: DataFrame) -> DataFrame:
    """Records and value bytes per (partition, key), with each group's share."""
    # Keys that differ only in invalid bytes decode to the same text.
    grouped = records.withColumn("key", utf8_text("key")).groupBy("partition", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    # The table total is a scalar subquery: one extra aggregate, no window
    # that would move every group into one task.
    total = records.select(F.count(F.lit(1))).scalar()
    return grouped.select(
        "partition",
        "key",
        "records",
        "value_bytes",
        (F.col("records") / total).alias("share"),
    )


def items_by_key_and_aqi(records: DataFrame) -> DataFrame:
    """Pollution items per (key, air-quality index)."""
    aqis = F.transform(F.col("env.pollution.list"), lambda i: i["main"]["aqi"]).alias("aqis")
    items = explode_items(once_per_record(parsed_records(records), aqis), "aqis", "key", item="aqi")
    return items.groupBy("key", "aqi").agg(
        F.count(F.lit(1)).alias("items")
    )


def weather_condition_counts(records: DataFrame) -> DataFrame:
    """Every reported weather condition, with record and first-position counts."""
    parsed = once_per_record(parsed_records(records), F.col("env.weather.weather").alias("conditions"))
    conds = explode_items(parsed, "conditions", "topic", "partition", "offset", pos="pos", item="c").select(
        "topic", "partition", "offset", "pos",
        F.col("c.id").alias("condition_id"),
        F.col("c.main").alias("main"),
        F.col("c.description").alias("description"),
    )
    per_record = conds.groupBy("condition_id", "main", "description",
                               "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("pos") == 0).alias("first_n"),
    )
    return per_record.groupBy("condition_id", "main", "description").agg(
        F.sum("n").cast("bigint").alias("conditions"),
        F.count(F.lit(1)).alias("records"),
        F.sum("first_n").cast("bigint").alias("first"),
    )
