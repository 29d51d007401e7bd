"""Grid sweeps: planned points, recorded replies, messages and summaries.

A sweep visits every point of a latitude/longitude grid and asks the upstream
service for a pollution and a weather reply (and sometimes a reverse
geocode). Replies are recorded one row per request:
``request_id, sweep_id, endpoint, lat, lon, requested_at, finished_at,
status, body, error``. A point is ``(sweep_id, lat, lon)`` compared exactly;
for each point and endpoint the latest request (largest ``requested_at``,
then ``request_id``) decides, and it succeeds when its status is 200 and its
body is one well-formed JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.config import NO_COUNTRY, SWEEP_TIME_ZONE
from aerolith.functions.text import country_key, has_no_country, is_json_array, is_json_object

POINT = ("sweep_id", "lat", "lon")
POLLUTION = "air_pollution"
WEATHER = "weather"
REVERSE = "reverse"


# ---------------------------------------------------------------- planned grid

def _cells(span: Column, step: Column) -> Column:
    """Grid lines along one axis: ceil(span / step), 0 for a bad step or span."""
    n = F.ceil(span / step)
    ok = step.isNotNull() & (step > 0) & ~F.isnan(step) & n.isNotNull() & (n > 0)
    return F.when(ok, n).otherwise(F.lit(0)).cast("bigint")


def planned_points(sweeps: DataFrame) -> DataFrame:
    """Number of grid points per sweep (``expected_points``)."""
    n_lat = _cells(F.col("north") - F.col("south"), F.col("step"))
    n_lon = _cells(F.col("east") - F.col("west"), F.col("step"))
    return sweeps.select("sweep_id", (n_lat * n_lon).alias("expected_points"))


def grid_points(sweeps: DataFrame) -> DataFrame:
    """Every point of each sweep's grid over [south, north) x [west, east).

    Latitude lines are generated first and spread over the cluster by
    ``(sweep_id, lat_index)`` before each expands into its longitudes, so a
    fine grid is not produced by one task.
    """
    n_lat = _cells(F.col("north") - F.col("south"), F.col("step"))
    n_lon = _cells(F.col("east") - F.col("west"), F.col("step"))
    lines = sweeps.select(
        "sweep_id", "south", "west", "step", n_lon.alias("n_lon"),
        F.explode(F.when(n_lat > 0, F.sequence(F.lit(0).cast("bigint"), n_lat - 1))).alias("lat_index"),
    ).where(F.col("n_lon") > 0)
    lines = lines.repartition("sweep_id", "lat_index")
    pts = lines.select(
        "sweep_id", "south", "west", "step", "lat_index",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_lon") - 1)).alias("lon_index"),
    )
    return pts.select(
        "sweep_id",
        F.col("lat_index").cast("int").alias("lat_index"),
        F.col("lon_index").cast("int").alias("lon_index"),
        (F.col("south") + F.col("lat_index") * F.col("step")).alias("lat"),
        (F.col("west") + F.col("lon_index") * F.col("step")).alias("lon"),
    )


# ---------------------------------------------------------------- recorded replies

def _order() -> list[Column]:
    return [F.col("requested_at"), F.col("request_id")]


def latest_by_point(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """One row per point with the latest pollution and weather request.

    Columns ``p`` and ``w`` are structs (``requested_at, request_id, status,
    ok, error`` and, with ``with_body``, ``body``), NULL when the point has no
    request of that endpoint. ``any_request`` is true for every row; points
    with only other endpoints are included. One shuffle on the point.
    """
    ok = (F.col("status") == 200) & is_json_object(F.col("body"))
    fields = [*_order(), F.col("status"), F.coalesce(ok, F.lit(False)).alias("ok"), F.col("error")]
    if with_body:
        fields.append(F.col("body"))
    req = F.struct(*fields)

    def latest(endpoint: str) -> Column:
        return F.max(F.when(F.col("endpoint") == endpoint, req))

    return responses.groupBy(*POINT).agg(
        latest(POLLUTION).alias("p"),
        latest(WEATHER).alias("w"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("finished_at").alias("last_finished_at"),
    )


def _both_ok() -> Column:
    return F.coalesce(F.col("p.ok"), F.lit(False)) & F.coalesce(F.col("w.ok"), F.lit(False))


def assemble_messages(responses: DataFrame, no_country: str = NO_COUNTRY) -> DataFrame:
    """One keyed message per point whose latest pollution and weather succeed.

    ``value`` is the JSON object ``{"pollution": <body>, "weather": <body>}``
    built from the two reply texts unchanged; ``key`` is the weather reply's
    country (``no_country`` when absent, NULL when JSON null).
    """
    latest = latest_by_point(
        responses.where(F.col("endpoint").isin(POLLUTION, WEATHER)), with_body=True
    ).where(_both_ok())
    value = F.concat(F.lit('{"pollution":'), F.col("p.body"), F.lit(',"weather":'),
                     F.col("w.body"), F.lit("}"))
    return latest.select(*POINT, country_key(F.col("w.body"), no_country).alias("key"),
                         value.alias("value"))


def point_status(responses: DataFrame) -> DataFrame:
    """Per point: latest requests, ``message`` flag and request time span."""
    return latest_by_point(responses).withColumn("message", _both_ok())


def failed_points(responses: DataFrame) -> DataFrame:
    """Points that produced no message: which reply failed, statuses, error."""
    st = point_status(responses).where(~F.col("message"))
    p_bad = ~F.coalesce(F.col("p.ok"), F.lit(False))
    w_bad = ~F.coalesce(F.col("w.ok"), F.lit(False))
    failed = F.when(p_bad & w_bad, "both").when(p_bad, "pollution").otherwise("weather")
    error = F.coalesce(F.when(p_bad, F.col("p.error")), F.when(w_bad, F.col("w.error")))
    return st.select(
        *POINT, failed.alias("failed"),
        F.col("p.status").alias("pollution_status"),
        F.col("w.status").alias("weather_status"),
        error.alias("error"),
    )


def sweep_summary(responses: DataFrame, sweeps: DataFrame, time_zone: str = SWEEP_TIME_ZONE) -> DataFrame:
    """Messages, failed points, start, end and whole minutes of each sweep."""
    per_sweep = point_status(responses).groupBy("sweep_id").agg(
        F.count_if(F.col("message")).alias("messages"),
        F.count_if(~F.col("message")).alias("failures"),
        F.min("first_requested_at").alias("started_at"),
        F.max("last_finished_at").alias("finished_at"),
    )
    out = sweeps.select("sweep_id").join(per_sweep, "sweep_id", "left")
    micros = F.unix_micros("finished_at") - F.unix_micros("started_at")
    local = F.convert_timezone(F.current_timezone(), F.lit(time_zone), F.col("started_at"))
    return out.select(
        "sweep_id",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        "started_at",
        "finished_at",
        F.call_function("div", micros, F.lit(60_000_000)).cast("bigint").alias("minutes"),
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("started_local"),
    )


def latest_sweeps(summary: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently finished sweeps, returned oldest first."""
    recent = summary.where(F.col("finished_at").isNotNull()).orderBy(
        F.col("finished_at").desc(), F.col("sweep_id").desc()
    ).limit(n)
    return recent.orderBy("finished_at", "sweep_id")


def sweep_coverage(responses: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Planned points against requested points and points with a message."""
    per_sweep = point_status(responses).groupBy("sweep_id").agg(
        F.count(F.lit(1)).alias("requested_points"),
        F.count_if(F.col("message")).alias("message_points"),
    )
    out = planned_points(sweeps).join(per_sweep, "sweep_id", "left")
    return out.select(
        "sweep_id", "expected_points",
        F.coalesce("requested_points", F.lit(0)).cast("bigint").alias("requested_points"),
        F.coalesce("message_points", F.lit(0)).cast("bigint").alias("message_points"),
        F.try_divide(F.coalesce("message_points", F.lit(0)).cast("double"),
                     F.col("expected_points").cast("double")).alias("coverage"),
    )


def endpoint_error_rates(responses: DataFrame) -> DataFrame:
    """Requests, successes, HTTP errors and time-outs per sweep and endpoint."""
    g = responses.groupBy("sweep_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200)).alias("http_errors"),
        F.count_if(F.col("status").isNull()).alias("timeouts"),
    )
    return g.withColumn("error_rate", (F.col("requests") - F.col("ok")) / F.col("requests"))


def latency_percentiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 request latency (ms) per endpoint.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most ``1 / accuracy`` of the group size.
    """
    ms = (F.unix_micros("finished_at") - F.unix_micros("requested_at")) / F.lit(1000.0)
    q = F.percentile_approx(ms, [0.5, 0.95, 0.99], accuracy)
    g = responses.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"), q.alias("q"))
    return g.select("endpoint", "requests", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))


def repeated_requests(responses: DataFrame) -> DataFrame:
    """Points requested more than once for the same endpoint within a sweep."""
    order = F.struct(*_order())
    g = responses.groupBy(*POINT, "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min_by("request_id", order).alias("first_request_id"),
        F.max_by("request_id", order).alias("last_request_id"),
        F.count_if(F.col("status") == 200).alias("ok"),
    )
    return g.where(F.col("requests") > 1)


def geocoded_places(responses: DataFrame) -> DataFrame:
    """Place name and country per point from its latest reverse-geocode reply."""
    rev = responses.where(F.col("endpoint") == REVERSE)
    latest = rev.groupBy(*POINT).agg(
        F.max(F.struct(*_order(), F.col("status"), F.col("body"))).alias("r")
    )
    good = latest.where((F.col("r.status") == 200) & is_json_array(F.col("r.body")))
    places = F.from_json(F.col("r.body"), "array<string>")
    first = F.from_json(F.get(places, F.lit(0)), "name variant, country variant, lat variant, lon variant")
    return good.select(
        *POINT,
        (F.size(places) > 0).alias("found"),
        F.try_variant_get(first["name"], "$", "string").alias("name"),
        F.try_variant_get(first["country"], "$", "string").alias("country"),
        F.try_variant_get(first["lat"], "$", "double").alias("place_lat"),
        F.try_variant_get(first["lon"], "$", "double").alias("place_lon"),
    )


def weather_country_keys(responses: DataFrame, no_country: str = NO_COUNTRY) -> DataFrame:
    """Message key of every successful weather reply, repeats included."""
    good = responses.where(
        (F.col("endpoint") == WEATHER) & (F.col("status") == 200) & is_json_object(F.col("body"))
    )
    return good.select(
        "request_id", *POINT,
        country_key(F.col("body"), no_country).alias("key"),
        has_no_country(F.col("body")).alias("absent"),
    )
