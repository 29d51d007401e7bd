"""Numeric expressions: exact rounded means, safe ratios, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: ColumnOrName, digits: int = 1) -> Column:
    """Round a double half away from zero at ``digits`` decimals.

    Spark rounds doubles through their shortest decimal form, so 0.25 gives
    0.3 and -0.25 gives -0.3; adding 0.0 turns a negative zero into 0.0.
    """
    return F.round(_col(c), digits) + F.lit(0.0)


_PLACES = 17  # decimal places that exact sums keep


def exact_mean_sql(column: str, digits: int | None = 1) -> str:
    """SQL text of :func:`exact_mean` for a column name."""
    x = f"`{column}`"
    total = f"sum(CASE WHEN NOT isnan({x}) THEN try_cast({x} AS DECIMAL(38, {_PLACES})) END)"
    # The sum in units of its last place: one step for each group, not each row.
    units = f"CAST(replace(CAST({total} AS STRING), '.', '') AS DECIMAL(38, 0))"
    n = f"CAST(count({x}) AS DECIMAL(38, 0))"
    if digits is None:
        value = f"CAST({units} / {n} AS DOUBLE) / {float(10 ** _PLACES)}D"
    else:
        quotient = f"(abs({units}) * {2 * 10 ** digits} + {n} * {10 ** _PLACES}) div ({n} * {2 * 10 ** _PLACES})"
        value = f"signum({units}) * CAST({quotient} AS DOUBLE) / {float(10 ** digits)}D + 0.0D"
    return (
        f"CASE WHEN count({x}) = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN sum(CAST(isnan({x}) AS INT)) > 0 THEN CAST('NaN' AS DOUBLE) "
        f"ELSE {value} END"
    )


def exact_mean(c: str, digits: int | None = 1) -> Column:
    """Aggregate: mean of the non-NULL values of column ``c``, exact, optionally rounded.

    Values are taken in their shortest decimal form and summed as decimals, so
    the mean does not depend on summation order. With ``digits`` the mean is
    rounded half away from zero using integer division only, so a mean lying
    exactly on a half is never misrounded. NULL when the group has no value;
    NaN when any value is NaN. Built as one SQL expression.
    """
    return F.expr(exact_mean_sql(c, digits))


def safe_pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson coefficient from centred sums; NULL for zero variance."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))


_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def decimal_text_to_double(c: ColumnOrName) -> Column:
    """Read trimmed decimal text ('52.2', '-4.1e1') as a double.

    Anything else (comma decimals, empty text, words, NULL) gives NULL rather
    than an error, whatever the ANSI setting.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = 6371.0088) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
