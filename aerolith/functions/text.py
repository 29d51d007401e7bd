"""Text and JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolith.config import NO_COUNTRY

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (not only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def normalise_spaces(c: ColumnOrName) -> Column:
    """Trim, collapse inner white space to one blank and lower-case."""
    return F.lower(F.regexp_replace(strip_blanks(c), r"(?U)\s+", " "))


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _single_json_value(text: Column) -> Column:
    # The parser stops at the end of the first value. Inside an array, what
    # follows the text's value must go on with "]" to be missed, inside an
    # object with "}", so text that passes both has nothing there.
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _STRICT)
    named = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string", _STRICT)
    return (F.size(listed) == 1) & named["v"].isNotNull()


def is_json_object(c: ColumnOrName) -> Column:
    """True when the text is one standard JSON object and nothing else.

    Standard means no single quotes, no NaN, no cut-off document and no
    trailing content. NULL or empty text gives false.
    """
    text = _col(c)
    return F.coalesce(
        text.rlike(r"^[ \t\n\r]*\{") & _single_json_value(text), F.lit(False)
    )


def is_json_array(c: ColumnOrName) -> Column:
    """True when the text is one standard JSON array and nothing else."""
    text = _col(c)
    return F.coalesce(
        text.rlike(r"^[ \t\n\r]*\[") & _single_json_value(text), F.lit(False)
    )


def _member(json_object: Column, name: str, values: str = "string") -> Column:
    """The last member of that name as ``struct<key, value>``; NULL if there is none."""
    members = F.map_entries(F.from_json(json_object, f"map<string,{values}>", _STRICT))
    return F.try_element_at(F.filter(members, lambda m: m["key"] == name), F.lit(-1))


def _country(weather_json: Column) -> Column:
    return _member(_member(weather_json, "sys")["value"], "country", "variant")


def country_key(weather_json: ColumnOrName, no_country: str = NO_COUNTRY) -> Column:
    """Message key from a weather reply.

    ``sys.country`` as text; ``no_country`` when the reply has no ``sys`` or
    ``sys`` has no ``country``; NULL when ``sys.country`` is JSON null. Of
    members that share a name, the last one counts.
    """
    country = _country(_col(weather_json))
    return (
        F.when(country.isNull(), F.lit(no_country))
        .when(country["value"].isNull() | F.is_variant_null(country["value"]), F.lit(None).cast("string"))
        .otherwise(F.try_variant_get(country["value"], "$", "string"))
    )


def has_country_or_none(weather_json: ColumnOrName) -> Column:
    """True unless a weather reply's ``sys`` is no object or its country is neither text nor null."""
    text = _col(weather_json)
    place, country = _member(text, "sys"), _country(text)
    kind = F.schema_of_variant(country["value"])
    return (place.isNull() | F.coalesce(place["value"].startswith("{"), F.lit(False))) & (
        country.isNull() | F.coalesce(kind.isin("STRING", "VOID"), F.lit(True)))


def has_no_country(weather_json: ColumnOrName) -> Column:
    """True when a weather reply has no ``sys.country``, not even a null one."""
    return _country(_col(weather_json)).isNull()
