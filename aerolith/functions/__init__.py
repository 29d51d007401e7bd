"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from aerolith.functions.numeric import (
    decimal_text_to_double,
    exact_mean,
    haversine_km,
    round_half_away,
    safe_pearson,
)
from aerolith.functions.text import (
    country_key,
    is_json_array,
    is_json_object,
    normalise_spaces,
    strip_blanks,
    utf8_text,
)

__all__ = [
    "country_key",
    "decimal_text_to_double",
    "exact_mean",
    "haversine_km",
    "is_json_array",
    "is_json_object",
    "normalise_spaces",
    "round_half_away",
    "safe_pearson",
    "strip_blanks",
    "utf8_text",
]
