"""Which fields JSON texts carry, at any depth and whether or not a schema names them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.text import is_json_object

_KINDS = {dict: "object", list: "array", str: "text", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}
_MOST_PATHS = 100_000  # paths that a task adds up before it hands their counts on


def _fields_of(value: dict) -> Iterator[tuple[str, str]]:
    """Path and type of every member and list element below an object."""
    inside = [("", value)]
    while inside:
        path, value = inside.pop()
        if isinstance(value, dict):
            below = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        else:
            below = [(f"{path}[]", v) for v in value]
        for place, v in below:
            yield place, _KINDS[type(v)]
        inside += [(place, v) for place, v in below if isinstance(v, (dict, list))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields, texts = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        # A lone half of a surrogate pair cannot be stored as text.
        paths, kinds = [p.encode("utf-8", "replace").decode() for p, _ in fields], [k for _, k in fields]
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(kinds, pa.string()), pa.array(fields.values(), pa.int64()), pa.array([texts[f] for f in fields], pa.int64())],
                                          ["path", "json_type", "fields", "records"])

    for batch in batches:
        for text in batch["text"].to_pylist():
            # Long numbers would only be counted, so they are not converted.
            found = Counter(_fields_of(json.loads(text, parse_int=lambda _: 0)))
            fields.update(found)
            texts.update(found.keys())
            if len(fields) > _MOST_PATHS:
                yield counted()
                fields.clear()
                texts.clear()
    yield counted()


def declared_types(schema: T.DataType, path: str = "") -> dict[str, str]:
    """JSON type that a schema declares for every path below it."""
    if isinstance(schema, T.StructType):
        below = {f"{path}.{f.name}" if path else f.name: f.dataType for f in schema.fields}
    elif isinstance(schema, T.ArrayType):
        below = {f"{path}[]": schema.elementType}
    else:
        return {}
    names = {T.StructType: "object", T.ArrayType: "array", T.StringType: "text", T.IntegerType: "integer", T.LongType: "integer", T.DoubleType: "decimal"}
    out = {place: names[type(kind)] for place, kind in below.items()}
    for place, kind in below.items():
        out |= declared_types(kind, place)
    return out


def field_profile(texts: DataFrame, text_col: str, schema: T.StructType) -> DataFrame:
    """Every path and type in the texts that are JSON objects, with its counts.

    ``path`` joins member names by dots and adds ``[]`` for each list entered.
    ``fields`` counts values, ``records`` the texts that have any, and
    ``declared_type`` is what ``schema`` says of the path. Of members that share
    a name, the last one counts. Tasks add up their own counts first.
    """
    objects = texts.where(is_json_object(F.col(text_col))).select(F.col(text_col).alias("text"))
    counts = objects.mapInArrow(_count, "path string, json_type string, fields bigint, records bigint")
    declared = F.create_map(*(F.lit(x) for pair in declared_types(schema).items() for x in pair))
    return (counts.groupBy("path", "json_type").agg(F.sum("fields").alias("fields"), F.sum("records").alias("records"))
            .withColumn("declared_type", F.try_element_at(declared, F.col("path"))))
