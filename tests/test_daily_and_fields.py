"""The table stored by day, and the profile of JSON fields."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from aerolith.plans.records import message_field_profile
from aerolith.schemas import ENVELOPE_SCHEMA
from aerolith.operators.fields import field_profile
from aerolith.sources.tables import read_table


def plain_profile(texts):
    fields, records = Counter(), Counter()

    def walk(value, path):
        kind = {dict: "object", list: "array", str: "text", bool: "boolean", int: "integer", float: "decimal"}.get(type(value), "null")
        found = [(path, kind)] if path else []
        for name, below in value.items() if isinstance(value, dict) else ():
            found += walk(below, f"{path}.{name}".lstrip(".") if not path else f"{path}.{name}")
        for below in value if isinstance(value, list) else ():
            found += walk(below, path + "[]")
        return found

    for text in texts:
        try:
            value = json.loads(text)
        except ValueError:
            continue
        if isinstance(value, dict):
            found = walk(value, "")
            fields.update(found)
            records.update(set(found))
    return {(*f, n, records[f]) for f, n in fields.items()}


def test_profile_of_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr("aerolith.operators.fields._MOST_PATHS", 3)
    texts = ['{"a":{"b":[1,2.0,[true,null]],"b":[[{}]]},"A":1e5}', '{"a":"x","pollution":{"list":[{"dt":5},{"dt":1.5}]}}', "[1]", "null", "", '{"cut":', '{"é":{"é":-7}}']
    got = field_profile(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"), "text", ENVELOPE_SCHEMA).collect()
    assert {tuple(r)[:4] for r in got} == plain_profile(texts)
    declared = {r.path: r.declared_type for r in got}
    assert (declared["pollution.list[].dt"], declared["pollution.list"], declared["a"]) == ("integer", "array", None)


def test_profile_of_messages(spark, odd_dir):
    rows = read_table(spark, odd_dir, "air_messages").select("topic", "partition", "offset", "value").collect()
    texts = {tuple(r)[:3]: bytes(r.value).decode("utf-8", "replace") for r in rows if r.value is not None}
    assert {tuple(r)[:4] for r in message_field_profile(spark, odd_dir).collect()} == plain_profile(texts.values())
