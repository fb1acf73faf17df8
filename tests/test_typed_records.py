"""Types found in records against plain Python."""

from __future__ import annotations

import json
import re

import duckdb
import pytest

from playtrail.plans.loading import typed_record_load
from playtrail.sources import landing as ld
from playtrail.sources.typed_records import record_fields, typed_records
from tests import brute_force as bf

TIME = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2})?(\.\d+)?(Z|z|[+-]\d{2}(:?\d{2})?)?")


def _type(values):
    tests = [("boolean", lambda v: isinstance(v, bool)),
             ("bigint", lambda v: type(v) is int and -2**63 <= v < 2**63),
             ("double", lambda v: type(v) in (int, float)),
             ("timestamp_ntz", lambda v: isinstance(v, str) and TIME.fullmatch(v) and "T99" not in v),
             ("struct", lambda v: isinstance(v, dict)), ("array", lambda v: isinstance(v, list))]
    return next((name for name, test in tests if values and all(map(test, values))), "string")


def expected_fields(records):
    found = {}

    def visit(value, outer):
        for key, v in value.items():
            seen = found.setdefault(outer + key, [])
            if v is not None:
                seen.append(v)
            if isinstance(v, dict):
                visit(v, outer + key + ".")

    for r in records:
        if isinstance(r, dict):
            visit(r, "")
    return {(path, _type(values), len(values)) for path, values in found.items()}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fields_of_landing_files(spark, request, which):
    d = request.getfixturevalue(which)
    latest = duckdb.sql(f"SELECT arg_max(body, landed_at) FROM '{d}/log_files.parquet' GROUP BY file_name").fetchall()
    valid = [json.loads(body) for (body,) in latest if body.strip() and bf.parse_body(body)[0] == "ok"]
    records = [r for v in valid for r in (v if isinstance(v, list) else [v])]
    assert {tuple(r) for r in typed_record_load(spark, d).collect()} == expected_fields(records)


def test_odd_values(spark):
    # Made-up records.
    text = """[{"a": 1, "b": 1, "c": true, "d": "1", "e": {"x": 1, "y": {"z": null}}, "A": "2024-04-01T10:00:00Z", "f": [1], "g": 1, "h": null},
               {"a": 2.5, "b": 99999999999999999999, "c": false, "e": {"x": "t", "a.b": 1}, "f": [], "g": "1", "i": 9223372036854775807},
               {"a": 1e2, "A": "2024-04-01 10:00", "file_name": "mine", "e": null}, 5, [{"no": 1}], null, {}]"""
    files = spark.createDataFrame([("f", text)], "file_name string, body string")
    records = ld.explode_records(ld.parse_bodies(files), ["file_name"])
    fields = record_fields(records)
    assert {tuple(r) for r in fields.collect()} == expected_fields(json.loads(text))
    table = typed_records(records, fields)
    types = dict(table.dtypes)
    assert types["A"] == "timestamp_ntz" and types["a_2"] == "double" and types["file_name_2"] == "string" and types["i"] == "bigint"
    assert [r.a_2 for r in table.orderBy("pos").collect()] == [1.0, 2.5, 100.0, None]
    assert record_fields(records.limit(0)).count() == 0
