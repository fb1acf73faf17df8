"""Reading fields of parsed JSON records held as ``variant`` values.

Keys are matched case-sensitively.  A missing key, or a record that is not
an object, gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtrail.functions.times import parse_iso_timestamp_ntz


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def json_field_as_json(record: Column, key: str) -> Column:
    """The value under ``key`` as JSON text (strings keep quotes; JSON null is ``null``)."""
    return F.to_json(F.try_variant_get(record, _path(key), "variant"))


def json_field_as_text(record: Column, key: str) -> Column:
    """The value as plain text: strings unquoted, other values as compact JSON, null as NULL."""
    return F.try_variant_get(record, _path(key), "string")


def json_field_time_text(record: Column, key: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    value = F.try_variant_get(record, _path(key), "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def json_field_as_timestamp_ntz(record: Column, key: str) -> Column:
    """The string value read as ISO-8601 wall-clock time (see parse_iso_timestamp_ntz)."""
    return parse_iso_timestamp_ntz(json_field_time_text(record, key))
