"""Column expressions: IPv4 parsing, time-zone and calendar helpers, JSON fields.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never move rows into Python.
"""

from playtrail.functions.ip import ip_join_key, ip_to_int, is_valid_ipv4, network_text
from playtrail.functions.jsonfields import (
    json_field_as_json, json_field_as_text, json_field_as_timestamp_ntz, json_field_time_text,
)
from playtrail.functions.times import (
    day_name, epoch_seconds_ntz, hour_of_day, load_timestamp, local_time, parse_iso_timestamp_ntz,
    trim_label,
)

__all__ = [
    "ip_to_int", "ip_join_key", "is_valid_ipv4", "network_text",
    "json_field_as_json", "json_field_as_text", "json_field_as_timestamp_ntz",
    "json_field_time_text",
    "local_time", "day_name", "hour_of_day", "load_timestamp", "parse_iso_timestamp_ntz",
    "epoch_seconds_ntz", "trim_label",
]
