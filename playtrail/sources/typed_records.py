"""Columns and types found in untyped JSON records, and the records as a table with them."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import parse_iso_timestamp_ntz

FIELD_SCHEMA = "key_path string, column_type string, filled_records bigint"
_KINDS = ["boolean", "bigint", "number", "time", "struct", "array"]


def fields_of(value: Column) -> Column:
    """A JSON object's values by key; NULL for anything else."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def _kind(value: Column) -> Column:
    """What a value is, as precisely as it alone can tell; NULL for a JSON null."""
    schema = F.schema_of_variant(value)
    time = parse_iso_timestamp_ntz(F.try_variant_get(value, "$", "string")).isNotNull()
    return F.when(schema == "BOOLEAN", "boolean").when(schema == "BIGINT", "bigint") \
        .when((schema == "DOUBLE") | schema.startswith("DECIMAL"), "number") \
        .when(schema == "STRING", F.when(time, "time").otherwise("string")) \
        .when(schema.startswith("OBJECT"), "struct").when(schema.startswith("ARRAY"), "array")


def record_fields(records: DataFrame) -> DataFrame:
    """Every key path of the objects in ``record``, the narrowest type for all its values and how many have one.

    Keys within objects are joined to the outer key by a dot; arrays are not
    entered.  Each level of nesting is one aggregate over the records.
    """
    level = records.select(F.lit("").alias("outer"), F.col("record").alias("value"))
    counts = []
    while True:
        entries = level.select("outer", F.explode(fields_of(F.col("value"))).alias("key", "value")) \
            .select(F.concat("outer", "key").alias("key_path"), "value", _kind(F.col("value")).alias("kind"))
        found = entries.groupBy("key_path").agg(F.count("kind").alias("filled_records"),
                                                *[F.count_if(F.col("kind") == k).alias(k) for k in _KINDS])
        rows = found.collect()  # one row per key
        counts += rows
        if not any(r.struct for r in rows):
            break
        level = entries.where(F.col("kind") == "struct").select(F.concat("key_path", F.lit(".")).alias("outer"), "value")
    total = {}
    for r in counts:
        total.setdefault(r.key_path, Counter()).update({k: v for k, v in r.asDict().items() if k != "key_path"})

    def narrowest(n: Counter) -> str:
        filled = n["filled_records"]
        tests = {"boolean": n["boolean"], "bigint": n["bigint"], "double": n["bigint"] + n["number"],
                 "timestamp_ntz": n["time"], "struct": n["struct"], "array": n["array"]}
        return next((kind for kind, count in tests.items() if filled and count == filled), "string")

    return records.sparkSession.createDataFrame([(p, narrowest(n), n["filled_records"]) for p, n in total.items()], FIELD_SCHEMA)


def typed_records(records: DataFrame, fields: DataFrame) -> DataFrame:
    """The objects in ``record`` with a column of the found type for each top-level key, after the other columns.

    Objects and arrays stay JSON values (``variant``), which keep whatever they
    hold.  Spark does not tell columns apart by case, so of keys that differ in
    case only, the later ones in alphabetical order get a number.
    """
    types = {r.key_path: r.column_type for r in fields.collect()}
    keys = sorted(r.key for r in records.select(F.explode(F.map_keys(fields_of(F.col("record")))).alias("key")).distinct().collect())
    others = [c for c in records.columns if c != "record"]
    used, columns = {c.lower() for c in others}, []
    for key in keys:
        name = next(n for n in [key, *(f"{key}_{i}" for i in range(2, len(keys) + len(others) + 3))] if n.lower() not in used)
        used.add(name.lower())
        value = F.try_element_at("fields", F.lit(key))
        kind = types[key]
        if kind == "timestamp_ntz":
            value = parse_iso_timestamp_ntz(F.try_variant_get(value, "$", "string"))
        elif kind not in ("struct", "array"):
            value = F.try_variant_get(value, "$", kind)
        columns.append(value.alias(name))
    objects = records.withColumn("fields", fields_of(F.col("record"))).where("fields IS NOT NULL")
    return objects.select(*others, *columns)
