"""Landing-location readers: whole files, JSON documents, records and raw rows.

A landing location is a DataFrame of file arrivals ``(file_name, landed_at,
body)``; in production it comes from ``read_landing_files`` over a folder,
and the same functions serve the batch backfill and each streaming
micro-batch.

A body is *valid* when it is exactly one JSON value, no object in it repeats
a key, and every ``datetime_iso8601`` string in its records is a readable
ISO-8601 time.  Empty or blank bodies are not errors; they hold no records.
Validation and record extraction are per-row expressions (the whole file is
one row), so a file never needs a shuffle to be checked or exploded.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.functions.jsonfields import (
    json_field_as_json, json_field_as_text, json_field_as_timestamp_ntz, json_field_time_text,
)
from playtrail.functions.times import load_timestamp
from playtrail.operators.broadcast import broadcast_if_small

RECORD_KEYS = ["datetime_iso8601", "user_event", "user_login", "ip_address"]
TIME_KEY = "datetime_iso8601"

# The parser stops at the end of the first JSON value and ignores what
# follows, so the records are wrapped as the first of two arrays, the second
# of which holds this marker; only a body that is exactly one value yields
# exactly [records, [marker]].  The marker is written as a JSON escape so that
# raw text cannot contain it by accident.
_END_MARKER_JSON = '["\\u0001end-of-body"]'
_END_MARKER = "\u0001end-of-body"
# Strict JSON, with strings of any length.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}
_BLANK = " \t\r\n"

QUARANTINE_SCHEMA = "file_name string, landed_at timestamp, reason string, body string"
HISTORY_SCHEMA = ("file_name string, last_load_time timestamp, status string, error_count bigint, "
                  "first_error string")

STATUS_EMPTY = "empty"
STATUS_OK = "ok"
STATUS_NOT_ONE_VALUE = "not exactly one JSON value"
STATUS_REPEATED_KEY = "repeated key in a JSON object"
STATUS_BAD_TIME = "unreadable datetime_iso8601 time"


def read_landing_files(spark: SparkSession, location: str, fmt: str = "wholetext") -> DataFrame:
    """Read every file under ``location`` as ``(file_name, landed_at, body)``.

    ``fmt='wholetext'`` reads each file as one text value; any other value
    is passed to ``spark.read.format``.  ``file_name`` is the path relative
    to the location, URL-decoded, so spaces and plus signs read as written.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if fmt == "wholetext":
        df = reader.format("text").option("wholetext", True).load(location)
        body = F.col("value")
    else:
        df = reader.format(fmt).load(location)
        body = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return _arrivals(df, location, body)


def read_noticed_files(notices: DataFrame, location: str) -> DataFrame:
    """Read the files that arrival notices ``(file_name, landed_at, path)`` name, as ``(file_name, landed_at, body)``.

    ``path`` is relative to ``location``, which is never listed.  The paths are
    gathered to open them, so a stream should limit the notices of a batch.  A
    file without content has an empty body; a missing one is an error.
    """
    spark, root = notices.sparkSession, location.rstrip("/")
    # Spark takes paths for patterns, so the signs of patterns are escaped.
    paths = [root + "/" + re.sub(r"([\\{}\[\]*?])", r"\\\1", r.path) for r in notices.select("path").distinct().toLocalIterator()]
    if not paths:
        return notices.select("file_name", "landed_at", F.lit("").alias("body"))
    files = spark.read.format("text").option("wholetext", True).load(paths)
    bodies = files.select(_file_name(F.col("_metadata.file_path"), location).alias("path"), F.col("value").alias("body"))
    return notices.join(bodies, "path", "left").select("file_name", "landed_at", F.coalesce("body", F.lit("")).alias("body"))


def stream_landing_files(spark: SparkSession, location: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files that land under ``location``, each as one text, like ``read_landing_files``."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _arrivals(reader.load(location), location, F.col("value"))


def landing_file_names(spark: SparkSession, location: str) -> DataFrame:
    """The ``file_name`` of every file under ``location``, those without any content included, which Spark never reads."""
    paths = spark.read.option("recursiveFileLookup", True).text(location).inputFiles()
    return spark.createDataFrame([(p,) for p in paths], "path string").select(_file_name(F.col("path"), location))


def _file_name(path: Column, location: str) -> Column:
    path = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    root = location.rstrip("/")
    root = root.split(":", 1)[1] if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", root) else root
    root = "/" + root.lstrip("/")
    return path.substr(F.instr(path, root) + F.lit(len(root) + 1), F.lit(1 << 30)).alias("file_name")


def _arrivals(df: DataFrame, location: str, body: Column) -> DataFrame:
    return df.select(_file_name(F.col("_metadata.file_path"), location),
                     F.col("_metadata.file_modification_time").alias("landed_at"), body.alias("body"))


def latest_versions(files: DataFrame) -> DataFrame:
    """Keep, per ``file_name``, only the arrival with the latest ``landed_at``."""
    return _one_version(files, F.max_by)


def first_versions(files: DataFrame) -> DataFrame:
    """Keep, per ``file_name``, only the arrival with the earliest ``landed_at``."""
    return _one_version(files, F.min_by)


def _one_version(files: DataFrame, choose: Callable[[Column, Column], Column]) -> DataFrame:
    """One arrival per ``file_name``.

    Exact copies of an arrival collapse.  Names that arrived more than once
    are found without reading the bodies; only their bodies are then shuffled.
    """
    name = F.col("file_name").eqNullSafe(F.col("_name"))
    repeated = broadcast_if_small(files.groupBy("file_name").count().where("count > 1")
                                  .select(F.col("file_name").alias("_name")))
    others = [c for c in files.columns if c != "file_name"]
    chosen = choose(F.struct(*others), F.col("landed_at"))
    return files.join(repeated, name, "left_anti").select("file_name", *others).union(
        files.join(repeated, name, "left_semi").groupBy("file_name").agg(chosen.alias("v")).select("file_name", "v.*"))


def _is_array(text: Column) -> Column:
    return F.ltrim(text, F.lit(_BLANK)).startswith("[")


def parse_bodies(files: DataFrame, body: str = "body", check_times: bool = True) -> DataFrame:
    """Add ``records`` (array of variant) and ``status`` columns.

    The records are the elements of a top-level array, or the lone value
    itself.  Each becomes a variant of its own, so the size limit of a variant
    (128 MiB) holds for a record and not for a file.

    ``status`` is ``ok``, ``empty`` or the reason the body is rejected; without
    ``check_times`` only the JSON text is judged.  Rejected and empty bodies
    get an empty ``records`` array.
    """
    text = F.col(body)
    blank = F.btrim(text, F.lit(_BLANK)) == ""
    wrapped = F.when(_is_array(text), F.concat(F.lit("["), text, F.lit("\n," + _END_MARKER_JSON + "]"))) \
        .otherwise(F.concat(F.lit("[["), text, F.lit("\n]," + _END_MARKER_JSON + "]")))
    parsed = files.withColumn("_parts", F.when(~blank, F.from_json(wrapped, "array<array<variant>>", _JSON_OPTIONS)))
    parts = F.col("_parts")
    one_value = ((F.size(parts) == 2) & (F.try_variant_get(F.get(F.get(parts, F.lit(1)), F.lit(0)), "$", "string")
                                         == _END_MARKER)
                 & (_is_array(text) | (F.size(F.get(parts, F.lit(0))) == 1)))
    # Only for bodies the variant parser refused: a plain JSON reader that
    # allows repeated keys tells a repeated key apart from broken syntax.
    repeated = F.when(parts.isNull(), F.json_array_length(wrapped) == 2)
    parsed = parsed.withColumn(
        "status", F.when(blank, F.lit(STATUS_EMPTY))
        .when(one_value, F.lit(STATUS_OK))
        .when(F.coalesce(repeated, F.lit(False)), F.lit(STATUS_REPEATED_KEY))
        .otherwise(F.lit(STATUS_NOT_ONE_VALUE)))
    if check_times:
        bad_time = F.exists(
            F.get(parts, F.lit(0)),
            lambda r: json_field_time_text(r, TIME_KEY).isNotNull()
            & json_field_as_timestamp_ntz(r, TIME_KEY).isNull(),
        )
        parsed = parsed.withColumn("status", F.when((F.col("status") == STATUS_OK) & bad_time, F.lit(STATUS_BAD_TIME))
                                   .otherwise(F.col("status")))
    return parsed.withColumn("records", F.when(F.col("status") == STATUS_OK, F.get(parts, F.lit(0)))
                             .otherwise(F.array().cast("array<variant>"))).drop("_parts")


def explode_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record of each valid body with its 1-based position ``pos``.

    The outer form is used on purpose: for a plain explode the optimizer
    infers a non-empty-array filter and pushes it below the projection,
    which would evaluate the whole-body checks twice per file.
    """
    return parsed.select(*keep, F.posexplode_outer("records").alias("pos0", "record")) \
        .where(F.col("pos0").isNotNull()) \
        .withColumn("pos", (F.col("pos0") + 1).cast("bigint")).drop("pos0")


def records_to_raw(records: DataFrame, name_col: str = "file_name",
                   load_ltz: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Project exploded records to the seven typed raw columns (plus ``extra`` as they are)."""
    r = F.col("record")
    return records.select(
        F.col(name_col).alias("log_file_name"),
        F.col("pos").alias("log_file_row_id"),
        (load_ltz if load_ltz is not None else load_timestamp()).alias("load_ltz"),
        json_field_as_timestamp_ntz(r, "datetime_iso8601").alias("datetime_iso8601"),
        json_field_as_text(r, "user_event").alias("user_event"),
        json_field_as_text(r, "user_login").alias("user_login"),
        json_field_as_text(r, "ip_address").alias("ip_address"),
        *extra,
    )


def raw_events(files: DataFrame, load_ltz: Column | None = None) -> DataFrame:
    """Typed raw rows of every valid file (latest version of each name already chosen)."""
    parsed = parse_bodies(files)
    return records_to_raw(explode_records(parsed, ["file_name"]), load_ltz=load_ltz)


def rejected_files(files: DataFrame) -> DataFrame:
    """Arrivals whose body is rejected, with the reason and the body kept for inspection."""
    return rejected_bodies(parse_bodies(files))


def rejected_bodies(parsed: DataFrame) -> DataFrame:
    """The rejected rows of ``parse_bodies``, in the columns of the quarantine table."""
    return parsed.where(~F.col("status").isin(STATUS_OK, STATUS_EMPTY)) \
        .select("file_name", "landed_at", F.col("status").alias("reason"), "body")


def load_outcomes(parsed: DataFrame, load_time: Column) -> DataFrame:
    """What became of each file of ``parse_bodies``, in the columns of the load history."""
    ok = F.col("status").isin(STATUS_OK, STATUS_EMPTY)
    return parsed.select(
        "file_name", load_time.alias("last_load_time"),
        F.when(ok, F.lit("LOADED")).otherwise(F.lit("LOAD_FAILED")).alias("status"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("error_count"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("status")).alias("first_error"))


def scan_whole_files(files: DataFrame) -> DataFrame:
    """One row per file name: the latest version's text, byte for byte."""
    return latest_versions(files).select("file_name", F.col("body").alias("content"))


def json_records(files: DataFrame) -> DataFrame:
    """Each record of every valid document with its position; times are not checked."""
    return explode_records(parse_bodies(files, check_times=False), ["file_name"])


def json_elements(files: DataFrame) -> DataFrame:
    """Every element of each valid document as JSON text with its 1-based position."""
    return json_records(files).select(
        "file_name", F.col("pos").alias("element_pos"), F.to_json("record").alias("element"))


def json_documents(files: DataFrame) -> DataFrame:
    """Each valid document whole, as JSON text."""
    parsed = parse_bodies(files, check_times=False).where(F.col("status") == STATUS_OK)
    doc = F.when(_is_array(F.col("body")), F.to_json("records")).otherwise(F.to_json(F.get("records", F.lit(0))))
    return parsed.select("file_name", doc.alias("doc"))


def json_field_values(files: DataFrame) -> DataFrame:
    """The four known keys of each record as JSON text (times not checked)."""
    return json_records(files).select(
        F.col("file_name").alias("log_file_name"), F.col("pos").alias("log_file_row_id"),
        *[json_field_as_json(F.col("record"), k).alias(k) for k in RECORD_KEYS])


def ndjson_records(files: DataFrame, load_ltz: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Read newline-delimited JSON bodies line by line.

    Returns ``(rows, skipped)``: raw rows (``load_ltz`` omitted unless given)
    for every line that is exactly one JSON object with no repeated key and
    a readable time, keyed by 1-based line number; and the skipped non-blank
    lines with ``file_name``, ``line_no`` and ``reason``.
    """
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.col("body"), "\n")).alias("line0", "line"),
    ).select("file_name", (F.col("line0") + 1).cast("bigint").alias("pos"),
             F.regexp_replace("line", "\r$", "").alias("line"))
    trimmed = F.btrim("line", F.lit(_BLANK))
    lines = lines.where(trimmed != "")
    # Exactly one JSON object must start with '{' and end with '}' once JSON
    # white space is trimmed; other lines (such as the lines of a
    # pretty-printed array) are skipped without being parsed.
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    not_object = lines.where(~shaped).select("file_name", "pos").withColumn(
        "reason", F.lit("line is not a JSON object"))
    parsed = parse_bodies(lines.where(shaped).withColumnRenamed("line", "body"), "body")
    good = parsed.where(F.col("status") == STATUS_OK).withColumn("record", F.get("records", F.lit(0)))
    rows = good.select(
        F.col("file_name").alias("log_file_name"), F.col("pos").alias("log_file_row_id"),
        *([load_ltz.alias("load_ltz")] if load_ltz is not None else []),
        json_field_as_timestamp_ntz(F.col("record"), "datetime_iso8601").alias("datetime_iso8601"),
        *[json_field_as_text(F.col("record"), k).alias(k)
          for k in ("user_event", "user_login", "ip_address")])
    skipped = parsed.where(F.col("status") != STATUS_OK).select("file_name", "pos", F.col("status").alias("reason")) \
        .unionByName(not_object).select("file_name", F.col("pos").alias("line_no"), "reason")
    return rows, skipped
