"""Decode, validate and normalise raw bar messages, and encode rows as JSON messages.

A message ``value`` is UTF-8 JSON: an array of bar objects, a lone bar object, ``[]``, or junk.
Messages are parsed once into Spark's VARIANT type (``try_parse_json``), split into one record
per element, and each record is looked at as a ``map<string, variant>`` so that presence, JSON
null and the JSON type of every key can be told apart. Everything runs JVM-side and works on
batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import round_to_long

BAR_KEYS = ["timestamp", "open", "high", "low", "close", "volume", "symbol"]
REQUIRED_KEYS = ["timestamp", "open", "high", "low", "close", "volume"]
NUMBER_KEYS = ["open", "high", "low", "close", "volume"]
NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]

MALFORMED = "malformed_json"
MISSING = "missing_field"
NULL_KEY = "null_key"
BAD_VALUE = "bad_value"

# Offsets and times written into JSON keep microseconds and the zone offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


# ISO-8601 dates and times, basic (20250304T1230) or extended, with minutes, seconds, their fraction and the zone optional.
# Casts alone also take bare times, years and zone names, and refuse some of these forms.
ISO_TIME = (r"^\s*(\d{4})(-?)(\d{2})\2(\d{2})"
            r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?\s*$")


def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(v: Column) -> Column:
    t = _vtype(v)
    return t.isin(*NUMERIC_VARIANT_TYPES) | t.startswith("DECIMAL")


def _is_string(v: Column) -> Column:
    return _vtype(v) == "STRING"


def _is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def split_records(messages: DataFrame, value: str = "value") -> DataFrame:
    """One row per record of each message, keeping the message's columns.

    Adds ``position`` (0-based element index; 0 for a lone object; NULL for a message that is not
    an object or array, which yields one row), ``_elem`` (the element as VARIANT) and ``_rec``
    (the element as ``map<string, variant>``, NULL unless it is a JSON object). ``[]`` yields no
    row.
    """
    v = F.col("_v")
    # The first character after JSON white space tells an object from an array; it is computed
    # once per message, before the explode.
    head = F.substring(F.ltrim(F.col(value), F.lit(" \t\r\n")), 1, 1)
    items = (
        F.when(F.col("_head") == "[", F.try_variant_get(v, "$", "array<variant>"))
        .when(F.col("_head") == "{", F.array(v))
        .otherwise(F.array(F.lit(None).cast("variant")))
    )
    parsed = messages.withColumn("_v", F.try_parse_json(F.col(value)))
    parsed = parsed.withColumn("_head", F.when(v.isNotNull(), head))
    parsed = parsed.withColumn("_container", F.col("_head").isin("[", "{"))
    out = parsed.select("*", F.posexplode(items).alias("_pos", "_elem"))
    out = out.withColumn("position", F.when(F.col("_container"), F.col("_pos")).cast("int"))
    out = out.withColumn("_rec", F.try_variant_get(F.col("_elem"), "$", "map<string,variant>"))
    return out.drop("_container", "_head", "_pos", "_v")


def _field(key: str) -> Column:
    return F.col("_rec").getItem(key)


def _has(key: str) -> Column:
    return F.map_contains_key(F.col("_rec"), F.lit(key))


def _timestamp() -> Column:
    """ISO-8601 text to an instant; no zone means UTC (the session zone), offsets are applied."""
    t = _field("timestamp")
    text = F.when(_is_string(t), F.try_variant_get(t, "$", "string"))
    part = lambda i: F.regexp_extract(text, ISO_TIME, i)
    filled = lambda c, empty: F.when(c == "", empty).otherwise(c)
    zone = F.regexp_replace(part(9), r"^([+-]\d{2}):?(\d{2})?$", "$1:$2")
    full = F.concat(part(1), F.lit("-"), part(3), F.lit("-"), part(4), F.lit("T"), filled(part(5), "00"), F.lit(":"),
                    filled(part(6), "00"), F.lit(":"), filled(part(7), "00"), F.lit("."), filled(part(8), "0"),
                    F.when(zone.endswith(":"), F.concat(zone, F.lit("00"))).otherwise(zone))
    # Most times can be cast as they are; only the others are taken apart.
    return F.when(text.rlike(ISO_TIME), F.coalesce(text.try_cast("timestamp"), full.try_cast("timestamp")))


def _number(key: str) -> Column:
    x = _field(key)
    return F.when(_is_number(x), F.try_variant_get(x, "$", "double"))


def _text(key: str) -> Column:
    x = _field(key)
    return F.when(_is_string(x), F.try_variant_get(x, "$", "string"))


def reject_reason() -> Column:
    """First failed rule of a split record, NULL when the record can be stored."""
    missing = ~F.coalesce(F.forall(F.array(*[_has(k) for k in REQUIRED_KEYS]), lambda x: x), F.lit(False))
    null_key = _is_json_null(_field("timestamp")) | (_has("symbol") & _is_json_null(_field("symbol")))
    bad_number = F.lit(False)
    for k in NUMBER_KEYS:
        x = _field(k)
        bad_number = bad_number | ~(_is_number(x) | _is_json_null(x))
    bad = _timestamp().isNull() | bad_number
    return (
        F.when(F.col("_rec").isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING))
        .when(null_key, F.lit(NULL_KEY))
        .when(bad, F.lit(BAD_VALUE))
    )


def classify(messages: DataFrame, value: str = "value") -> DataFrame:
    """Split records and add ``reason`` (NULL for records that pass)."""
    return split_records(messages, value).withColumn("reason", reject_reason())


def decode_records(messages: DataFrame) -> DataFrame:
    """Schema-free records: each element re-serialised as a JSON object (NULL if not an object)."""
    rec = F.when(F.col("_rec").isNotNull(), F.to_json(F.col("_elem")))
    return split_records(messages).select("msg_id", "position", rec.alias("record"))


def decode_bars(messages: DataFrame) -> DataFrame:
    """Bar-schema rows, one per bar object. Absent, null or ill-typed fields are NULL."""
    recs = split_records(messages).where(F.col("_rec").isNotNull())
    return recs.select(
        "msg_id",
        "position",
        _timestamp().alias("timestamp"),
        *[_number(k).alias(k) for k in NUMBER_KEYS],
        _text("symbol").alias("symbol"),
    )


def _raw_text() -> Column:
    """The element as JSON, or the whole message text when the message itself was rejected."""
    return F.when(F.col("position").isNull(), F.col("value")).otherwise(F.to_json(F.col("_elem")))


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "msg_id", "position", "reason", _raw_text().alias("raw")
    )


def reject_invalid(messages: DataFrame) -> DataFrame:
    """Records that cannot be stored, with their raw text and the first failed rule."""
    return rejects(classify(messages))


def history_columns() -> list[Column]:
    """The accepted record as history columns (time, symbol, prices, rounded volume)."""
    symbol = F.when(_has("symbol"), F.coalesce(_text("symbol"), F.try_variant_get(_field("symbol"), "$", "string")))
    return [
        _timestamp().alias("time"),
        F.coalesce(symbol, F.lit("UNKNOWN")).alias("symbol"),
        _number("open").alias("open"),
        _number("high").alias("high"),
        _number("low").alias("low"),
        _number("close").alias("close"),
        round_to_long(_number("volume")).alias("volume"),
    ]


def extras_json() -> Column:
    """Every key other than the seven bar keys, values unchanged; '{}' when there are none."""
    keep = F.map_filter(F.col("_rec"), lambda k, v: ~k.isin(*BAR_KEYS))
    return F.to_json(keep)


def normalize_records(messages: DataFrame) -> DataFrame:
    accepted = classify(messages).where(F.col("reason").isNull())
    return accepted.select("msg_id", "position", *history_columns())


def pack_extras(messages: DataFrame) -> DataFrame:
    recs = split_records(messages).where(F.col("_rec").isNotNull())
    return recs.select("msg_id", "position", extras_json().alias("additional_data"))


def accepted_history(classified: DataFrame) -> DataFrame:
    """Accepted records in the history schema, extras packed into ``additional_data``."""
    return classified.where(F.col("reason").isNull()).select(*history_columns(), extras_json().alias("additional_data"))


def sort_out(messages: DataFrame) -> DataFrame:
    """One row per record: the history columns if it passes, else ``reason`` and its raw text.

    A message's text is in none of the rows of its good records, so the rows take no more room than the records.
    """
    classified = classify(messages)
    passes = F.col("reason").isNull()
    bar = F.when(passes, F.struct(*history_columns(), extras_json().alias("additional_data")))
    rows = classified.select("msg_id", "position", "published_at", "reason", F.when(~passes, _raw_text()).alias("raw"), bar.alias("_bar"))
    return rows.select("*", "_bar.*").drop("_bar")


# The second vendor's names of the bar keys.
VENDOR_KEYS = {"Datetime": "timestamp", "Open": "open", "High": "high", "Low": "low", "Close": "close", "Volume": "volume"}


def reprocess(rejected: DataFrame) -> DataFrame:
    """Rejected records (``raw``) with the vendor's keys renamed, classified again: ``reason`` is NULL for those that now pass.

    A key is renamed only where the record lacks the new one. Records that pass have the history columns; the others
    have NULLs there.
    """
    read = rejected.withColumn("_elem", F.try_parse_json("raw"))
    read = read.withColumn("_rec", F.try_variant_get("_elem", "$", "map<string,variant>"))
    name = lambda k: F.coalesce(F.get(F.map_values(F.map_filter(names, lambda old, new: (old == k) & ~F.map_contains_key("_rec", new))), F.lit(0)), k)
    names = F.create_map(*[F.lit(x) for pair in VENDOR_KEYS.items() for x in pair])
    read = read.withColumn("_rec", F.transform_keys("_rec", lambda k, v: name(k))).withColumn("reason", reject_reason())
    columns = [*history_columns(), extras_json().alias("additional_data")]
    passed = F.when(F.col("reason").isNull(), F.struct(*columns))
    return read.withColumn("_bar", passed).drop("_elem", "_rec").select("*", "_bar.*").drop("_bar")


def quarantine_report(messages: DataFrame) -> DataFrame:
    """Rejected records per UTC publish date and reason, with the distinct messages involved."""
    rej = classify(messages).where(F.col("reason").isNotNull())
    return rej.groupBy(F.to_date("published_at").alias("publish_date"), "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("msg_id").alias("messages")
    )


def decode_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a millisecond event time (truncated toward the past)."""
    return ticks.select(
        "tick_id",
        F.date_trunc("millisecond", "timestamp").alias("event_time"),
        "symbol",
        "price",
        "volume",
    )


def encode_json(rows: DataFrame, columns=None) -> DataFrame:
    """Pack each row into one JSON object column ``value``; times as ISO-8601 UTC instants."""
    cols = columns or rows.columns
    return rows.select(F.to_json(F.struct(*cols), {"timestampFormat": JSON_TIME_FORMAT}).alias("value"))
