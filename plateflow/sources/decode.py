"""Decoding raw sighting messages into typed readings.

Each message value is parsed once, on the executors. Payloads written the usual way (text fields as plain strings, the speed
as a plain number, nothing else) are read with a fixed schema. All others are parsed into a Spark VARIANT map; the JSON kind
of every field (string, number, null, ...) then decides whether and how it converts, which takes several times as long.
Nothing leaves the JVM.

``classify_messages`` keeps every message and adds the decoded columns plus ``reason``, the first check the
message fails (null when it decodes). ``decode_readings`` and ``rejected_readings`` are its two complementary
halves, so together they hold every message exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.payload import (
    DOUBLE_KIND,
    INTEGER_KIND_REGEX,
    ISO_TIME_PATTERN,
    ISO_TIME_REGEX,
    JSON_NULL_KIND,
    LARGEST_EPOCH_MILLIS,
    NUMBER_KIND_REGEX,
    NUMBER_TEXT_REGEX,
    PAYLOAD_FIELDS,
    PAYLOAD_TIME_REGEX,
    PAYLOAD_ZONE_OFFSET_SECONDS,
    PLAIN_PAYLOAD_REGEX,
    PLAIN_PAYLOAD_SCHEMA,
    STRING_KIND,
)

# Columns every reading carries, whatever its source.
READING_COLUMNS = ("pts_id", "plate_number", "color", "speed", "vehicle_type", "event_time", "arrival_time")

# Where a message sits in the topic; unique per message.
MESSAGE_PLACE = ("topic", "topic_partition", "msg_offset")

# decode_readings output: the message place followed by the reading.
DECODED_COLUMNS = MESSAGE_PLACE + READING_COLUMNS

REJECTED_COLUMNS = ("topic", "topic_partition", "msg_offset", "payload", "reason", "arrival_time")

_DOC = "_doc"
# The fields of a payload as the sensors usually write it; null for all others, which have a ``_doc`` instead.
_PLAIN = "_plain"


def _field(name: str) -> Column:
    return F.col(_DOC)[name]


def _kind(name: str) -> Column:
    """JSON kind of a payload field: null when absent, ``VOID`` for JSON null, else a Spark type name."""
    return F.schema_of_variant(_field(name))


def _text(name: str) -> Column:
    """A field as text: strings as sent, numbers as their decimal text; null when absent or JSON null.

    Equal numbers have the same text, without an exponent or zeros at the end: ``1e3``, ``1000.0`` and ``1000`` are
    ``1000``. Those with more than 20 digits before the point keep the exponent.
    """
    text = F.try_variant_get(_field(name), "$", "string")
    # Numbers written with an exponent come as doubles, whose text always has a point.
    plain = F.regexp_replace(text.try_cast("double").try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains(".") & (_kind(name) == F.lit(DOUBLE_KIND)), F.coalesce(plain, text)).otherwise(text)


def _number(name: str, kind: str) -> Column:
    """A field sent as a number; null for all others, as trying to read a text as a number takes longer than the whole parse."""
    return F.when(_kind(name).rlike(NUMBER_KIND_REGEX), F.try_variant_get(_field(name), "$", kind))


def _payload_object(text: Column) -> Column:
    """The fields of a payload that is one JSON object and nothing else, as a map; null for any other text.

    The parser stops at the end of the first value, so the payload is parsed inside an object of its own: text after
    it either breaks that object or keeps its last field from being read. A field given twice has its last value.
    """
    closed = F.concat(F.lit('{"payload":'), text, F.lit(',"end_of_payload":true}'))
    envelope = F.try_variant_get(F.try_parse_json(closed), "$", "map<string,variant>")
    payload = F.transform(
        F.array(envelope),
        lambda m: F.when(
            (F.size(m) == 2) & m["end_of_payload"].isNotNull(), F.try_variant_get(m["payload"], "$", "map<string,variant>")
        ),
    )[0]
    # The variant parser refuses repeated fields; the slower reader keeps them all.
    repeated = F.transform(
        F.array(F.from_json(closed, "payload map<string,variant>, end_of_payload boolean")),
        lambda e: F.when(e["end_of_payload"], F.map_entries(e["payload"])),
    )[0]
    last = F.filter(
        repeated, lambda e, i: ~F.exists(F.slice(repeated, i + 2, F.size(repeated)), lambda later: later["key"] == e["key"])
    )
    return F.coalesce(payload, F.when(envelope.isNull(), F.map_from_entries(last)))


def _payload_time(text: Column) -> Column:
    """A payload's time text as an instant; null for times that do not exist, such as month 13.

    Worked out from the date and the digits, as reading it by a pattern takes longer than the rest of a usual payload.
    """
    hour, minute, second = (F.substring(text, start, 2).try_cast("int") for start in (12, 15, 18))
    seconds = F.unix_date(F.substring(text, 1, 10).try_cast("date")) * F.lit(86_400).cast("long") + hour * 3600 + minute * 60 + second
    return F.when(text.rlike(PAYLOAD_TIME_REGEX), F.timestamp_seconds(seconds - PAYLOAD_ZONE_OFFSET_SECONDS))


def _absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit(JSON_NULL_KIND))


def classify_messages(
    messages: DataFrame, value_col: str = "msg_value", arrival_col: str = "arrival_time", lenient: bool = False
) -> DataFrame:
    """All messages with the decoded reading columns, ``speed_reported``, ``time_reported`` and ``reason``.

    ``reason`` is null for a message that decodes, else the first failing check: ``malformed_json``,
    ``unknown_field``, ``missing_key``, ``bad_speed`` or ``bad_timestamp``. Works on batch and streaming frames.
    ``lenient`` ignores unknown fields and also reads ISO timestamps in UTC (``2024-01-31T12:00:00Z``).

    Numbers count by value, however they are written: any whole number is an epoch-millisecond timestamp. Quoted speeds
    are decimal numbers, with or without an exponent; other notations such as ``12d`` or ``0x1p3`` are ``bad_speed``.

    The projections: parse each value once, by the fixed schema or into a VARIANT map, read every field's kind and value once,
    then derive the reading and the reason from those plain columns. Conditions on array elements (``forall``, ``exists``) keep Spark from
    joining the last two into one generated method, which would be too large for the JVM to compile. The result passes
    through a one-row ``inline`` so that a later filter on ``reason`` (accepted or rejected) stays above the decoder instead
    of being pushed into it, which would evaluate the parse again for every field the filter mentions.
    """
    passthrough = [F.col(c) for c in messages.columns]
    text = F.col(value_col).cast("string")
    usual = F.is_valid_utf8(text) & text.rlike(PLAIN_PAYLOAD_REGEX)
    plain = messages.select(*passthrough, F.when(usual, F.from_json(text, PLAIN_PAYLOAD_SCHEMA)).alias(_PLAIN))
    parsed = plain.select(
        *passthrough, _PLAIN, F.when(F.col(_PLAIN).isNull() & F.is_valid_utf8(text), _payload_object(text)).alias(_DOC)
    )

    def either(name: str, otherwise: Column) -> Column:
        return F.coalesce(F.col(_PLAIN)[name], otherwise)

    def kind(name: str, usual_kind: str) -> Column:
        return F.when(F.col(_PLAIN)[name].isNotNull(), F.lit(usual_kind)).otherwise(_kind(name))

    fields = parsed.select(
        *passthrough,
        F.forall(F.array(F.col(_PLAIN).isNull(), F.col(_DOC).isNull()), lambda absent: absent).alias("_malformed"),
        # Set difference is compiled; a condition on each key would be interpreted, a third of the decoding time.
        (F.size(F.array_except(F.map_keys(F.col(_DOC)), F.array(*map(F.lit, PAYLOAD_FIELDS)))) > 0).alias("_unknown"),
        either("ptsId", _text("ptsId")).alias("pts_id"),
        either("plateNumber", _text("plateNumber")).alias("plate_number"),
        either("color", _text("color")).alias("color"),
        either("vehicleType", _text("vehicleType")).alias("vehicle_type"),
        kind("speed", DOUBLE_KIND).alias("_speed_kind"),
        either("speed", _number("speed", "double")).alias("_speed_number"),
        _text("speed").alias("_speed_text"),
        kind("timestamp", STRING_KIND).alias("_time_kind"),
        _number("timestamp", "double").alias("_time_number"),
        _number("timestamp", "long").alias("_time_millis"),
        either("timestamp", _text("timestamp")).alias("_time_text"),
    )
    speed_kind, time_kind = F.col("_speed_kind"), F.col("_time_kind")
    speed = (
        F.when(_absent_or_null(speed_kind), F.lit(0.0))
        .when(speed_kind.rlike(NUMBER_KIND_REGEX), F.col("_speed_number"))
        .when((speed_kind == F.lit(STRING_KIND)) & F.col("_speed_text").rlike(NUMBER_TEXT_REGEX), F.col("_speed_text").try_cast("double"))
    )
    speed = F.when(~F.isnan(speed) & (F.abs(speed) != float("inf")), speed)
    time_text = F.col("_time_text")
    from_text = _payload_time(time_text)
    if lenient:
        iso = F.when(time_text.rlike(ISO_TIME_REGEX), F.try_to_timestamp(time_text, F.lit(ISO_TIME_PATTERN)))
        from_text = F.coalesce(from_text, iso)
    millis = F.col("_time_millis")
    whole = time_kind.rlike(INTEGER_KIND_REGEX) | ((time_kind == F.lit(DOUBLE_KIND)) & (F.col("_time_number") % 1 == 0))
    event_time = (
        F.when(_absent_or_null(time_kind), F.col(arrival_col))
        .when(time_kind == F.lit(STRING_KIND), from_text)
        .when(whole, F.when(millis.between(-LARGEST_EPOCH_MILLIS, LARGEST_EPOCH_MILLIS), F.timestamp_millis(millis)))
    )
    # The decoded columns of the required payload fields ptsId, plateNumber and vehicleType.
    missing_key = F.exists(F.array("pts_id", "plate_number", "vehicle_type"), lambda text: F.coalesce(text, F.lit("")) == F.lit(""))
    derived = fields.select(
        *passthrough,
        "pts_id", "plate_number", "color", speed.alias("speed"), "vehicle_type", event_time.alias("event_time"),
        (~_absent_or_null(speed_kind)).alias("speed_reported"),
        (~_absent_or_null(time_kind)).alias("time_reported"),
        "_malformed", "_unknown", missing_key.alias("_missing_key"),
    )
    reason = (
        F.when(F.col("_malformed"), F.lit("malformed_json"))
        .when(F.lit(not lenient) & F.col("_unknown"), F.lit("unknown_field"))
        .when(F.col("_missing_key"), F.lit("missing_key"))
        .when(F.col("speed").isNull(), F.lit("bad_speed"))
        .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
    )
    out_cols = [*messages.columns, *READING_COLUMNS[:-1], "speed_reported", "time_reported"]
    out_cols = [c for c in dict.fromkeys(out_cols)]
    return derived.select(F.inline(F.array(F.struct(*[F.col(c) for c in out_cols], reason.alias("reason")))))


def accepted(classified: DataFrame, with_flags: bool = False) -> DataFrame:
    """The decoded half of ``classify_messages``."""
    extra = ("speed_reported", "time_reported") if with_flags else ()
    return classified.where(F.col("reason").isNull()).select(*DECODED_COLUMNS, *extra)


def rejected(classified: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """The quarantined half of ``classify_messages``: the payload byte for byte and why it was refused."""
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "topic_partition", "msg_offset", F.col(value_col).alias("payload"), "reason", "arrival_time"
    )


def decode_readings(messages: DataFrame, with_flags: bool = False) -> DataFrame:
    """Typed readings of the messages that decode; the input of every traffic analysis.

    One row per accepted message (retries stay separate rows). Text fields are kept exactly as sent.
    ``with_flags`` adds ``speed_reported`` and ``time_reported``: whether the payload carried those fields.
    """
    needed = messages.select(*MESSAGE_PLACE, "msg_value", "arrival_time")
    return accepted(classify_messages(needed), with_flags)


def rejected_readings(messages: DataFrame) -> DataFrame:
    """The messages that do not decode, each with the first reason it fails."""
    return rejected(classify_messages(messages.select(*MESSAGE_PLACE, "msg_value", "arrival_time")))


def recovered_readings(rejects: DataFrame) -> DataFrame:
    """Readings won back from ``rejected_readings`` by lenient decoding, with the ``reason`` they were refused for.

    Sensors whose firmware adds a field or sends ISO timestamps lose no sightings; all other checks still hold.
    """
    messages = rejects.where(F.col("reason").isin("unknown_field", "bad_timestamp")).select(
        *MESSAGE_PLACE, F.col("payload").alias("msg_value"), "arrival_time", F.col("reason").alias("refused_for")
    )
    again = classify_messages(messages, lenient=True).where(F.col("reason").isNull())
    return again.select(*DECODED_COLUMNS, F.col("refused_for").alias("reason"))
