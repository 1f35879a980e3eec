"""Rules for the JSON sighting payload a sensor sends.

A payload is one JSON object with at most these six fields. Decoding is strict about which fields may appear and
lenient about how numbers are written, like a default Jackson object mapper bound to a fixed class:
numbers may be quoted, a timestamp may be epoch milliseconds, and ``color`` may be missing.
"""

from __future__ import annotations

# The fields of a sighting payload, in the order the sensors send them.
PAYLOAD_FIELDS = ("ptsId", "plateNumber", "color", "speed", "vehicleType", "timestamp")

# Fields that must be present, non-null and non-empty: the grouping keys of the analyses.
REQUIRED_FIELDS = ("ptsId", "plateNumber", "vehicleType")

# Payload text timestamps, yyyy-MM-dd HH:mm:ss: local time of a fixed UTC-07:00 zone without daylight saving, from year 1 on.
PAYLOAD_TIME_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
PAYLOAD_ZONE_OFFSET_SECONDS = -7 * 3600

# A payload as the sensors usually write it: text fields without escapes, the speed as a plain number, and no other field.
_PLAIN_FIELD = (
    r'"(?:(?:ptsId|plateNumber|color|vehicleType|timestamp)": ?"[^"\\\x00-\x1F]*+"'
    r'|speed": ?(?:0|[1-9][0-9]{0,8})(?:\.[0-9]{1,6})?)'
)
PLAIN_PAYLOAD_REGEX = rf"^\{{{_PLAIN_FIELD}(?:, ?{_PLAIN_FIELD}){{0,5}}\}}\z"
PLAIN_PAYLOAD_SCHEMA = "ptsId string, plateNumber string, color string, speed double, vehicleType string, timestamp string"

# UTC timestamps that some firmware sends instead; only the recovery of rejected payloads reads them.
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
ISO_TIME_REGEX = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"

# Rejection reasons, in the order they are checked; a payload is reported with the first that applies.
REJECT_REASONS = ("malformed_json", "unknown_field", "missing_key", "bad_speed", "bad_timestamp")

# JSON value kinds as Spark's ``schema_of_variant`` names them.
NUMBER_KIND_REGEX = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\))$"
INTEGER_KIND_REGEX = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
DOUBLE_KIND = "DOUBLE"
JSON_NULL_KIND = "VOID"
STRING_KIND = "STRING"

# A number in a quoted speed, blanks around it allowed.
NUMBER_TEXT_REGEX = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Epoch milliseconds that a Spark timestamp (microseconds in 64 bits) holds with room for window arithmetic.
LARGEST_EPOCH_MILLIS = 9_200_000_000_000_000
