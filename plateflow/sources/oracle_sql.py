"""DuckDB statements of what the decoder returns, used to test the Spark jobs.

They run over DuckDB views named like the tables (``plate_messages`` ...) and state the same payload rules
independently of Spark's JSON parser. ``CLASSIFIED_MESSAGES_CTE`` and ``READINGS_CTE`` are ``WITH`` clause
bodies that other statements build on.
"""

CLASSIFIED_MESSAGES_CTE = r"""
msg_text AS (
  SELECT topic, topic_partition, msg_offset, arrival_time, msg_value,
         try(decode(msg_value)) AS txt
  FROM plate_messages
),
msg_doc AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS doc
  FROM msg_text
),
msg_fields AS (
  SELECT *,
         json_type(doc, '$.speed') AS speed_kind,
         json_type(doc, '$.timestamp') AS time_kind,
         json_extract_string(doc, '$.timestamp') AS time_text,
         json_extract_string(doc, '$.ptsId') AS pts_id,
         json_extract_string(doc, '$.plateNumber') AS plate_number,
         json_extract_string(doc, '$.color') AS color,
         json_extract_string(doc, '$.vehicleType') AS vehicle_type
  FROM msg_doc
),
msg_values AS (
  SELECT *,
         CASE WHEN speed_kind IS NULL OR speed_kind = 'NULL' THEN 0.0
              WHEN speed_kind IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(doc, '$.speed') AS DOUBLE)
              WHEN speed_kind = 'VARCHAR' THEN try_cast(json_extract_string(doc, '$.speed') AS DOUBLE)
         END AS speed,
         CASE WHEN time_kind IS NULL OR time_kind = 'NULL' THEN arrival_time
              WHEN time_kind IN ('UBIGINT', 'BIGINT') THEN
                   make_timestamp(CAST(json_extract(doc, '$.timestamp') AS BIGINT) * 1000) AT TIME ZONE 'UTC'
              WHEN time_kind = 'VARCHAR' AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
                   (try_strptime(time_text, '%Y-%m-%d %H:%M:%S') + INTERVAL 7 HOUR) AT TIME ZONE 'UTC'
         END AS event_time,
         NOT (speed_kind IS NULL OR speed_kind = 'NULL') AS speed_reported,
         NOT (time_kind IS NULL OR time_kind = 'NULL') AS time_reported
  FROM msg_fields
),
classified_messages AS (
  SELECT *,
         CASE WHEN doc IS NULL THEN 'malformed_json'
              WHEN len(list_filter(json_keys(doc), lambda k: k NOT IN ('ptsId', 'plateNumber', 'color', 'speed', 'vehicleType', 'timestamp'))) > 0 THEN 'unknown_field'
              WHEN coalesce(pts_id, '') = '' OR coalesce(plate_number, '') = '' OR coalesce(vehicle_type, '') = '' THEN 'missing_key'
              WHEN speed IS NULL THEN 'bad_speed'
              WHEN event_time IS NULL THEN 'bad_timestamp'
         END AS reason
  FROM msg_values
)"""

READINGS_CTE = CLASSIFIED_MESSAGES_CTE + r""",
readings AS (
  SELECT topic, topic_partition, msg_offset, pts_id, plate_number, color, speed, vehicle_type,
         event_time, arrival_time, speed_reported, time_reported
  FROM classified_messages WHERE reason IS NULL
)"""

DECODED_READINGS_SQL = "WITH " + READINGS_CTE + r"""
SELECT topic, topic_partition, msg_offset, pts_id, plate_number, color, speed, vehicle_type, event_time, arrival_time
FROM readings"""

REJECTED_READINGS_SQL = "WITH " + CLASSIFIED_MESSAGES_CTE + r"""
SELECT topic, topic_partition, msg_offset, msg_value AS payload, reason, arrival_time
FROM classified_messages WHERE reason IS NOT NULL"""
