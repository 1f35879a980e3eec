"""DuckDB statements of what the batch jobs return, used by the tests to check the Spark plans.

Each constant is one SELECT over DuckDB views named like the tables (``plate_messages``, ``sighting_history``,
``offset_commits``, ``average_speed_traffic`` ...). They restate the rules in plain SQL, with windows listed
explicitly, so they share no code with the Spark side. Timestamps are TIMESTAMPTZ; dates are UTC dates.
"""

from plateflow.sources.oracle_sql import (
    CLASSIFIED_MESSAGES_CTE,
    DECODED_READINGS_SQL,
    READINGS_CTE,
    REJECTED_READINGS_SQL,
)

_TS = "(make_timestamp({us}) AT TIME ZONE 'UTC')"


def _ts(us: str) -> str:
    return _TS.format(us=us)


# Readings with the 5 s interval each falls in.
_INTERVALS_CTE = READINGS_CTE + f""",
intervals AS (
  SELECT pts_id, vehicle_type, {_ts("(epoch_us(event_time) // 5000000) * 5000000 + 5000000")} AS window_end,
         count(*) AS total_count
  FROM readings GROUP BY ALL
)"""

# Running totals that restart after more than 3600 s between a key's consecutive non-empty intervals.
_EXPIRING_CTE = _INTERVALS_CTE + """,
flagged AS (
  SELECT *, CASE WHEN prev_end IS NULL OR epoch_us(window_end) - epoch_us(prev_end) > 3600000000 THEN 1 ELSE 0 END AS starts
  FROM (SELECT *, lag(window_end) OVER (PARTITION BY pts_id, vehicle_type ORDER BY window_end) AS prev_end FROM intervals)
),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY pts_id, vehicle_type ORDER BY window_end) AS run FROM flagged
),
expiring AS (
  SELECT pts_id, vehicle_type, window_end,
         sum(total_count) OVER (PARTITION BY pts_id, vehicle_type, run ORDER BY window_end) AS total_count
  FROM runs
)"""


def _window_counts_cte(time_col: str, source: str = "readings") -> str:
    return f"""wcounts AS (
  SELECT pts_id, vehicle_type, {_ts("e - 30000000")} AS window_start, {_ts("e")} AS window_end, count(*) AS total_count
  FROM (SELECT pts_id, vehicle_type, (epoch_us({time_col}) // 10000000) * 10000000 - j * 10000000 + 30000000 AS e
        FROM {source}, range(3) AS g(j))
  GROUP BY ALL
)"""


def _average_speed_cte(time_col: str, source: str = "readings") -> str:
    return f"""averages AS (
  SELECT pts_id, {_ts("e")} AS window_end, count(*) AS reading_count, sum(speed) / count(*) AS average_speed
  FROM (SELECT pts_id, speed, (epoch_us({time_col}) // 30000000) * 30000000 - j * 30000000 + 1800000000 AS e
        FROM {source}, range(60) AS g(j))
  GROUP BY ALL
)"""


def _alerts_cte(time_col: str, source: str = "readings") -> str:
    return f"""sets AS (
  SELECT plate_number, {_ts("e")} AS window_end, list_sort(list_distinct(list(pts_id))) AS sensors
  FROM (SELECT plate_number, pts_id, (epoch_us({time_col}) // 10000000) * 10000000 - j * 10000000 + 120000000 AS e
        FROM {source}, range(12) AS g(j))
  GROUP BY ALL
),
alerts AS (
  SELECT plate_number, window_end, array_to_string(sensors, ',') AS duplicates, CAST(len(sensors) AS BIGINT) AS totalcount
  FROM sets WHERE len(sensors) >= 2
)"""


_HISTORY_CTE = """history AS (
  SELECT DISTINCT pts_id, plate_number, color, coalesce(speed, 0.0) AS speed, vehicle_type, event_time, arrival_time
  FROM (SELECT DISTINCT * FROM sighting_history)
)"""

_RECORDDATE = "strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%d')"


def _recorddate(c: str) -> str:
    return _RECORDDATE.format(c=c)


def _newest_count_table(source: str) -> str:
    return f"""SELECT pts_id AS ptsid, vehicle_type AS vehicletype,
       arg_max(total_count, window_end) AS totalcount, max(window_end) AS time_stamp, {_recorddate("window_end")} AS recorddate
FROM {source} GROUP BY pts_id, vehicle_type, {_recorddate("window_end")}"""


def _plate_alert_table(source: str) -> str:
    return f"""SELECT plate_number AS platenumber, duplicates, max(totalcount) AS totalcount, max(window_end) AS time_stamp,
       {_recorddate("window_end")} AS recorddate
FROM {source} GROUP BY plate_number, {_recorddate("window_end")}, duplicates"""


_AS_OF = "TIMESTAMPTZ '2026-05-07 12:00:00+00'"
_CUTOVER = "TIMESTAMPTZ '2026-05-04 00:00:00+00'"

INTERVAL_COUNTS_SQL = "WITH " + _INTERVALS_CTE + "\nSELECT * FROM intervals"

RUNNING_TOTALS_SQL = "WITH " + _INTERVALS_CTE + """
SELECT pts_id, vehicle_type, window_end,
       sum(total_count) OVER (PARTITION BY pts_id, vehicle_type ORDER BY window_end) AS total_count
FROM intervals"""

EXPIRING_TOTALS_SQL = "WITH " + _EXPIRING_CTE + "\nSELECT * FROM expiring"

WINDOW_COUNTS_SQL = "WITH " + READINGS_CTE + ",\n" + _window_counts_cte("event_time") + "\nSELECT * FROM wcounts"

WINDOW_COUNTS_BY_ARRIVAL_SQL = (
    "WITH " + READINGS_CTE + ",\n" + _window_counts_cte("arrival_time") + "\nSELECT * FROM wcounts"
)

AVERAGE_SPEED_SQL = "WITH " + READINGS_CTE + ",\n" + _average_speed_cte("event_time") + "\nSELECT * FROM averages"

AVERAGE_SPEED_BY_ARRIVAL_SQL = (
    "WITH " + READINGS_CTE + ",\n" + _average_speed_cte("arrival_time") + "\nSELECT * FROM averages"
)

PLATE_SENSOR_SETS_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + "\nSELECT * FROM sets"

PLATE_ALERTS_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + "\nSELECT * FROM alerts"

PLATE_ALERTS_BY_ARRIVAL_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("arrival_time") + "\nSELECT * FROM alerts"

TOTAL_TRAFFIC_TABLE_SQL = "WITH " + _EXPIRING_CTE + "\n" + _newest_count_table("expiring")

TOTAL_TRAFFIC_AS_OF_SQL = (
    "WITH " + _EXPIRING_CTE + "\n" + _newest_count_table(f"(SELECT * FROM expiring WHERE window_end <= {_AS_OF})")
)

WINDOW_TRAFFIC_TABLE_SQL = (
    "WITH " + READINGS_CTE + ",\n" + _window_counts_cte("event_time") + "\n" + _newest_count_table("wcounts")
)

WINDOW_TRAFFIC_AS_OF_SQL = (
    "WITH " + READINGS_CTE + ",\n" + _window_counts_cte("event_time") + "\n"
    + _newest_count_table(f"(SELECT * FROM wcounts WHERE window_end <= {_AS_OF})")
)

PLATE_ALERT_TABLE_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + "\n" + _plate_alert_table("alerts")

PLATE_ALERT_AS_OF_SQL = (
    "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + "\n"
    + _plate_alert_table(f"(SELECT * FROM alerts WHERE window_end <= {_AS_OF})")
)

AVERAGE_SPEED_TABLE_SQL = "WITH " + READINGS_CTE + ",\n" + _average_speed_cte("event_time") + f"""
SELECT pts_id AS ptsid, average_speed AS averagespeed, window_end AS time_stamp, {_recorddate("window_end")} AS recorddate
FROM averages"""

SENSOR_READINGS_SQL = DECODED_READINGS_SQL + "\nWHERE pts_id = 'LPR1'"

SENSOR_TYPE_DAILY_COUNTS_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, vehicle_type, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS sightings, count(DISTINCT plate_number) AS distinct_plates
FROM readings GROUP BY ALL"""

VEHICLE_MIX_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, event_date, vehicle_type, sightings,
       sightings / sum(sightings) OVER (PARTITION BY pts_id, event_date) AS share
FROM (SELECT pts_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, vehicle_type, count(*) AS sightings
      FROM readings GROUP BY ALL)"""

BUSIEST_WINDOWS_SQL = "WITH " + READINGS_CTE + ",\n" + _window_counts_cte("event_time") + """
SELECT CAST(row_number() OVER (ORDER BY total_count DESC, window_end, pts_id, vehicle_type) AS INTEGER) AS rank,
       pts_id, vehicle_type, window_end, total_count
FROM wcounts ORDER BY rank LIMIT 10"""

PEAK_WINDOW_PER_SENSOR_SQL = "WITH " + READINGS_CTE + """,
sensor_windows AS (
  SELECT pts_id, e, count(*) AS n
  FROM (SELECT pts_id, (epoch_us(event_time) // 10000000) * 10000000 - j * 10000000 + 30000000 AS e
        FROM readings, range(3) AS g(j))
  GROUP BY ALL
)
SELECT pts_id, """ + _ts("arg_max(e, (n, -e))") + """ AS window_end, max(n) AS peak_count
FROM sensor_windows GROUP BY pts_id"""

HISTORY_AND_STREAM_WINDOW_COUNTS_SQL = "WITH " + READINGS_CTE + ",\n" + _HISTORY_CTE + f""",
combined AS (
  SELECT pts_id, vehicle_type, event_time FROM history WHERE event_time < {_CUTOVER}
  UNION ALL
  SELECT pts_id, vehicle_type, event_time FROM readings WHERE event_time >= {_CUTOVER}
),
""" + _window_counts_cte("event_time", "combined") + "\nSELECT * FROM wcounts"

HOURLY_SPEED_BY_SENSOR_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, vehicle_type, """ + _ts("(epoch_us(event_time) // 3600000000) * 3600000000") + """ AS hour_start,
       count(*) AS readings, avg(speed) AS average_speed, max(speed) AS max_speed
FROM readings GROUP BY ALL"""

SENSOR_ACTIVITY_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, count(*) AS readings, count(DISTINCT plate_number) AS distinct_plates,
       min(event_time) AS first_event, max(event_time) AS last_event,
       avg((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6) AS mean_delay_seconds
FROM readings GROUP BY pts_id"""

SENSOR_OUTAGES_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, gap_start, gap_end, CAST(trunc((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6) AS BIGINT) AS gap_seconds
FROM (SELECT pts_id, lag(event_time) OVER (PARTITION BY pts_id ORDER BY event_time) AS gap_start, event_time AS gap_end
      FROM (SELECT DISTINCT pts_id, event_time FROM readings))
WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000"""

LATE_ARRIVALS_SQL = "WITH " + READINGS_CTE + """,
marked AS (
  SELECT *, """ + _ts(
    "epoch_us(max(event_time) OVER (ORDER BY epoch_us(arrival_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 10000000"
) + """ AS watermark
  FROM readings
)
SELECT topic, topic_partition, msg_offset, pts_id, event_time, arrival_time, watermark,
       (epoch_us(watermark) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM marked WHERE event_time < watermark"""

PARTITION_OFFSET_RANGES_SQL = """
SELECT topic, topic_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM plate_messages GROUP BY topic, topic_partition"""

RETRIED_MESSAGES_SQL = """
SELECT topic, topic_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies,
       (epoch_us(max(arrival_time)) - epoch_us(min(arrival_time))) / 1e6 AS spread_seconds
FROM plate_messages
WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
GROUP BY topic, topic_partition, msg_key, msg_value
HAVING count(*) >= 2"""

REJECT_REASON_COUNTS_SQL = "WITH " + CLASSIFIED_MESSAGES_CTE + """
SELECT arrival_date, reason, rejected, rejected / sum(rejected) OVER (PARTITION BY arrival_date) AS share
FROM (SELECT CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS arrival_date, reason, count(*) AS rejected
      FROM classified_messages GROUP BY ALL)
QUALIFY reason IS NOT NULL"""

BATCH_PROGRESS_SQL = """
SELECT query_name, batch_id, count(*) AS partitions, sum(end_offset - start_offset) AS messages,
       count(*) FILTER (WHERE end_offset = start_offset) AS empty_partitions,
       bool_and(committed) AS committed, max(committed_at) AS committed_at
FROM offset_commits GROUP BY query_name, batch_id"""

RESTART_PENDING_OFFSETS_SQL = """
WITH last_batch AS (
  SELECT query_name, max(batch_id) AS last_committed_batch FROM offset_commits WHERE committed GROUP BY query_name
),
parts AS (SELECT DISTINCT query_name, topic, topic_partition FROM offset_commits),
resume AS (
  SELECT p.query_name, p.topic, p.topic_partition, l.last_committed_batch,
         CASE WHEN l.last_committed_batch IS NOT NULL
              THEN (SELECT c.end_offset FROM offset_commits c WHERE c.query_name = p.query_name AND c.topic = p.topic
                    AND c.topic_partition = p.topic_partition AND c.batch_id = l.last_committed_batch)
              ELSE (SELECT c.start_offset FROM offset_commits c WHERE c.query_name = p.query_name AND c.topic = p.topic
                    AND c.topic_partition = p.topic_partition AND c.batch_id = 0)
         END AS resume_offset,
         (SELECT arg_max(c.end_offset, c.batch_id) FROM offset_commits c WHERE c.query_name = p.query_name
                 AND c.topic = p.topic AND c.topic_partition = p.topic_partition AND NOT c.committed) AS planned_end
  FROM parts p LEFT JOIN last_batch l USING (query_name)
)
SELECT r.query_name, r.topic, r.topic_partition, r.last_committed_batch, r.resume_offset,
       (SELECT count(*) FROM plate_messages m WHERE m.topic = r.topic AND m.topic_partition = r.topic_partition
               AND m.msg_offset >= r.resume_offset) AS pending_messages,
       r.planned_end
FROM resume r"""

REPEAT_ALERT_PLATES_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + """
SELECT plate_number, count(*) AS alert_windows, count(DISTINCT CAST(window_end AT TIME ZONE 'UTC' AS DATE)) AS alert_days,
       max(totalcount) AS max_sensors,
       CAST(len(list_distinct(flatten(list(string_split(duplicates, ','))))) AS BIGINT) AS sensors_seen
FROM alerts GROUP BY plate_number"""

ALERT_SENSOR_PAIRS_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + """,
members AS (SELECT plate_number, window_end, unnest(string_split(duplicates, ',')) AS s FROM alerts)
SELECT a.s AS sensor_a, b.s AS sensor_b, count(*) AS alert_windows, count(DISTINCT a.plate_number) AS plates,
       min(a.window_end) AS first_window_end, max(a.window_end) AS last_window_end
FROM members a JOIN members b ON a.plate_number = b.plate_number AND a.window_end = b.window_end AND a.s < b.s
GROUP BY a.s, b.s"""

ALERT_SIGHTINGS_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + """
SELECT a.plate_number, a.window_end, a.duplicates, r.topic, r.topic_partition, r.msg_offset, r.pts_id, r.event_time, r.speed
FROM alerts a JOIN readings r
  ON r.plate_number = a.plate_number
 AND r.event_time >= a.window_end - INTERVAL 120 SECOND AND r.event_time < a.window_end"""

DAILY_SENSOR_SUMMARY_SQL = "WITH " + READINGS_CTE + ",\n" + _alerts_cte("event_time") + """,
daily AS (
  SELECT pts_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS sightings,
         count(DISTINCT plate_number) AS distinct_plates, avg(speed) AS average_speed
  FROM readings GROUP BY ALL
),
alert_days AS (
  SELECT s AS pts_id, CAST(window_end AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS alert_windows
  FROM (SELECT window_end, unnest(list_distinct(string_split(duplicates, ','))) AS s FROM alerts) GROUP BY ALL
),
sensor_windows AS (
  SELECT pts_id, e, count(*) AS n
  FROM (SELECT pts_id, (epoch_us(event_time) // 10000000) * 10000000 - j * 10000000 + 30000000 AS e
        FROM readings, range(3) AS g(j))
  GROUP BY ALL
),
peaks AS (
  SELECT pts_id, CAST(""" + _ts("e") + """ AT TIME ZONE 'UTC' AS DATE) AS event_date, max(n) AS peak_window_count
  FROM sensor_windows GROUP BY ALL
)
SELECT d.pts_id, d.event_date, d.sightings, d.distinct_plates, d.average_speed,
       coalesce(a.alert_windows, 0) AS alert_windows, p.peak_window_count
FROM daily d LEFT JOIN alert_days a USING (pts_id, event_date) LEFT JOIN peaks p USING (pts_id, event_date)"""

PLATE_DAILY_PATHS_SQL = "WITH " + READINGS_CTE + """,
ordered AS (
  SELECT plate_number, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, pts_id, event_time,
         lag(pts_id) OVER (PARTITION BY plate_number, CAST(event_time AT TIME ZONE 'UTC' AS DATE)
                           ORDER BY event_time, pts_id) AS prev
  FROM readings
)
SELECT plate_number, event_date,
       list(pts_id ORDER BY event_time, pts_id) FILTER (WHERE prev IS NULL OR prev <> pts_id) AS path,
       count(*) AS sightings, min(event_time) AS first_event, max(event_time) AS last_event
FROM ordered GROUP BY plate_number, event_date"""

SPEED_HISTORY_SQL = """
SELECT ptsid, time_stamp, averagespeed, recorddate,
       CAST(row_number() OVER (ORDER BY time_stamp DESC NULLS LAST) AS INTEGER) AS rank
FROM average_speed_traffic WHERE ptsid = 'LPR1'"""

LATEST_AVERAGE_SPEED_SQL = """
SELECT ptsid, arg_max(averagespeed, time_stamp) AS averagespeed, max(time_stamp) AS time_stamp,
       arg_max(recorddate, time_stamp) AS recorddate
FROM average_speed_traffic WHERE time_stamp IS NOT NULL GROUP BY ptsid"""


def _upsert(existing: str, produced_cte: str, produced: str, key: str, columns: str) -> str:
    return f"""WITH {produced_cte},
produced AS ({produced})
SELECT {columns} FROM {existing} e WHERE NOT EXISTS (SELECT 1 FROM produced p WHERE {key})
UNION ALL
SELECT {columns} FROM produced"""


_TRAFFIC_COLUMNS = "ptsid, vehicletype, totalcount, time_stamp, recorddate"
_TRAFFIC_KEY = "p.ptsid = e.ptsid AND p.recorddate = e.recorddate AND p.vehicletype = e.vehicletype"

_HISTORY_AS_READINGS = _HISTORY_CTE.replace("history AS (", "readings AS (", 1)

HISTORY_BACKFILL_TOTALS_SQL = _upsert(
    "total_traffic",
    _EXPIRING_CTE.replace(READINGS_CTE, _HISTORY_AS_READINGS, 1),
    _newest_count_table("expiring"),
    _TRAFFIC_KEY,
    _TRAFFIC_COLUMNS,
)

HISTORY_BACKFILL_WINDOW_TRAFFIC_SQL = _upsert(
    "window_traffic",
    _HISTORY_AS_READINGS + ",\n" + _window_counts_cte("event_time"),
    _newest_count_table("wcounts"),
    _TRAFFIC_KEY,
    _TRAFFIC_COLUMNS,
)

HISTORY_BACKFILL_PLATE_ALERTS_SQL = _upsert(
    "plate_alerts",
    _HISTORY_AS_READINGS + ",\n" + _alerts_cte("event_time"),
    _plate_alert_table("alerts"),
    "p.platenumber = e.platenumber AND p.recorddate = e.recorddate AND p.duplicates = e.duplicates",
    "platenumber, duplicates, totalcount, time_stamp, recorddate",
)

HISTORY_BACKFILL_AVERAGE_SPEED_SQL = _upsert(
    "average_speed_traffic",
    _HISTORY_AS_READINGS + ",\n" + _average_speed_cte("event_time"),
    "SELECT pts_id AS ptsid, average_speed AS averagespeed, window_end AS time_stamp, "
    + _recorddate("window_end") + " AS recorddate FROM averages",
    "p.ptsid = e.ptsid AND p.time_stamp = e.time_stamp",
    "ptsid, averagespeed, time_stamp, recorddate",
)

# Query name -> statement, for every batch job that has one.
REFERENCE_SQL = {
    "decode_readings": DECODED_READINGS_SQL,
    "rejected_readings": REJECTED_READINGS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "sensor_readings": SENSOR_READINGS_SQL,
    "interval_counts": INTERVAL_COUNTS_SQL,
    "running_totals": RUNNING_TOTALS_SQL,
    "expiring_totals": EXPIRING_TOTALS_SQL,
    "window_counts": WINDOW_COUNTS_SQL,
    "window_counts_by_arrival": WINDOW_COUNTS_BY_ARRIVAL_SQL,
    "sensor_type_daily_counts": SENSOR_TYPE_DAILY_COUNTS_SQL,
    "vehicle_mix": VEHICLE_MIX_SQL,
    "busiest_windows": BUSIEST_WINDOWS_SQL,
    "peak_window_per_sensor": PEAK_WINDOW_PER_SENSOR_SQL,
    "history_and_stream_window_counts": HISTORY_AND_STREAM_WINDOW_COUNTS_SQL,
    "average_speed": AVERAGE_SPEED_SQL,
    "average_speed_by_arrival": AVERAGE_SPEED_BY_ARRIVAL_SQL,
    "hourly_speed_by_sensor": HOURLY_SPEED_BY_SENSOR_SQL,
    "plate_sensor_sets": PLATE_SENSOR_SETS_SQL,
    "plate_alerts": PLATE_ALERTS_SQL,
    "plate_alerts_by_arrival": PLATE_ALERTS_BY_ARRIVAL_SQL,
    "alert_sensor_pairs": ALERT_SENSOR_PAIRS_SQL,
    "alert_sightings": ALERT_SIGHTINGS_SQL,
    "repeat_alert_plates": REPEAT_ALERT_PLATES_SQL,
    "plate_daily_paths": PLATE_DAILY_PATHS_SQL,
    "total_traffic_table": TOTAL_TRAFFIC_TABLE_SQL,
    "total_traffic_as_of": TOTAL_TRAFFIC_AS_OF_SQL,
    "window_traffic_table": WINDOW_TRAFFIC_TABLE_SQL,
    "window_traffic_as_of": WINDOW_TRAFFIC_AS_OF_SQL,
    "plate_alert_table": PLATE_ALERT_TABLE_SQL,
    "plate_alert_as_of": PLATE_ALERT_AS_OF_SQL,
    "average_speed_table": AVERAGE_SPEED_TABLE_SQL,
    "speed_history": SPEED_HISTORY_SQL,
    "latest_average_speed": LATEST_AVERAGE_SPEED_SQL,
    "retried_messages": RETRIED_MESSAGES_SQL,
    "partition_offset_ranges": PARTITION_OFFSET_RANGES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "sensor_activity": SENSOR_ACTIVITY_SQL,
    "sensor_outages": SENSOR_OUTAGES_SQL,
    "batch_progress": BATCH_PROGRESS_SQL,
    "restart_pending_offsets": RESTART_PENDING_OFFSETS_SQL,
    "daily_sensor_summary": DAILY_SENSOR_SUMMARY_SQL,
    "history_backfill_totals": HISTORY_BACKFILL_TOTALS_SQL,
    "history_backfill_window_traffic": HISTORY_BACKFILL_WINDOW_TRAFFIC_SQL,
    "history_backfill_plate_alerts": HISTORY_BACKFILL_PLATE_ALERTS_SQL,
    "history_backfill_average_speed": HISTORY_BACKFILL_AVERAGE_SPEED_SQL,
}

# The table jobs: the result table over all decoded readings, upserted over the existing table.
TOTAL_TRAFFIC_JOB_SQL = _upsert(
    "total_traffic", _EXPIRING_CTE, _newest_count_table("expiring"), _TRAFFIC_KEY, _TRAFFIC_COLUMNS
)

WINDOW_TRAFFIC_JOB_SQL = _upsert(
    "window_traffic",
    READINGS_CTE + ",\n" + _window_counts_cte("event_time"),
    _newest_count_table("wcounts"),
    _TRAFFIC_KEY,
    _TRAFFIC_COLUMNS,
)

PLATE_ALERT_JOB_SQL = _upsert(
    "plate_alerts",
    READINGS_CTE + ",\n" + _alerts_cte("event_time"),
    _plate_alert_table("alerts"),
    "p.platenumber = e.platenumber AND p.recorddate = e.recorddate AND p.duplicates = e.duplicates",
    "platenumber, duplicates, totalcount, time_stamp, recorddate",
)

AVERAGE_SPEED_JOB_SQL = _upsert(
    "average_speed_traffic",
    READINGS_CTE + ",\n" + _average_speed_cte("event_time"),
    "SELECT pts_id AS ptsid, average_speed AS averagespeed, window_end AS time_stamp, "
    + _recorddate("window_end") + " AS recorddate FROM averages",
    "p.ptsid = e.ptsid AND p.time_stamp = e.time_stamp",
    "ptsid, averagespeed, time_stamp, recorddate",
)

SENSOR_STATUS_BOARD_SQL = f"""
WITH totals AS ({TOTAL_TRAFFIC_JOB_SQL}),
windows AS ({WINDOW_TRAFFIC_JOB_SQL}),
alerts AS ({PLATE_ALERT_JOB_SQL}),
speeds AS ({AVERAGE_SPEED_JOB_SQL}),
sensors AS (
  SELECT ptsid, max(recorddate) AS recorddate, sum(totalcount) AS total_count
  FROM (SELECT *, row_number() OVER (PARTITION BY ptsid, vehicletype ORDER BY recorddate DESC) AS age FROM totals)
  WHERE age = 1 GROUP BY ptsid
),
newest_windows AS (
  SELECT ptsid, sum(totalcount) AS window_count
  FROM (SELECT *, rank() OVER (PARTITION BY ptsid ORDER BY time_stamp DESC) AS age FROM windows WHERE time_stamp IS NOT NULL)
  WHERE age = 1 GROUP BY ptsid
),
newest_speeds AS (
  SELECT ptsid, averagespeed FROM speeds
  QUALIFY row_number() OVER (PARTITION BY ptsid ORDER BY time_stamp DESC) = 1
)
SELECT ptsid, recorddate, total_count, window_count, averagespeed AS average_speed,
       (SELECT count(*) FROM alerts a WHERE a.recorddate = s.recorddate AND list_contains(string_split(a.duplicates, ','), s.ptsid)) AS alerts
FROM sensors s LEFT JOIN newest_windows USING (ptsid) LEFT JOIN newest_speeds USING (ptsid)
"""


def _plate(column: str) -> str:
    white_space = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
    return f"upper(regexp_replace({column}, '{white_space}', '', 'g'))"


REPORTED_PLATE_WATCH_SQL = "WITH " + READINGS_CTE + f"""
SELECT topic, topic_partition, msg_offset, plate_number, pts_id, event_time, count(*) AS earlier_alerts,
       max(time_stamp) AS last_alert, bool_or(list_contains(string_split(duplicates, ','), pts_id)) AS known_sensor
FROM readings JOIN plate_alerts ON {_plate("plate_number")} = {_plate("platenumber")} AND time_stamp <= event_time
GROUP BY ALL
"""

RUNNING_TOTALS_STREAM_SQL = "WITH " + READINGS_CTE + """
SELECT pts_id, vehicle_type, count(*) AS total_count FROM readings GROUP BY ALL"""

READ_MESSAGE_STREAM_SQL = """
SELECT msg_value, topic, topic_partition, msg_offset, arrival_time FROM plate_messages"""

REFERENCE_SQL.update(
    {
        "total_traffic_job": TOTAL_TRAFFIC_JOB_SQL,
        "window_traffic_job": WINDOW_TRAFFIC_JOB_SQL,
        "plate_alert_job": PLATE_ALERT_JOB_SQL,
        "average_speed_job": AVERAGE_SPEED_JOB_SQL,
        "sensor_status_board": SENSOR_STATUS_BOARD_SQL,
        "reported_plate_watch": REPORTED_PLATE_WATCH_SQL,
        "running_totals_stream": RUNNING_TOTALS_STREAM_SQL,
        "read_message_stream": READ_MESSAGE_STREAM_SQL,
    }
)
