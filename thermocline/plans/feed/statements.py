"""The feed reports stated in SQL for DuckDB over ``feed_messages``, ``unit_factors`` and ``stations``."""

FEED_CTE = r"""
msgs AS (
  SELECT partition, msg_offset, broker_ts, payload,
         CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'empty'
              WHEN NOT json_valid(payload) THEN 'malformed'
              WHEN json_type(payload) <> 'OBJECT' THEN 'malformed' END AS pre_reason
  FROM feed_messages
),
fields AS (
  SELECT *,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.reading_id') END AS t_rid,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.station') END AS t_station,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.observed_at') END AS t_obs,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.variable') END AS t_var,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.value') END AS t_value,
    CASE WHEN pre_reason IS NULL THEN json_type(payload, '$.unit') END AS t_unit,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.station') END AS s_station,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.observed_at') END AS s_obs,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.variable') END AS s_var,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.value') END AS s_value,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.unit') END AS s_unit,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.qc') END AS qc,
    CASE WHEN pre_reason IS NULL THEN json_extract_string(payload, '$.reading_id') END AS s_rid
  FROM msgs
),
typed AS (
  SELECT *,
    CASE WHEN t_rid IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(s_rid AS BIGINT) END AS reading_id,
    CASE WHEN t_value IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s_value AS DOUBLE)
         WHEN t_value = 'VARCHAR' AND regexp_full_match(trim(s_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
           THEN CAST(trim(s_value) AS DOUBLE) END AS value,
    CASE WHEN t_obs = 'VARCHAR' AND regexp_full_match(s_obs, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
           THEN try_strptime(s_obs, '%Y-%m-%dT%H:%M:%SZ')
         WHEN t_obs = 'VARCHAR' AND regexp_full_match(s_obs, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(s_obs, '%Y-%m-%d %H:%M:%S') END AS observed_naive
  FROM fields
),
classified AS (
  SELECT *,
    coalesce(pre_reason,
      CASE WHEN t_rid IS NULL OR t_rid = 'NULL' OR t_obs IS NULL OR t_obs = 'NULL' OR t_value IS NULL OR t_value = 'NULL'
                OR t_station IS DISTINCT FROM 'VARCHAR' OR trim(s_station) = ''
                OR t_var IS DISTINCT FROM 'VARCHAR' OR trim(s_var) = ''
                OR t_unit IS DISTINCT FROM 'VARCHAR' OR trim(s_unit) = '' THEN 'missing_field'
           WHEN value IS NULL OR reading_id IS NULL THEN 'bad_value'
           WHEN observed_naive IS NULL THEN 'bad_timestamp' END) AS reason,
    timezone('UTC', observed_naive) AS observed_at,
    upper(trim(s_station)) AS station
  FROM typed
),
readings AS (
  SELECT partition, msg_offset, reading_id, station, observed_at, s_var AS variable, value, s_unit AS unit, qc, broker_ts
  FROM classified WHERE reason IS NULL
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY broker_ts, partition, msg_offset) AS rn FROM readings
  ) WHERE rn = 1
),
conv AS (
  SELECT d.reading_id, d.station, d.observed_at, d.variable, d.qc, d.value * u.scale + u."offset" AS value_base,
         u.base_unit, d.broker_ts
  FROM dedup d LEFT JOIN unit_factors u ON d.unit = u.unit
),
judged AS (
  SELECT *,
    CASE WHEN value_base IS NULL THEN 'unknown_unit'
         WHEN variable NOT IN ('air_temp', 'co2_ppm', 'pressure', 'precip') THEN 'unknown_variable'
         WHEN NOT ((variable = 'air_temp' AND value_base BETWEEN -90 AND 60)
                OR (variable = 'co2_ppm' AND value_base BETWEEN 250 AND 1000)
                OR (variable = 'pressure' AND value_base BETWEEN 850 AND 1090)
                OR (variable = 'precip' AND value_base BETWEEN 0 AND 500)) THEN 'out_of_range' END AS reason
  FROM conv
),
clean AS (SELECT * FROM judged WHERE reason IS NULL AND qc = 'ok'),
st AS (SELECT upper(trim(station_code)) AS station, upper(trim(country_code)) AS country FROM stations),
day_means AS (
  SELECT station, CAST(timezone('UTC', observed_at) AS DATE) AS day, avg(value_base) AS daily_mean_c
  FROM clean WHERE variable = 'air_temp' GROUP BY ALL
)"""

_WITH = "WITH" + FEED_CTE

READ_JSON_FEED_SQL = _WITH + """
SELECT partition, msg_offset, reading_id, station, observed_at, variable, value, unit, qc, broker_ts FROM readings
"""

QUARANTINE_BAD_FEED_MESSAGES_SQL = _WITH + """
SELECT partition, msg_offset, payload, reason, broker_ts FROM classified WHERE reason IS NOT NULL
"""

DEDUP_FEED_READINGS_SQL = _WITH + """
SELECT partition, msg_offset, reading_id, station, observed_at, variable, value, unit, qc, broker_ts FROM dedup
"""

STANDARDIZE_READING_UNITS_SQL = _WITH + """
SELECT reading_id, station, observed_at, variable, qc, value_base, base_unit FROM conv
"""

IMPLAUSIBLE_READINGS_SQL = _WITH + """
SELECT reading_id, station, variable, value_base, reason FROM judged WHERE reason IS NOT NULL
"""

STATION_HOURLY_MEANS_SQL = _WITH + """
SELECT station, variable, date_trunc('hour', observed_at) AS hour_start, avg(value_base) AS mean_value,
       min(value_base) AS min_value, max(value_base) AS max_value, count(*) AS readings
FROM clean GROUP BY ALL
"""

STATION_DAILY_STATS_SQL = _WITH + """
SELECT station, variable, CAST(timezone('UTC', observed_at) AS DATE) AS day, avg(value_base) AS mean_value,
       min(value_base) AS min_value, max(value_base) AS max_value, count(*) AS readings
FROM clean GROUP BY ALL
"""

STATION_REPORTING_GAPS_SQL = _WITH + """
SELECT station, gap_start, gap_end, epoch(gap_end - gap_start) / 3600.0 AS gap_hours FROM (
  SELECT station, lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS gap_start, observed_at AS gap_end
  FROM (SELECT DISTINCT station, observed_at FROM clean WHERE variable = 'air_temp')
) WHERE gap_start IS NOT NULL AND epoch(gap_end - gap_start) > 6 * 3600
"""

LATE_READING_REPORT_SQL = _WITH + """
SELECT day, count(*) AS readings, count(*) FILTER (WHERE lateness_s > 3600) AS late_over_1h,
       count(*) FILTER (WHERE lateness_s > 86400) AS late_over_1d, count(*) FILTER (WHERE lateness_s < 0) AS ahead,
       max(lateness_s) AS max_lateness_s
FROM (SELECT CAST(timezone('UTC', observed_at) AS DATE) AS day,
             CAST(floor(epoch(broker_ts)) AS BIGINT) - CAST(floor(epoch(observed_at)) AS BIGINT) AS lateness_s FROM dedup)
GROUP BY day
"""

FEED_PARTITION_REPORT_SQL = """
SELECT partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS offset_gaps,
       count(*) FILTER (WHERE msg_key IS NULL) AS null_keys, max(broker_ts) AS max_broker_ts,
       count(*) FILTER (WHERE broker_ts < prev_ts) AS out_of_order
FROM (SELECT *, lag(broker_ts) OVER (PARTITION BY partition ORDER BY msg_offset) AS prev_ts FROM feed_messages)
GROUP BY partition
"""

COUNTRY_DAILY_TEMPERATURE_SQL = _WITH + """
SELECT s.country, d.day, avg(d.daily_mean_c) AS mean_temp_c, count(*) AS stations
FROM day_means d JOIN st s ON d.station = s.station WHERE s.country IS NOT NULL GROUP BY ALL
"""

STATION_DAILY_ANOMALY_SQL = _WITH + """
SELECT station, day, daily_mean_c, avg(daily_mean_c) OVER (PARTITION BY station) AS baseline_c,
       daily_mean_c - avg(daily_mean_c) OVER (PARTITION BY station) AS anomaly_c
FROM day_means
"""

STATION_TEMPERATURE_TREND_SQL = _WITH + """
SELECT station, count(*) AS days, regr_slope(daily_mean_c, CAST(day - DATE '2024-01-01' AS DOUBLE)) AS slope_c_per_day
FROM day_means GROUP BY station HAVING count(*) >= 2
"""

FEED_FIELD_PRESENCE_SQL = """
WITH objs AS (
  SELECT payload FROM feed_messages WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), keys AS (
  SELECT payload, unnest(json_keys(payload)) AS field FROM objs
)
SELECT field, count(*) AS messages,
       count(*) FILTER (WHERE json_type(payload, '$."' || field || '"') = 'NULL') AS null_values,
       count(*) / (SELECT count(*) FROM objs) AS share
FROM keys GROUP BY field
"""

WRITE_PARTITIONED_READINGS_SQL = _WITH + """
SELECT reading_id, station, observed_at, variable, qc, value_base, base_unit,
       CAST(timezone('UTC', observed_at) AS DATE) AS day
FROM conv
"""

# Compares all pairs of stations.
STATION_NEIGHBOUR_CHECK_SQL = _WITH + """,
places AS (
  SELECT upper(trim(station_code)) AS station, arg_min(radians(latitude), station_id) AS lat, arg_min(radians(longitude), station_id) AS lon
  FROM stations GROUP BY ALL
),
near AS (
  SELECT a.station, b.station AS neighbour FROM places a JOIN places b ON a.station <> b.station
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY
    pow(sin((b.lat - a.lat) / 2), 2) + cos(b.lat) * cos(a.lat) * pow(sin((b.lon - a.lon) / 2), 2), b.station) <= 5
)
SELECT d.station, d.day, any_value(d.daily_mean_c) AS daily_mean_c, avg(o.daily_mean_c) AS neighbour_mean_c, count(*) AS neighbours,
       any_value(d.daily_mean_c) - avg(o.daily_mean_c) AS difference_c
FROM day_means d JOIN near n ON n.station = d.station JOIN day_means o ON o.station = n.neighbour AND o.day = d.day
GROUP BY d.station, d.day HAVING count(*) >= 3
"""

GRIDDED_DAILY_TEMPERATURE_SQL = _WITH + """,
places AS (
  SELECT upper(trim(station_code)) AS station, arg_min({'lat': latitude, 'lon': longitude}, station_id) AS place FROM stations GROUP BY ALL
),
cells AS (
  SELECT station, CASE WHEN place.lat = 90 THEN 85 ELSE CAST(floor(place.lat / 5) * 5 AS INTEGER) END AS south_lat,
         CASE WHEN place.lon = 180 THEN -180 ELSE CAST(floor(place.lon / 5) * 5 AS INTEGER) END AS west_lon
  FROM places WHERE place.lat BETWEEN -90 AND 90 AND place.lon BETWEEN -180 AND 180
),
means AS (
  SELECT day, south_lat, west_lon, avg(daily_mean_c) AS mean_temp_c, count(*) AS stations,
         sin(radians(south_lat + 5)) - sin(radians(south_lat)) AS area
  FROM day_means JOIN cells USING (station) GROUP BY day, south_lat, west_lon
)
SELECT day, south_lat, west_lon, mean_temp_c, stations, area / sum(area) OVER (PARTITION BY day) AS area_share FROM means
"""

# Exact counts, which the estimates come near.
ACTIVE_STATIONS_SQL = _WITH + """,
located AS (
  SELECT upper(trim(station_code)) AS station, arg_min(upper(trim(country_code)), station_id) AS country
  FROM stations WHERE country_code IS NOT NULL GROUP BY ALL
),
continents AS (SELECT code AS country, arg_min({'name': continent}, {'a': is_aggregate, 'b': country_id}).name AS continent FROM country_codes GROUP BY code),
active AS (
  SELECT DISTINCT station, country, continent, CAST(timezone('UTC', observed_at) AS DATE) AS day
  FROM readings JOIN located USING (station) LEFT JOIN continents USING (country)
),
levels AS (
  SELECT 'country' AS level, country AS name, station, day FROM active
  UNION ALL SELECT 'continent', continent, station, day FROM active
  UNION ALL SELECT 'world', 'World', station, day FROM active
)
SELECT level, name, period, CAST(date_trunc(period, day) AS DATE) AS period_start, count(DISTINCT station) AS stations
FROM levels CROSS JOIN (VALUES ('day'), ('month'), ('year')) p(period) GROUP BY ALL
"""
