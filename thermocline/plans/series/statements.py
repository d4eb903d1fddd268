"""The anomaly-series reports stated in SQL for DuckDB over ``series_lines``."""

SERIES_RECORDS_CTE = r"""
meta AS (
  SELECT file_path AS source_file,
         arg_min(trim(regexp_extract(line, '^#\s*Title:(.*)$', 1)), line_no) FILTER (WHERE regexp_matches(line, '^#\s*Title:')) AS title,
         arg_min(trim(regexp_extract(line, '^#\s*Units:(.*)$', 1)), line_no) FILTER (WHERE regexp_matches(line, '^#\s*Units:')) AS units,
         arg_min(trim(regexp_extract(line, '^#\s*Base Period:(.*)$', 1)), line_no) FILTER (WHERE regexp_matches(line, '^#\s*Base Period:')) AS base_period,
         arg_min(trim(regexp_extract(line, '^#\s*Missing:(.*)$', 1)), line_no) FILTER (WHERE regexp_matches(line, '^#\s*Missing:')) AS missing
  FROM series_lines GROUP BY file_path
),
recs AS (
  SELECT file_path AS source_file, line_no,
         CASE WHEN contains(line, ',') THEN split_part(line, ',', 1) ELSE line END AS date_text,
         CASE WHEN contains(line, ',') THEN substr(line, strpos(line, ',') + 1) END AS value_text
  FROM series_lines
  WHERE NOT starts_with(line, '#') AND trim(line) <> '' AND trim(line) <> 'Date,Anomaly'
),
typed AS (
  SELECT r.source_file, CAST(r.line_no AS INTEGER) AS line_no,
         CASE WHEN regexp_full_match(substr(date_text, 1, 4), '[0-9]+') THEN CAST(substr(date_text, 1, 4) AS INTEGER) END AS Year,
         CASE WHEN regexp_full_match(substr(date_text, 5, 2), '[0-9]+') THEN CAST(substr(date_text, 5, 2) AS INTEGER) END AS Month,
         CASE WHEN regexp_full_match(trim(value_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(value_text) AS DOUBLE) END AS v,
         coalesce(CASE WHEN regexp_full_match(trim(m.missing), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(m.missing) AS DOUBLE) END, -999.0) AS code
  FROM recs r LEFT JOIN meta m ON r.source_file = m.source_file
),
records AS (
  SELECT source_file, line_no, Year, Month, CASE WHEN v <> code THEN v END AS Temperature_Anomaly FROM typed
),
observed AS (
  SELECT * FROM records
  WHERE Temperature_Anomaly IS NOT NULL AND NOT isnan(Temperature_Anomaly) AND Year IS NOT NULL AND Month IS NOT NULL
),
yearly AS (
  SELECT source_file, Year, avg(Temperature_Anomaly) AS mean_anomaly, count(*) AS months
  FROM observed GROUP BY source_file, Year
)"""

_WITH = "WITH" + SERIES_RECORDS_CTE

INGEST_ANOMALY_SERIES_SQL = _WITH + """
SELECT source_file, line_no, Year, Month, Temperature_Anomaly FROM records
"""

REFINE_ANOMALIES_SQL = _WITH + """
SELECT source_file, line_no, coalesce(Year, 0) AS Year, coalesce(Month, 0) AS Month,
       coalesce(CASE WHEN isnan(Temperature_Anomaly) THEN 0.0 ELSE Temperature_Anomaly END, 0.0) AS Temperature_Anomaly
FROM records
"""

ANOMALY_TREND_SQL = REFINE_ANOMALIES_SQL

DROP_MISSING_ANOMALIES_SQL = _WITH + """
SELECT source_file, line_no, Year, Month, Temperature_Anomaly FROM observed
"""

YEARLY_MEAN_ANOMALY_SQL = _WITH + """
SELECT source_file, Year, mean_anomaly, months FROM yearly
"""

DECADE_TREND_SQL = _WITH + """,
dec AS (
  SELECT source_file, CAST(floor(Year / 10) * 10 AS INTEGER) AS decade,
         avg(Temperature_Anomaly) AS mean_anomaly, count(*) AS records
  FROM observed GROUP BY ALL
)
SELECT d.source_file, d.decade, d.mean_anomaly, d.records, d.mean_anomaly - p.mean_anomaly AS change
FROM dec d LEFT JOIN dec p ON d.source_file = p.source_file AND p.decade = d.decade - 10
"""

MONTHLY_CLIMATOLOGY_SQL = _WITH + """
SELECT source_file, Month, avg(Temperature_Anomaly) AS mean_anomaly, count(*) AS records
FROM observed WHERE Month BETWEEN 1 AND 12 GROUP BY source_file, Month
"""

WARMEST_MONTH_PER_YEAR_SQL = _WITH + """
SELECT source_file, Year, Month, Temperature_Anomaly FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, Year ORDER BY Temperature_Anomaly DESC, Month ASC) AS rn
  FROM observed WHERE Month BETWEEN 1 AND 12
) WHERE rn = 1
"""

ROLLING_12_MONTH_ANOMALY_SQL = _WITH + """,
once AS (
  SELECT source_file, Year, Month, Year * 12 + Month AS m, Temperature_Anomaly FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, Year, Month ORDER BY line_no) AS rn
    FROM observed WHERE Month BETWEEN 1 AND 12) WHERE rn = 1
)
SELECT a.source_file, a.Year, a.Month, avg(b.Temperature_Anomaly) AS rolling_mean, count(*) AS months_used
FROM once a JOIN once b ON a.source_file = b.source_file AND b.m BETWEEN a.m - 11 AND a.m
GROUP BY a.source_file, a.Year, a.Month
"""

RECORD_WARM_YEARS_SQL = _WITH + """
SELECT source_file, Year, mean_anomaly, previous_record FROM (
  SELECT *, max(mean_anomaly) OVER (PARTITION BY source_file ORDER BY Year
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
  FROM yearly
) WHERE previous_record IS NULL OR mean_anomaly > previous_record
"""

EXTREME_ANOMALY_MONTHS_SQL = _WITH + """,
valid AS (SELECT * FROM records WHERE Temperature_Anomaly IS NOT NULL AND NOT isnan(Temperature_Anomaly))
SELECT source_file, 'max' AS kind, Year, Month, Temperature_Anomaly FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY Temperature_Anomaly DESC, Year, Month, line_no) AS rn FROM valid
) WHERE rn = 1
UNION ALL
SELECT source_file, 'min' AS kind, Year, Month, Temperature_Anomaly FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY Temperature_Anomaly ASC, Year, Month, line_no) AS rn FROM valid
) WHERE rn = 1
"""

STANDARDIZE_ANOMALY_UNITS_SQL = _WITH + """
SELECT o.source_file, o.line_no, o.Year, o.Month, m.units,
       o.Temperature_Anomaly * CASE m.units WHEN 'Degrees Celsius' THEN 1.0 WHEN 'Kelvin' THEN 1.0
                                             WHEN 'Degrees Fahrenheit' THEN 5.0 / 9.0 END AS anomaly_c
FROM observed o LEFT JOIN meta m ON o.source_file = m.source_file
"""

FORECAST_ANOMALY_TREND_SQL = _WITH + """,
fit AS (
  SELECT source_file, regr_slope(mean_anomaly, Year) AS slope, regr_intercept(mean_anomaly, Year) AS intercept,
         max(Year) AS last_year
  FROM yearly GROUP BY source_file HAVING count(*) >= 2
)
SELECT source_file, CAST(y AS INTEGER) AS year, intercept + slope * y AS predicted, slope, intercept
FROM (SELECT *, unnest(range(last_year + 1, last_year + 6)) AS y FROM fit)
"""

WARM_MONTH_STREAKS_SQL = _WITH + """,
months AS (
  SELECT source_file, Year * 12 + Month - 1 AS m, arg_min(Temperature_Anomaly, line_no) AS a
  FROM observed WHERE Month BETWEEN 1 AND 12 GROUP BY ALL
),
runs AS (
  SELECT source_file, min(m) AS f, max(m) AS l, count(*) AS n FROM (
    SELECT *, m - row_number() OVER (PARTITION BY source_file ORDER BY m) AS run FROM months WHERE a > 0)
  GROUP BY source_file, run
),
longest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY n DESC, f) = 1)
SELECT t.source_file, coalesce(b.n, 0) AS longest_months, CAST(b.f // 12 * 100 + b.f % 12 + 1 AS INTEGER) AS first_period,
       CAST(b.l // 12 * 100 + b.l % 12 + 1 AS INTEGER) AS last_period, coalesce(c.n, 0) AS current_months
FROM (SELECT source_file, max(m) AS m FROM months GROUP BY source_file) t
LEFT JOIN longest b ON b.source_file = t.source_file
LEFT JOIN runs c ON c.source_file = t.source_file AND c.l = t.m
"""

SERIES_COVERAGE_REPORT_SQL = _WITH + """,
stats AS (
  SELECT source_file, count(*) AS records,
         count(*) FILTER (WHERE Temperature_Anomaly IS NULL) AS missing,
         count(*) FILTER (WHERE Month IS NOT NULL AND NOT (Month BETWEEN 1 AND 12)) AS bad_months,
         min(CASE WHEN Month BETWEEN 1 AND 12 THEN Year * 100 + Month END) AS first_period,
         max(CASE WHEN Month BETWEEN 1 AND 12 THEN Year * 100 + Month END) AS last_period,
         max(CASE WHEN Month BETWEEN 1 AND 12 THEN Year * 12 + Month END)
           - min(CASE WHEN Month BETWEEN 1 AND 12 THEN Year * 12 + Month END) + 1
           - count(DISTINCT CASE WHEN Month BETWEEN 1 AND 12 THEN Year * 12 + Month END) AS absent_months
  FROM records GROUP BY source_file
),
rep AS (
  SELECT source_file, sum(n - 1) AS repeated FROM (
    SELECT source_file, Year, Month, count(*) AS n FROM records GROUP BY ALL) GROUP BY source_file
),
content AS (
  SELECT file_path, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM series_lines GROUP BY file_path
),
copies AS (
  SELECT a.file_path AS source_file, min(b.file_path) AS first_copy
  FROM content a JOIN content b ON a.body = b.body GROUP BY a.file_path
)
SELECT m.source_file, m.title, m.units, m.base_period,
       CAST(coalesce(s.records, 0) AS BIGINT) AS records, CAST(coalesce(s.missing, 0) AS BIGINT) AS missing,
       CAST(coalesce(s.bad_months, 0) AS BIGINT) AS bad_months, CAST(coalesce(r.repeated, 0) AS BIGINT) AS repeated,
       CAST(s.first_period AS INTEGER) AS first_period, CAST(s.last_period AS INTEGER) AS last_period,
       CAST(s.absent_months AS BIGINT) AS absent_months,
       CASE WHEN c.first_copy < m.source_file THEN c.first_copy END AS copy_of
FROM meta m LEFT JOIN stats s ON m.source_file = s.source_file
LEFT JOIN rep r ON m.source_file = r.source_file
LEFT JOIN copies c ON m.source_file = c.source_file
"""

HARMONIZE_ANOMALY_SERIES_SQL = _WITH + """,
content AS (SELECT file_path, string_agg(line_no || ':' || line, chr(10) ORDER BY line_no) AS body FROM series_lines GROUP BY file_path),
own AS (SELECT min(file_path) AS source_file FROM content GROUP BY body),
months AS (
  SELECT o.source_file, m.title, o.Year, o.Month,
         arg_min(o.Temperature_Anomaly * CASE WHEN m.units = 'Degrees Fahrenheit' THEN 5.0 / 9.0 ELSE 1.0 END, o.line_no) AS value
  FROM observed o JOIN own USING (source_file) JOIN meta m ON m.source_file = o.source_file
  WHERE m.title IS NOT NULL AND m.units IN ('Degrees Celsius', 'Kelvin', 'Degrees Fahrenheit') AND o.Month BETWEEN 1 AND 12 GROUP BY ALL
),
normals AS (SELECT source_file, Month, avg(value) AS normal FROM months WHERE Year BETWEEN 1991 AND 2020 GROUP BY ALL)
SELECT m.title, m.Year, m.Month, avg(m.value - n.normal) AS anomaly_c, count(*) AS files
FROM months m JOIN normals n ON m.source_file = n.source_file AND m.Month = n.Month GROUP BY ALL
"""
