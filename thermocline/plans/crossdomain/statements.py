"""Cross-dataset reports stated in SQL for DuckDB."""

from thermocline.plans.disasters.statements import DISASTERS_CTE
from thermocline.plans.panels.statements import PANEL_VALUES_CTE
from thermocline.plans.series.statements import SERIES_RECORDS_CTE

CELSIUS_CTE = SERIES_RECORDS_CTE + r""",
celsius AS (
  SELECT o.*, m.title,
         o.Temperature_Anomaly * CASE m.units WHEN 'Degrees Celsius' THEN 1.0 WHEN 'Kelvin' THEN 1.0
                                              WHEN 'Degrees Fahrenheit' THEN 5.0 / 9.0 END AS anomaly_c
  FROM observed o LEFT JOIN meta m ON o.source_file = m.source_file
),
owned AS (
  SELECT m.source_file, c.code FROM meta m JOIN country_codes c
    ON m.title = c.name || ' Land Monthly Temperature Departures'
    OR m.title = c.name || ' Ocean Monthly Temperature Departures'
    OR m.title = c.name || ' Land and Ocean Monthly Temperature Departures'
)"""

JOIN_CTE = DISASTERS_CTE + "," + CELSIUS_CTE + r""",
joined AS (
  SELECT w.year, w.total_mtco2, a.mean_anomaly_c, a.months FROM
    (SELECT year, total_mtco2 FROM rollup_rows WHERE level = 'world') w
    JOIN (SELECT Year AS year, avg(anomaly_c) AS mean_anomaly_c, count(*) AS months FROM celsius
          WHERE starts_with(title, 'Global ') AND anomaly_c IS NOT NULL GROUP BY Year) a ON w.year = a.year
)"""

JOIN_EMISSIONS_ANOMALY_SQL = "WITH" + JOIN_CTE + """
SELECT year, total_mtco2, mean_anomaly_c, months FROM joined
"""

EMISSIONS_ANOMALY_CORRELATION_SQL = "WITH" + JOIN_CTE + """
SELECT count(*) AS years,
       CASE WHEN count(*) >= 3 AND var_pop(total_mtco2) > 0 AND var_pop(mean_anomaly_c) > 0
            THEN corr(total_mtco2, mean_anomaly_c) END AS correlation,
       CASE WHEN count(*) >= 3 AND var_pop(total_mtco2) > 0 AND var_pop(mean_anomaly_c) > 0
            THEN regr_slope(mean_anomaly_c, total_mtco2 / 1000.0) END AS slope_c_per_gt
FROM joined
"""

DISASTER_VS_ANOMALY_BY_COUNTRY_SQL = "WITH" + JOIN_CTE + """,
country_yearly AS (
  SELECT o.code, c.Year AS year, avg(c.anomaly_c) AS anomaly FROM celsius c JOIN owned o ON c.source_file = o.source_file
  WHERE c.anomaly_c IS NOT NULL AND c.Year BETWEEN 1960 AND 2023 GROUP BY o.code, c.Year
),
counts AS (
  SELECT code, year(start_day) AS year, count(*) AS events FROM events
  WHERE code IS NOT NULL AND start_day IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT y.code, y.year, y.anomaly, coalesce(n.events, 0) AS events
  FROM country_yearly y LEFT JOIN counts n ON y.code = n.code AND y.year = n.year
)
SELECT code, count(*) AS years,
       CASE WHEN var_pop(events) > 0 AND var_pop(anomaly) > 0 THEN corr(events, anomaly) END AS correlation
FROM pairs GROUP BY code HAVING count(*) >= 3
"""

COUNTRY_COVERAGE_MATRIX_SQL = "WITH RECURSIVE" + DISASTERS_CTE + "," + CELSIUS_CTE + "," + PANEL_VALUES_CTE + """
SELECT c.code,
  CAST((SELECT count(*) FROM dedup d WHERE d.code = c.code) AS BIGINT) AS fact_rows,
  CAST((SELECT count(DISTINCT h.source_file) FROM panel_headers h, country_codes n
        WHERE n.code = c.code AND list_contains(h.raw_names[2:], n.name)) AS BIGINT) AS panel_files,
  CAST((SELECT count(DISTINCT o.source_file) FROM owned o WHERE o.code = c.code) AS BIGINT) AS series_files,
  CAST((SELECT count(*) FROM stations s WHERE upper(trim(s.country_code)) = c.code) AS BIGINT) AS stations,
  CAST((SELECT count(*) FROM events e WHERE e.code = c.code) AS BIGINT) AS disasters
FROM (SELECT DISTINCT code FROM country_codes) c
"""

SUMMARY_REPORT_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + "," + SERIES_RECORDS_CTE + """,
filled AS (
  SELECT source_file, CAST(coalesce(Year, 0) AS VARCHAR) AS y,
         coalesce(CASE WHEN isnan(Temperature_Anomaly) THEN 0.0 ELSE Temperature_Anomaly END, 0.0) AS v
  FROM records
),
em AS (SELECT source_file, Year AS y, Total_Emissions AS v FROM refined)
SELECT 'average_emissions' AS Metric, CAST(NULL AS VARCHAR) AS Year, (SELECT avg(v) FROM em) AS Value
UNION ALL SELECT 'max_emissions', y, v FROM (SELECT * FROM em ORDER BY v DESC, y, source_file LIMIT 1)
UNION ALL SELECT 'min_emissions', y, v FROM (SELECT * FROM em ORDER BY v ASC, y, source_file LIMIT 1)
UNION ALL SELECT 'average_anomaly', NULL, (SELECT avg(v) FROM filled)
UNION ALL SELECT 'max_anomaly', y, v FROM (SELECT * FROM filled ORDER BY v DESC, y, source_file LIMIT 1)
UNION ALL SELECT 'min_anomaly', y, v FROM (SELECT * FROM filled ORDER BY v ASC, y, source_file LIMIT 1)
"""

CLIMATE_FACT_TABLE_SQL = "WITH" + JOIN_CTE + """,
anomalies AS (
  SELECT o.code, c.Year AS year, avg(c.anomaly_c) AS mean_anomaly_c FROM celsius c JOIN owned o ON c.source_file = o.source_file
  WHERE c.anomaly_c IS NOT NULL GROUP BY ALL
),
counts AS (SELECT code, year(start_day) AS year, count(*) AS disasters FROM events WHERE code IS NOT NULL AND start_day IS NOT NULL GROUP BY ALL),
pairs AS (SELECT code, year FROM country_rows UNION SELECT code, year FROM anomalies UNION SELECT code, year FROM counts)
SELECT p.code, p.year, r.total_mtco2, a.mean_anomaly_c, coalesce(n.disasters, 0) AS disasters
FROM pairs p LEFT JOIN country_rows r ON r.code = p.code AND r.year = p.year
LEFT JOIN anomalies a ON a.code = p.code AND a.year = p.year LEFT JOIN counts n ON n.code = p.code AND n.year = p.year
WHERE p.code IN (SELECT code FROM country_codes WHERE NOT is_aggregate)
"""
