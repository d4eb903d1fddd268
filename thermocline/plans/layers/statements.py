"""The layered refresh's table counts stated in SQL for DuckDB."""

from thermocline.plans.panels.statements import PANEL_VALUES_CTE
from thermocline.plans.series.statements import SERIES_RECORDS_CTE

SILVER_NULL_PROFILES_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + "," + SERIES_RECORDS_CTE + """
SELECT 'emissions' AS table_name, Country AS column_name, count(*) AS rows, count(*) FILTER (WHERE Value IS NULL) AS nulls
FROM emission_values GROUP BY Country
UNION ALL SELECT 'emissions', 'Year', count(*), 0 FROM (SELECT DISTINCT source_file, line_no FROM emission_values)
UNION ALL SELECT 'temperature_anomalies', 'Year', count(*), count(*) FILTER (WHERE Year IS NULL) FROM records
UNION ALL SELECT 'temperature_anomalies', 'Month', count(*), count(*) FILTER (WHERE Month IS NULL) FROM records
UNION ALL SELECT 'temperature_anomalies', 'Temperature_Anomaly', count(*), count(*) FILTER (WHERE Temperature_Anomaly IS NULL) FROM records
"""

LAYERED_REFRESH_SQL ="WITH RECURSIVE" + PANEL_VALUES_CTE + "," + SERIES_RECORDS_CTE + """
SELECT 'silver/emissions' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM emission_values)) AS row_count
UNION ALL SELECT 'silver/temperature_anomalies', (SELECT count(*) FROM records)
UNION ALL SELECT 'gold/emissions_transformed', (SELECT count(*) FROM refined)
UNION ALL SELECT 'gold/temperature_anomalies_transformed', (SELECT count(*) FROM records)
UNION ALL SELECT 'gold/analysis_emissions', (SELECT count(*) FROM refined)
UNION ALL SELECT 'gold/analysis_temperature_anomalies', (SELECT count(*) FROM records)
UNION ALL SELECT 'gold/total_emissions_by_country', (SELECT count(*) FROM ranked_countries)
"""
