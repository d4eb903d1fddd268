"""The disaster reports stated in SQL for DuckDB."""

from thermocline.plans.facts.statements import FACTS_CTE

# Mixed date forms, tried in order; strptime fails (NULL) on impossible dates.
_DATE = r"""coalesce(
  CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim({x}), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(trim({x}), '%d/%m/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(trim({x}), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime(trim({x}), '%Y/%m/%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim({x}), '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') THEN CAST(try_strptime(trim({x}), '%d %b %Y') AS DATE) END,
  CASE WHEN regexp_full_match(trim({x}), '[0-9]{{8}}') THEN CAST(try_strptime(trim({x}), '%Y%m%d') AS DATE) END)"""

DISASTERS_CTE = FACTS_CTE + r""",
dedup_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM disaster_events) WHERE rn = 1
),
events AS (
  SELECT e.*, """ + _DATE.format(x="e.start_date") + r""" AS start_day,
         lower(trim(e.event_type)) AS kind, l.code
  FROM dedup_events e
  LEFT JOIN lookup l ON l.label_key = lower(trim(regexp_replace(e.country_label, '\s+', ' ', 'g')))
)"""

STANDARDIZE_EVENT_DATES_SQL = "SELECT event_id, " + _DATE.format(x="start_date") + " AS start_date, " + \
    _DATE.format(x="end_date") + " AS end_date FROM disaster_events"

DEDUP_DISASTER_EVENTS_SQL = "WITH" + DISASTERS_CTE + """
SELECT event_id, country_label, event_type, start_date, end_date, deaths, affected, damage_kusd, source, notes
FROM dedup_events
"""

DISASTER_OCCURRENCE_MAP_SQL = "WITH" + DISASTERS_CTE + """
SELECT code, kind AS event_type, count(*) AS occurrences, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(min(year(start_day)) AS INTEGER) AS first_year, CAST(max(year(start_day)) AS INTEGER) AS last_year
FROM events WHERE code IS NOT NULL GROUP BY code, kind
"""

DISASTER_IMPACT_BY_TYPE_YEAR_SQL = "WITH" + DISASTERS_CTE + """
SELECT kind AS event_type, CAST(year(start_day) AS INTEGER) AS year, count(*) AS events,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(affected) AS BIGINT) AS affected,
       sum(damage_kusd) AS damage_kusd, count(damage_kusd) AS events_with_damage
FROM events WHERE start_day IS NOT NULL GROUP BY ALL
"""

DISASTER_EPISODES_SQL = "WITH" + DISASTERS_CTE + """,
records AS (
  SELECT code, kind, start_day, greatest(start_day, coalesce(""" + _DATE.format(x="end_date") + """, start_day)) AS last_day,
         event_id, lower(trim(source)) AS source, deaths, affected, CASE WHEN NOT isnan(damage_kusd) THEN damage_kusd END AS damage_kusd
  FROM events WHERE code IS NOT NULL AND start_day IS NOT NULL
),
begun AS (
  SELECT *, coalesce(start_day > max(last_day) OVER (PARTITION BY code, kind ORDER BY start_day, event_id
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM records
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY code, kind ORDER BY start_day, event_id) AS episode FROM begun)
SELECT code, kind AS event_type, min(start_day) AS first_day, max(last_day) AS last_day, count(*) AS records,
       count(DISTINCT source) AS sources, max(deaths) AS deaths, max(affected) AS affected, max(damage_kusd) AS damage_kusd
FROM numbered GROUP BY code, kind, episode
"""
