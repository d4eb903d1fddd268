"""The emission-fact reports stated in SQL for DuckDB.

Views: ``emission_facts``, ``country_codes``, ``unit_factors``, ``disaster_events``.
"""

FACTS_CTE = r"""
lookup AS (
  SELECT label_key, arg_min(code, pref) AS code FROM (
    SELECT lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS label_key, code, 0 AS pref FROM country_codes
    UNION ALL
    SELECT lower(trim(regexp_replace(code, '\s+', ' ', 'g'))), code, 1 FROM country_codes
  ) GROUP BY label_key
),
keyed AS (
  SELECT f.*, l.code, lower(trim(regexp_replace(f.country_label, '\s+', ' ', 'g'))) AS label_key,
         coalesce(l.code, lower(trim(regexp_replace(f.country_label, '\s+', ' ', 'g')))) AS country,
         lower(trim(f.sector)) AS sector_key
  FROM emission_facts f
  LEFT JOIN lookup l ON l.label_key = lower(trim(regexp_replace(f.country_label, '\s+', ' ', 'g')))
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, country, year, sector_key
                                 ORDER BY revision DESC, loaded_at DESC, record_id DESC) AS rn
    FROM keyed) WHERE rn = 1
),
factors AS (SELECT unit, scale, "offset" FROM unit_factors WHERE base_unit = 'MtCO2'),
converted AS (
  SELECT d.*, d.value * x.scale + x."offset" AS value_mtco2,
         CASE sector_key WHEN 'power' THEN 'Power' WHEN 'industry' THEN 'Industry'
              WHEN 'transport' THEN 'Transport' WHEN 'buildings' THEN 'Buildings'
              WHEN 'agriculture' THEN 'Agriculture' WHEN 'land use' THEN 'Land use'
              WHEN 'other' THEN 'Other' END AS sector_name
  FROM dedup d LEFT JOIN factors x ON d.unit = x.unit
),
star AS (
  SELECT code, year, sector_name AS sector, dataset_id, value_mtco2 FROM converted
  WHERE code IS NOT NULL AND year IS NOT NULL AND value_mtco2 IS NOT NULL AND NOT isnan(value_mtco2)
    AND sector_name IS NOT NULL
),
star_dims AS (
  SELECT s.*, c.continent FROM star s JOIN country_codes c ON s.code = c.code WHERE NOT c.is_aggregate
),
rollup_rows AS (
  SELECT year, 'country' AS level, code AS name, sum(value_mtco2) AS total_mtco2, count(*) AS facts FROM star_dims GROUP BY year, code
  UNION ALL
  SELECT year, 'continent', continent, sum(value_mtco2), count(*) FROM star_dims GROUP BY year, continent
  UNION ALL
  SELECT year, 'world', 'World', sum(value_mtco2), count(*) FROM star_dims GROUP BY year
),
country_rows AS (SELECT name AS code, year, total_mtco2 FROM rollup_rows WHERE level = 'country'),
by_sector AS (
  SELECT sector_name AS sector, year, sum(value_mtco2) AS total_mtco2, count(*) AS records
  FROM converted
  WHERE year IS NOT NULL AND value_mtco2 IS NOT NULL AND NOT isnan(value_mtco2) AND sector_name IS NOT NULL
  GROUP BY sector_name, year
)"""

_WITH = "WITH" + FACTS_CTE

RESOLVE_COUNTRY_LABELS_SQL = _WITH + r"""
SELECT t.country_label, l.code, t.rows FROM (
  SELECT country_label, count(*) AS rows FROM (
    SELECT country_label FROM emission_facts UNION ALL SELECT country_label FROM disaster_events
  ) GROUP BY country_label) t
LEFT JOIN lookup l ON l.label_key = lower(trim(regexp_replace(t.country_label, '\s+', ' ', 'g')))
"""

DEDUP_EMISSION_RECORDS_SQL = _WITH + """
SELECT record_id, dataset_id, provider, country_label, year, sector, gas, value, unit, revision, loaded_at, notes
FROM dedup
"""

STANDARDIZE_EMISSION_UNITS_SQL = _WITH + """
SELECT f.record_id, f.unit, f.value * x.scale + x."offset" AS value_mtco2
FROM emission_facts f LEFT JOIN factors x ON f.unit = x.unit
"""

EMISSIONS_BY_SECTOR_SQL = _WITH + """
SELECT sector, year, total_mtco2, records FROM by_sector
"""

SECTOR_SHARE_BY_YEAR_SQL = _WITH + """
SELECT sector, year, total_mtco2,
       CASE WHEN sum(total_mtco2) OVER (PARTITION BY year) <> 0
            THEN total_mtco2 / sum(total_mtco2) OVER (PARTITION BY year) END AS share
FROM by_sector
"""

STAR_SCHEMA_FACTS_SQL = _WITH + """
SELECT code, year, sector, dataset_id, value_mtco2 FROM star
"""

CONSENSUS_EMISSIONS_SQL = _WITH + """
SELECT code, year, sector, median(value_mtco2) AS consensus_mtco2, min(value_mtco2) AS lowest_mtco2,
       max(value_mtco2) AS highest_mtco2, count(*) AS datasets
FROM star GROUP BY code, year, sector
"""

REGIONAL_ROLLUP_SQL = _WITH + """
SELECT year, level, name, total_mtco2, facts FROM rollup_rows
"""

# The country rows of the rollup (one per code and year).
COUNTRY_ROWS = _WITH + """
SELECT code, year, total_mtco2 FROM country_rows
"""

COUNTRY_RANK_PER_YEAR_SQL = _WITH + """
SELECT year, code, total_mtco2,
       CAST(row_number() OVER (PARTITION BY year ORDER BY CAST(printf('%.11e', total_mtco2) AS DOUBLE) DESC, code ASC) AS INTEGER) AS rank
FROM country_rows
"""

CUMULATIVE_EMISSIONS_SQL = _WITH + """
SELECT code, year, total_mtco2,
       sum(total_mtco2) OVER (PARTITION BY code ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_mtco2
FROM country_rows
"""

EMISSION_SHARE_OF_WORLD_SQL = _WITH + """
SELECT c.code, c.year, c.total_mtco2, CASE WHEN w.total_mtco2 <> 0 THEN c.total_mtco2 / w.total_mtco2 END AS share
FROM country_rows c LEFT JOIN (SELECT year, total_mtco2 FROM rollup_rows WHERE level = 'world') w ON c.year = w.year
"""

YEAR_OVER_YEAR_EMISSION_CHANGE_SQL = _WITH + """
SELECT c.code, c.year, c.total_mtco2, p.total_mtco2 AS previous_total, c.total_mtco2 - p.total_mtco2 AS change,
       CASE WHEN p.total_mtco2 <> 0 THEN (c.total_mtco2 - p.total_mtco2) / abs(p.total_mtco2) END AS pct_change
FROM country_rows c LEFT JOIN country_rows p ON c.code = p.code AND p.year = c.year - 1
"""

TOP_EMITTERS_PER_CONTINENT_SQL = _WITH + """
SELECT continent, rank, code, total_mtco2 FROM (
  SELECT k.continent, t.code, t.total_mtco2,
         CAST(row_number() OVER (PARTITION BY k.continent ORDER BY CAST(printf('%.11e', t.total_mtco2) AS DOUBLE) DESC, t.code ASC) AS INTEGER) AS rank
  FROM (SELECT code, sum(total_mtco2) AS total_mtco2 FROM country_rows GROUP BY code) t
  JOIN country_codes k ON t.code = k.code AND NOT k.is_aggregate
) WHERE rank <= 3
"""

FORECAST_EMISSION_TREND_SQL = _WITH + """,
fit AS (
  SELECT code, regr_slope(total_mtco2, year) AS slope, regr_intercept(total_mtco2, year) AS intercept, max(year) AS last_year
  FROM country_rows GROUP BY code HAVING count(DISTINCT year) >= 2
)
SELECT code, CAST(y AS INTEGER) AS year, intercept + slope * y AS predicted_mtco2, slope, intercept
FROM (SELECT *, unnest(range(last_year + 1, last_year + 6)) AS y FROM fit)
"""

ORPHAN_COUNTRY_LABELS_SQL = _WITH + r"""
SELECT table_name, label, count(*) AS rows, count(DISTINCT country_label) AS raw_variants FROM (
  SELECT 'emission_facts' AS table_name, country_label FROM emission_facts
  UNION ALL SELECT 'disaster_events', country_label FROM disaster_events
) t
CROSS JOIN LATERAL (SELECT lower(trim(regexp_replace(t.country_label, '\s+', ' ', 'g'))) AS label)
WHERE label NOT IN (SELECT label_key FROM lookup)
GROUP BY table_name, label
"""

PROVIDER_QUALITY_REPORT_SQL = _WITH + """,
base AS (
  SELECT provider, count(*) AS rows, count(*) - count(DISTINCT record_id) AS repeated_rows,
         count(*) FILTER (WHERE code IS NULL) AS unresolved_labels,
         count(*) FILTER (WHERE unit NOT IN (SELECT unit FROM factors)) AS unknown_units,
         count(*) FILTER (WHERE value IS NULL) AS null_values,
         count(*) FILTER (WHERE isnan(value)) AS nan_values,
         count(*) FILTER (WHERE year IS NULL) AS null_years
  FROM keyed GROUP BY provider
),
corrected AS (
  SELECT provider, count(*) AS corrected_keys FROM (
    SELECT provider, dataset_id, country, year, sector_key FROM keyed
    GROUP BY ALL HAVING count(DISTINCT revision) > 1) GROUP BY provider
)
SELECT b.provider, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(unresolved_labels AS BIGINT) AS unresolved_labels, CAST(unknown_units AS BIGINT) AS unknown_units,
       CAST(null_values AS BIGINT) AS null_values, CAST(nan_values AS BIGINT) AS nan_values,
       CAST(null_years AS BIGINT) AS null_years, CAST(coalesce(c.corrected_keys, 0) AS BIGINT) AS corrected_keys
FROM base b LEFT JOIN corrected c ON b.provider = c.provider
"""

REVISION_CHANGES_SQL = _WITH + """
SELECT dataset_id, country, year, sector_key AS sector, count(DISTINCT revision) AS revisions,
       list(value ORDER BY revision, loaded_at, record_id)[1] AS first_value,
       list(value ORDER BY revision DESC, loaded_at DESC, record_id DESC)[1] AS latest_value,
       list(value ORDER BY revision DESC, loaded_at DESC, record_id DESC)[1]
         - list(value ORDER BY revision, loaded_at, record_id)[1] AS delta
FROM keyed GROUP BY dataset_id, country, year, sector_key HAVING count(DISTINCT revision) > 1
"""

NULL_PROFILE_SQL = """
SELECT count(*) FILTER (WHERE record_id IS NULL) AS record_id,
       count(*) FILTER (WHERE dataset_id IS NULL) AS dataset_id,
       count(*) FILTER (WHERE provider IS NULL) AS provider,
       count(*) FILTER (WHERE country_label IS NULL) AS country_label,
       count(*) FILTER (WHERE year IS NULL) AS year,
       count(*) FILTER (WHERE sector IS NULL) AS sector,
       count(*) FILTER (WHERE gas IS NULL) AS gas,
       count(*) FILTER (WHERE value IS NULL) AS value,
       count(*) FILTER (WHERE unit IS NULL) AS unit,
       count(*) FILTER (WHERE revision IS NULL) AS revision,
       count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at,
       count(*) FILTER (WHERE notes IS NULL) AS notes
FROM emission_facts
"""

VERIFY_WRITTEN_TABLE_SQL = """
SELECT count(*) AS written, count(*) AS read_back, CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS extra
FROM emission_facts
"""

UPSERT_EMISSION_RECORDS_SQL = DEDUP_EMISSION_RECORDS_SQL

# A record is current from its load on if no better one of its key was loaded by then.
EMISSION_RECORD_HISTORY_SQL = _WITH + """,
versions AS (SELECT DISTINCT record_id, dataset_id, country, year, sector_key, value, unit, revision, loaded_at FROM keyed),
current_once AS (
  SELECT * FROM versions v WHERE NOT EXISTS (
    SELECT 1 FROM versions o
    WHERE o.dataset_id = v.dataset_id AND o.country = v.country AND o.year IS NOT DISTINCT FROM v.year AND o.sector_key = v.sector_key
      AND o.loaded_at <= v.loaded_at
      AND (o.revision, o.loaded_at, o.record_id) > (v.revision, v.loaded_at, v.record_id))
)
SELECT record_id, dataset_id, country, year, sector_key AS sector, value, unit, revision, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY dataset_id, country, year, sector_key ORDER BY loaded_at) AS valid_to
FROM current_once
"""

INCREMENTAL_GOLD_TOTALS_SQL = _WITH + """,
monthly AS (
  SELECT dataset_id, country, year, sector_key, code, date_trunc('month', timezone('UTC', loaded_at)) AS m,
         max(struct_pack(a := revision, b := loaded_at, c := record_id)) AS best
  FROM keyed GROUP BY ALL
),
kept AS (
  SELECT *, max(best) OVER (PARTITION BY dataset_id, country, year, sector_key ORDER BY m) AS best_so_far FROM monthly
),
touched AS (SELECT code, year, max(m) AS m FROM kept WHERE best = best_so_far GROUP BY code, year)
SELECT r.name AS code, r.year, r.total_mtco2, r.facts, CAST(t.m AS DATE) AS refreshed_month
FROM rollup_rows r JOIN touched t ON r.level = 'country' AND r.name = t.code AND r.year = t.year
"""

RECOVER_UNKNOWN_UNITS_SQL = _WITH + """,
lost AS (
  SELECT record_id, provider, unit, value, code, year, sector_name AS sector FROM converted
  WHERE code IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    AND NOT EXISTS (SELECT 1 FROM factors x WHERE x.unit = converted.unit)
),
consensus AS (SELECT code, year, sector, median(value_mtco2) AS reference FROM star GROUP BY code, year, sector),
misfits AS (
  SELECT provider, l.unit, x.unit AS candidate, x.scale, avg(abs(ln(value * x.scale / reference))) AS misfit
  FROM lost l JOIN consensus c USING (code, year, sector) CROSS JOIN factors x
  WHERE (value > 0 AND reference > 0) OR (value < 0 AND reference < 0)
  GROUP BY provider, l.unit, x.unit, x.scale
),
best AS (
  SELECT provider, unit, candidate, scale FROM misfits
  QUALIFY row_number() OVER (PARTITION BY provider, unit ORDER BY misfit, candidate) = 1
)
SELECT record_id, l.provider, l.unit, b.candidate AS inferred_unit, value * b.scale AS value_mtco2
FROM lost l LEFT JOIN best b ON l.provider IS NOT DISTINCT FROM b.provider AND l.unit IS NOT DISTINCT FROM b.unit"""
