"""The panel reports stated in SQL for DuckDB over ``panel_lines`` and ``series_lines``.

These are independent statements of what the jobs in ``jobs.py`` return;
the tests run both and compare.
"""

# Cells of a CSV line (comma separated, double-quote quoting), quotes removed.
_CELLS = r"""list_transform(regexp_extract_all(',' || {line}, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1),
        lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
                       THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END)"""

_DECIMAL = r"""CASE WHEN trim({x}) = 'NaN' THEN 'NaN'::DOUBLE
     WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim({x}) AS DOUBLE) END"""

# Header names per file, sanitized and de-duplicated by a left-to-right scan.
PANEL_HEADERS_CTE = r"""
header_cells AS (
  SELECT file_path AS source_file, """ + _CELLS.format(line="line") + r""" AS raw_names
  FROM panel_lines WHERE line_no = 2
),
header_bases AS (
  SELECT source_file, raw_names,
         list_transform(range(1, len(raw_names) + 1), lambda i:
           CASE WHEN i = 1 THEN 'Year'
                WHEN trim(raw_names[i]) = '' THEN '_c' || (i - 1)
                ELSE regexp_replace(raw_names[i], '[^\p{L}\p{Nd}_]', '_', 'g') END) AS bases
  FROM header_cells
),
header_scan(source_file, i, raw_names, bases, finals) AS (
  SELECT source_file, 1, raw_names, bases, ['Year'] FROM header_bases
  UNION ALL
  SELECT source_file, i + 1, raw_names, bases,
         list_append(finals,
           CASE WHEN NOT list_contains(list_transform(finals, lambda x: lower(x)), lower(bases[i + 1]))
                THEN bases[i + 1]
                ELSE bases[i + 1] || '_' || list_filter(range(2, len(finals) + 3), lambda k:
                       NOT list_contains(list_transform(finals, lambda x: lower(x)),
                                         lower(bases[i + 1] || '_' || k)))[1] END)
  FROM header_scan WHERE i < len(bases)
),
panel_headers AS (
  SELECT source_file, raw_names, bases, finals AS names FROM header_scan WHERE i = len(bases)
)"""

PANEL_VALUES_CTE = PANEL_HEADERS_CTE + r""",
panel_rows AS (
  SELECT file_path AS source_file, line_no, """ + _CELLS.format(line="line") + r""" AS cells
  FROM panel_lines WHERE line_no > 2 AND trim(line) <> ''
),
positions AS (
  SELECT source_file, names, unnest(range(2, len(names) + 1)) AS p FROM panel_headers
),
emission_values AS (
  SELECT r.source_file, r.line_no, r.cells[1] AS Year, h.names[h.p] AS Country,
         """ + _DECIMAL.format(x="r.cells[h.p]") + r""" AS Value
  FROM panel_rows r JOIN positions h ON r.source_file = h.source_file
  WHERE r.cells[1] <> ''
),
refined AS (
  SELECT source_file, line_no, any_value(Year) AS Year,
         sum(coalesce(CASE WHEN isnan(Value) THEN 0 ELSE Value END, 0)) AS Total_Emissions
  FROM emission_values GROUP BY source_file, line_no
  HAVING bool_or(coalesce(CASE WHEN isnan(Value) THEN 0 ELSE Value END, 0) <> 0)
),
country_totals AS (
  SELECT n.Country, coalesce(t.Total_Emissions, 0.0) AS Total_Emissions
  FROM (SELECT DISTINCT unnest(names[2:]) AS Country FROM panel_headers) n
  LEFT JOIN (
    SELECT v.Country, sum(coalesce(CASE WHEN isnan(v.Value) THEN 0 ELSE v.Value END, 0)) AS Total_Emissions
    FROM emission_values v JOIN refined r ON v.source_file = r.source_file AND v.line_no = r.line_no
    GROUP BY v.Country
  ) t ON n.Country = t.Country
),
ranked_countries AS (
  SELECT Country, Total_Emissions,
         CAST(row_number() OVER (ORDER BY CAST(printf('%.11e', Total_Emissions) AS DOUBLE) DESC, Country ASC) AS INTEGER) AS rank
  FROM country_totals
)"""

SANITIZE_PANEL_HEADERS_SQL = "WITH RECURSIVE" + PANEL_HEADERS_CTE + r"""
SELECT source_file, CAST(p - 1 AS INTEGER) AS position, raw_names[p] AS raw_name, names[p] AS name
FROM (SELECT source_file, raw_names, names, unnest(range(1, len(names) + 1)) AS p FROM panel_headers)
"""

INGEST_EMISSION_PANELS_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + """
SELECT source_file, CAST(line_no AS INTEGER) AS line_no, Year, Country, Value FROM emission_values
"""

REFINE_EMISSIONS_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + """
SELECT source_file, CAST(line_no AS INTEGER) AS line_no, Year, Total_Emissions FROM refined
"""

PUBLISH_COUNTRY_TOTALS_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + """
SELECT Country, Total_Emissions, rank FROM ranked_countries
"""

TOP_EMITTERS_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + """
SELECT rank, Country, Total_Emissions FROM ranked_countries WHERE rank <= 10
"""

EMISSIONS_TREND_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + r"""
SELECT source_file, CAST(line_no AS INTEGER) AS line_no, TRY_CAST(trim(Year) AS INTEGER) AS Year, Total_Emissions
FROM refined WHERE regexp_full_match(trim(Year), '[+-]?[0-9]+')
"""

INTERPOLATE_EMISSION_GAPS_SQL = "WITH RECURSIVE" + PANEL_VALUES_CTE + r""",
yearly AS (
  SELECT source_file, Country, CAST(trim(Year) AS INTEGER) AS Year, CASE WHEN NOT isnan(Value) THEN Value END AS Value
  FROM emission_values WHERE regexp_full_match(trim(Year), '[+-]?[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY source_file, Country, CAST(trim(Year) AS INTEGER) ORDER BY line_no) = 1
),
known AS (SELECT * FROM yearly WHERE Value IS NOT NULL),
gaps AS (
  SELECT y.source_file, y.Country, y.Year, max(a.Year) AS before, min(b.Year) AS after
  FROM yearly y
  JOIN known a ON a.source_file = y.source_file AND a.Country = y.Country AND a.Year < y.Year
  JOIN known b ON b.source_file = y.source_file AND b.Country = y.Country AND b.Year > y.Year
  WHERE y.Value IS NULL GROUP BY ALL
)
SELECT y.source_file, y.Country, y.Year,
       coalesce(y.Value, a.Value + (b.Value - a.Value) * (y.Year - a.Year) / (b.Year - a.Year)) AS Value, g.Year IS NOT NULL AS filled
FROM yearly y LEFT JOIN gaps g USING (source_file, Country, Year)
LEFT JOIN known a ON a.source_file = g.source_file AND a.Country = g.Country AND a.Year = g.before
LEFT JOIN known b ON b.source_file = g.source_file AND b.Country = g.Country AND b.Year = g.after
"""

PANEL_QUALITY_SCORECARD_SQL ="WITH RECURSIVE" + PANEL_VALUES_CTE + r""",
measure_cells AS (
  SELECT r.source_file, r.line_no, r.cells[1] AS first, h.p, r.cells[h.p] AS cell
  FROM panel_rows r JOIN positions h ON r.source_file = h.source_file
),
line_stats AS (
  SELECT r.source_file, count(*) AS record_lines,
         count(*) FILTER (WHERE r.cells[1] = '') AS empty_key_lines,
         count(*) FILTER (WHERE r.cells[1] <> '' AND NOT regexp_full_match(trim(r.cells[1]), '[+-]?[0-9]+')) AS text_key_lines
  FROM panel_rows r GROUP BY r.source_file
),
cell_stats AS (
  SELECT source_file,
         count(*) FILTER (WHERE cell IS NULL OR trim(cell) = '') AS empty_cells,
         count(*) FILTER (WHERE trim(cell) <> '' AND NOT regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS non_numeric_cells
  FROM measure_cells GROUP BY source_file
),
year_stats AS (
  SELECT source_file, sum(n - 1) AS repeated_year_lines FROM (
    SELECT source_file, CAST(trim(cells[1]) AS DECIMAL(38, 0)) AS y, count(*) AS n
    FROM panel_rows WHERE regexp_full_match(trim(cells[1]), '[+-]?[0-9]+') GROUP BY ALL) GROUP BY source_file
)
SELECT h.source_file, CAST(len(h.names) - 1 AS INTEGER) AS measure_columns,
       CAST(coalesce(l.record_lines, 0) AS BIGINT) AS record_lines,
       CAST(coalesce(l.empty_key_lines, 0) AS BIGINT) AS empty_key_lines,
       CAST(coalesce(l.text_key_lines, 0) AS BIGINT) AS text_key_lines,
       CAST(coalesce(c.empty_cells, 0) AS BIGINT) AS empty_cells,
       CAST(coalesce(c.non_numeric_cells, 0) AS BIGINT) AS non_numeric_cells,
       CAST(coalesce(y.repeated_year_lines, 0) AS BIGINT) AS repeated_year_lines,
       CAST(len(list_filter(range(1, len(h.names) + 1), lambda i: h.names[i] <> h.bases[i])) AS INTEGER) AS renamed_columns
FROM panel_headers h
LEFT JOIN line_stats l ON h.source_file = l.source_file
LEFT JOIN cell_stats c ON h.source_file = c.source_file
LEFT JOIN year_stats y ON h.source_file = y.source_file
"""


def _with_facts(body: str) -> str:
    from thermocline.plans.facts.statements import FACTS_CTE

    return "WITH RECURSIVE" + PANEL_VALUES_CTE + "," + FACTS_CTE + body


_PANEL_MTCO2 = r""",
preamble_unit AS (
  SELECT source_file, arg_min(unit, pos) AS unit, arg_min(scale, pos) AS scale FROM (
    SELECT source_file, pos, trim(string_split(line, ',')[pos]) AS unit FROM (
      SELECT file_path AS source_file, line, unnest(range(1, len(string_split(line, ',')) + 1)) AS pos
      FROM panel_lines WHERE line_no = 1)
  ) k JOIN factors USING (unit) GROUP BY source_file
),
header_codes AS (
  SELECT h.source_file, h.names[p] AS Country, l.code
  FROM (SELECT source_file, raw_names, names, unnest(range(2, len(names) + 1)) AS p FROM panel_headers) h
  LEFT JOIN lookup l ON l.label_key = lower(trim(regexp_replace(h.raw_names[p], '\s+', ' ', 'g')))
),
panel_mtco2 AS (
  SELECT v.source_file, CAST(v.line_no AS INTEGER) AS line_no, CAST(trim(v.Year) AS INTEGER) AS year, v.Country,
         c.code, u.unit, v.Value * u.scale AS value_mtco2
  FROM emission_values v
  LEFT JOIN preamble_unit u ON v.source_file = u.source_file
  LEFT JOIN header_codes c ON v.source_file = c.source_file AND v.Country = c.Country
  WHERE regexp_full_match(trim(v.Year), '[+-]?[0-9]+')
)"""

PANEL_EMISSIONS_MTCO2_SQL = _with_facts(_PANEL_MTCO2 + """
SELECT source_file, line_no, year, Country, code, unit, value_mtco2 FROM panel_mtco2
""")

PANEL_FACT_RECONCILIATION_SQL = _with_facts(_PANEL_MTCO2 + """
SELECT p.code, p.year, p.panel_mtco2, p.panel_files, f.total_mtco2 AS facts_mtco2,
       p.panel_mtco2 - f.total_mtco2 AS difference,
       CASE WHEN f.total_mtco2 <> 0 THEN p.panel_mtco2 / f.total_mtco2 END AS ratio
FROM (SELECT code, year, avg(value_mtco2) AS panel_mtco2, count(DISTINCT source_file) AS panel_files
      FROM panel_mtco2 WHERE code IS NOT NULL AND value_mtco2 IS NOT NULL AND NOT isnan(value_mtco2)
      GROUP BY code, year) p
JOIN country_rows f ON p.code = f.code AND p.year = f.year
""")
