-- Film processing margins over resin prices (DuckDB).
WITH b AS (
  SELECT DISTINCT ON (book_id, row_pos) * FROM spot_workbooks),
lastrow AS (SELECT book_id, max(row_pos) AS last_row FROM b GROUP BY book_id),
hdr AS (
  SELECT book_id, e.key AS letter, e.value AS label
  FROM (SELECT book_id, unnest(map_entries(cells)) AS e FROM b WHERE row_pos = 12)
  WHERE e.key NOT IN ('A', 'B') AND e.value IS NOT NULL),
rows AS (
  SELECT b.book_id, b.saved_at, b.row_pos, b.cells, trim(b.cells['B']) AS d
  FROM b JOIN lastrow l USING (book_id)
  WHERE b.row_pos > 12 AND b.row_pos <= l.last_row - 11),
dated AS (
  SELECT *, coalesce(CAST(try_strptime(d, '%Y-%m-%d') AS DATE), CAST(try_strptime(d, '%m/%d/%Y') AS DATE),
                     CASE WHEN regexp_full_match(d, '\d+(\.\d+)?')
                          THEN DATE '1970-01-01' + CAST(floor(CAST(d AS DOUBLE)) AS INTEGER) - 25569 END) AS dt
  FROM rows),
cells AS (
  SELECT book_id, saved_at, row_pos, dt, e.key AS letter, try_cast(trim(e.value) AS DOUBLE) AS v
  FROM (SELECT *, unnest(map_entries(cells)) AS e FROM dated WHERE dt IS NOT NULL)
  WHERE e.key NOT IN ('A', 'B')),
labelled AS (
  SELECT c.*, h.label FROM cells c JOIN hdr h USING (book_id, letter) WHERE isfinite(c.v)),
win AS (
  SELECT label AS icis_column_name, dt, v AS icis_price,
         row_number() OVER (PARTITION BY label, dt ORDER BY saved_at DESC, book_id DESC, row_pos DESC, letter) AS rk
  FROM labelled),
mapped AS (
  SELECT w.dt, n.mapping_eng_column_name AS icis_code, w.icis_price,
         row_number() OVER (PARTITION BY w.dt, n.mapping_eng_column_name ORDER BY w.icis_column_name) AS rk2
  FROM win w JOIN series_names n ON n.icis_column_name = w.icis_column_name
  WHERE w.rk = 1 AND n.mapping_eng_column_name <> ''),
spot AS (
  SELECT dt, icis_code, CASE WHEN abs(icis_price) <= 8.1e10 THEN icis_price END AS icis_price
  FROM mapped WHERE rk2 = 1),
mw AS (
  SELECT dt,
         max(securities_price) FILTER (WHERE wind_code = 'M0066351') AS M0066351,
         max(securities_price) FILTER (WHERE wind_code = 'S5443799') AS S5443799,
         max(securities_price) FILTER (WHERE wind_code = 'S5122021') AS S5122021,
         max(securities_price) FILTER (WHERE wind_code = 'S5400550') AS S5400550,
         max(securities_price) FILTER (WHERE wind_code = 'S5431502') AS S5431502,
         max(securities_price) FILTER (WHERE wind_code = 'S5431505') AS S5431505,
         max(securities_price) FILTER (WHERE wind_code = 'S0203118') AS S0203118,
         max(securities_price) FILTER (WHERE wind_code = 'S0031869') AS S0031869,
         max(securities_price) FILTER (WHERE wind_code = 'S5431475') AS S5431475,
         max(securities_price) FILTER (WHERE wind_code = 'S5431478') AS S5431478,
         max(securities_price) FILTER (WHERE wind_code = 'M0086441') AS M0086441,
         max(securities_price) FILTER (WHERE wind_code = 'M0096604') AS M0096604,
         max(securities_price) FILTER (WHERE wind_code = 'S0266365') AS S0266365,
         max(securities_price) FILTER (WHERE wind_code = 'S0266431') AS S0266431,
         max(securities_price) FILTER (WHERE wind_code = 'M0000185') AS M0000185,
         max(securities_price) FILTER (WHERE wind_code = 'S5443282') AS S5443282,
         max(securities_price) FILTER (WHERE wind_code = 'S0266499') AS S0266499,
         max(securities_price) FILTER (WHERE wind_code = 'S0164028') AS S0164028,
         max(securities_price) FILTER (WHERE wind_code = 'S5111905') AS S5111905,
         max(securities_price) FILTER (WHERE wind_code = 'M0067855') AS M0067855
  FROM market_series WHERE wind_code IN ('M0066351', 'S5443799', 'S5122021', 'S5400550', 'S5431502', 'S5431505', 'S0203118', 'S0031869', 'S5431475', 'S5431478', 'M0086441', 'M0096604', 'S0266365', 'S0266431', 'M0000185', 'S5443282', 'S0266499', 'S0164028', 'S5111905', 'M0067855') GROUP BY dt),
market AS (
  SELECT * REPLACE (last_value(M0067855 IGNORE NULLS) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS M0067855),
         CASE WHEN dt < DATE '2018-01-01' THEN 1.17 ELSE 1.13 END AS VAT
  FROM mw),
sw AS (
  SELECT dt,
         max(icis_price) FILTER (WHERE icis_code = 'domestic_north_pe_lldpe_film_daily_low') AS NPE,
         max(icis_price) FILTER (WHERE icis_code = 'domestic_east_pe_lldpe_film_daily_low') AS EPE,
         max(icis_price) FILTER (WHERE icis_code = 'import_east_pe_lldpe_film_daily_low') AS IPE,
         max(icis_price) FILTER (WHERE icis_code = 'cfr_pe_lldpe_film_daily_low') AS CPE,
         max(icis_price) FILTER (WHERE icis_code = 'domestic_north_pe_ldpe_film_daily_low') AS NLD,
         max(icis_price) FILTER (WHERE icis_code = 'domestic_east_pp_yarn_daily_low') AS EPP
  FROM spot GROUP BY dt),
sd AS (SELECT DISTINCT dt, po_code, prod_price FROM scraped_prices WHERE po_code IS NOT NULL),
sv AS (SELECT dt, po_code, try_cast(trim(prod_price) AS DOUBLE) AS x FROM sd),
scw AS (
  SELECT dt,
         max(price) FILTER (WHERE po_code = 'pe_stretch_film') AS pe_stretch_film,
         max(price) FILTER (WHERE po_code = 'mulch_film') AS mulch_film,
         max(price) FILTER (WHERE po_code = 'double_membrane_film') AS double_membrane_film,
         max(price) FILTER (WHERE po_code = 'bopp_light_membrane') AS bopp_light_membrane,
         max(price) FILTER (WHERE po_code = 'adhesive_jumbo_roll') AS adhesive_jumbo_roll
  FROM (SELECT dt, po_code, CASE WHEN isfinite(x) THEN x END AS price FROM sv) GROUP BY dt),
panel AS (
  SELECT m.*, m.M0067855 AS FX, s.* EXCLUDE (dt), c.* EXCLUDE (dt)
  FROM market m LEFT JOIN sw s USING (dt) LEFT JOIN scw c USING (dt)),
r AS (
  SELECT 'pe_stretch_film_profit' AS po_code, dt, pe_stretch_film - NPE - 1600 AS po_profit FROM panel
  UNION ALL
  SELECT 'mulch_film_profit' AS po_code, dt, mulch_film / 0.915 - NPE - 1000 AS po_profit FROM panel
  UNION ALL
  SELECT 'double_membrane_film_profit' AS po_code, dt, double_membrane_film / 0.915 - 0.6 * NPE - 0.4 * NLD - 1500 AS po_profit FROM panel
  UNION ALL
  SELECT 'bopp_pp_profit' AS po_code, dt, bopp_light_membrane - EPP - 1400 AS po_profit FROM panel
  UNION ALL
  SELECT 'adhesive_jumbo_roll_profit' AS po_code, dt, adhesive_jumbo_roll - (bopp_light_membrane + S5443282) / 2 - 600 AS po_profit FROM panel)
SELECT po_code, dt, po_profit FROM r
WHERE po_profit IS NOT NULL AND isfinite(po_profit) AND abs(po_profit) < 9e8
