-- Market and spot prices beside their series' recent median and spread (DuckDB).
WITH ends AS (SELECT book_id, max(row_pos) - 11 AS data_end FROM spot_workbooks GROUP BY book_id),
labels AS (SELECT book_id, unnest(map_entries(cells)) AS label FROM spot_workbooks WHERE row_pos = 12),
cells AS (
  SELECT book_id, saved_at, row_pos, trim(cells['B']) AS d, unnest(map_entries(cells)) AS cell
  FROM spot_workbooks JOIN ends USING (book_id) WHERE row_pos > 12 AND row_pos <= data_end),
quotes AS (
  SELECT label.value AS series, saved_at, c.book_id, row_pos, cell.key AS letter, try_cast(trim(cell.value) AS DOUBLE) AS price,
         coalesce(CAST(try_strptime(d, '%Y-%m-%d') AS DATE), CAST(try_strptime(d, '%m/%d/%Y') AS DATE),
                  DATE '1970-01-01' + CAST(floor(try_cast(d AS DOUBLE)) AS INTEGER) - 25569) AS dt
  FROM cells c JOIN labels l ON l.book_id = c.book_id AND l.label.key = c.cell.key WHERE cell.key NOT IN ('A', 'B')),
prices AS (
  SELECT 'market' AS source, wind_code AS series, dt, securities_price AS price FROM market_series
  WHERE securities_price IS NOT NULL AND wind_code NOT IN ('S0031869', 'M0086441', 'M0096604')
  UNION ALL
  SELECT 'spot', series, dt, first(price ORDER BY saved_at DESC, book_id DESC, row_pos DESC, letter)
  FROM quotes WHERE isfinite(price) AND dt IS NOT NULL AND series IS NOT NULL GROUP BY series, dt),
recent AS (
  SELECT *, list(price) OVER (PARTITION BY source, series ORDER BY dt ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS l FROM prices),
level AS (SELECT *, CASE WHEN len(l) >= 10 THEN list_median(l) END AS recent_median FROM recent),
spread AS (
  SELECT *, CASE WHEN len(l) >= 10 THEN list_median(list_transform(l, lambda x: abs(x - recent_median))) END AS recent_spread FROM level)
SELECT source, series, dt, price, recent_median, recent_spread,
       CASE WHEN abs(price - recent_median) > 5 * recent_spread AND abs(price - recent_median) > 0.2 * abs(recent_median)
            THEN 1 ELSE 0 END AS outlier
FROM spread
