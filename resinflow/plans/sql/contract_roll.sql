-- Near, middle and far contract prices per quoted day (DuckDB).
WITH w AS (
  SELECT dt,
         max(securities_price) FILTER (WHERE wind_code = 'S0266365') AS a,
         max(securities_price) FILTER (WHERE wind_code = 'S0266431') AS b,
         max(securities_price) FILTER (WHERE wind_code = 'S0266499') AS c,
         month(dt) * 100 + day(dt) AS t
  FROM market_series
  WHERE wind_code IN ('S0266365', 'S0266431', 'S0266499')
  GROUP BY dt)
SELECT dt,
       CASE WHEN t > 115 AND t < 515 THEN b WHEN t > 515 AND t < 917 THEN c ELSE a END AS near_price,
       CASE WHEN t > 115 AND t < 515 THEN c WHEN t > 515 AND t < 917 THEN a ELSE b END AS middle_price,
       CASE WHEN t > 115 AND t < 515 THEN a WHEN t > 515 AND t < 917 THEN b ELSE c END AS far_price
FROM w
