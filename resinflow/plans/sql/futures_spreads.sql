-- Futures spreads per quoted day from 2012-01-01 (DuckDB).
WITH w AS (
  SELECT dt,
         max(securities_price) FILTER (WHERE wind_code = 'S0266365') AS a,
         max(securities_price) FILTER (WHERE wind_code = 'S0266431') AS b,
         max(securities_price) FILTER (WHERE wind_code = 'S0266499') AS c
  FROM market_series
  WHERE dt >= DATE '2012-01-01'
    AND wind_code IN ('M0066351', 'S0031869', 'M0086441', 'M0096604', 'S0266365', 'S0266431',
                      'S0266499', 'S0164028', 'S5111905')
  GROUP BY dt),
r AS (
  SELECT *, month(dt) * 100 + day(dt) AS t FROM w),
roles AS (
  SELECT *,
         CASE WHEN t > 115 AND t < 515 THEN b WHEN t > 515 AND t < 917 THEN c ELSE a END AS near,
         CASE WHEN t > 115 AND t < 515 THEN c WHEN t > 515 AND t < 917 THEN a ELSE b END AS middle,
         CASE WHEN t > 115 AND t < 515 THEN a WHEN t > 515 AND t < 917 THEN b ELSE c END AS far
  FROM r)
SELECT dt, a AS S0266365, b AS S0266431, c AS S0266499,
       c - a AS monthbias91, a - b AS monthbias15, b - c AS monthbias59,
       near - middle AS monthbiasrecentmiddle, middle - far AS monthbiasmiddlefar
FROM roles
