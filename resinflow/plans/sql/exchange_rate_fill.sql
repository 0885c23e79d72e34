-- USD/CNY rate on every market day, carried forward (DuckDB).
WITH days AS (SELECT DISTINCT dt FROM market_series),
fx AS (SELECT dt, max(securities_price) AS q FROM market_series WHERE wind_code = 'M0067855' GROUP BY dt),
f AS (
  SELECT d.dt, fx.q,
         last_value(fx.q IGNORE NULLS) OVER (ORDER BY d.dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fx_rate
  FROM days d LEFT JOIN fx USING (dt))
SELECT dt, fx_rate, CASE WHEN q IS NULL THEN 1 ELSE 0 END AS filled
FROM f WHERE fx_rate IS NOT NULL
