-- Near contract price adjusted for the gaps on roll days (DuckDB).
WITH f AS (SELECT dt, wind_code AS code, securities_price AS price FROM market_series
           WHERE wind_code IN ('S0266365', 'S0266431', 'S0266499') AND securities_price IS NOT NULL),
n AS (
  SELECT *, lag(code) OVER (ORDER BY dt) AS old
  FROM (SELECT *, month(dt) * 100 + day(dt) AS t FROM f)
  WHERE code = CASE WHEN t > 115 AND t < 515 THEN 'S0266431' WHEN t > 515 AND t < 917 THEN 'S0266499' ELSE 'S0266365' END),
g AS (
  SELECT dt, code, price, CASE WHEN old <> code THEN coalesce(
           (SELECT max_by(a.price - b.price, a.dt) FROM f a JOIN f b ON a.dt = b.dt
            WHERE a.code = n.code AND b.code = n.old AND a.dt < n.dt), 0) END AS roll_gap
  FROM n),
s AS (SELECT *, coalesce(sum(roll_gap) OVER (ORDER BY dt ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0) AS adjustment FROM g)
SELECT dt, code AS near_code, price AS near_price, roll_gap, adjustment, price + adjustment AS adjusted_price FROM s
