-- Agricultural film low and high price per product on every workday, filled (DuckDB).
WITH a AS (
  SELECT article_seq, data_list,
         try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pe_reports WHERE report_type = '农膜日评'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a),
q AS (
  SELECT published, article_seq, pos, CAST(try_strptime(trim(map_keys(m)[1]), '%Y-%m-%d') AS DATE) AS dt,
         unnest(map_entries(CAST(json(map_values(m)[1]) AS MAP(VARCHAR, VARCHAR)))) AS kv
  FROM e),
v AS (
  SELECT published, article_seq, pos, dt, kv.key AS prod_name,
         try_cast(trim(CASE WHEN strpos(kv.value, '-') > 0 THEN split_part(kv.value, '-', 1) ELSE kv.value END) AS DOUBLE) AS lo,
         try_cast(trim(CASE WHEN strpos(kv.value, '-') > 0 THEN substr(kv.value, strpos(kv.value, '-') + 1) ELSE kv.value END) AS DOUBLE) AS hi
  FROM q WHERE dt IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY prod_name, dt ORDER BY published DESC NULLS LAST, article_seq DESC, pos) AS rk
  FROM v),
o AS (
  SELECT r.dt, prod_name, CASE WHEN isfinite(lo) THEN lo END AS lo, CASE WHEN isfinite(hi) THEN hi END AS hi
  FROM r JOIN work_calendar c ON c.dt = r.dt AND c.is_workday = 1 WHERE rk = 1),
s AS (
  SELECT p.prod_name, c.dt FROM (SELECT DISTINCT prod_name FROM o) p
  CROSS JOIN work_calendar c
  WHERE c.is_workday = 1 AND c.dt BETWEEN (SELECT min(dt) FROM o) AND (SELECT max(dt) FROM o)),
j AS (SELECT s.dt, s.prod_name, o.lo, o.hi FROM s LEFT JOIN o USING (prod_name, dt))
SELECT dt, prod_name, '山东' AS prod_province,
       last_value(lo IGNORE NULLS) OVER (PARTITION BY prod_name ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prod_low_price,
       last_value(hi IGNORE NULLS) OVER (PARTITION BY prod_name ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prod_high_price
FROM j
