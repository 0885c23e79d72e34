-- PE stretch film price on every workday of the reported span, filled (DuckDB).
WITH a AS (
  SELECT article_seq, data_list,
         try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pe_reports WHERE report_type = '塑膜收盘价格表'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a),
v AS (
  SELECT published, article_seq, pos, CAST(try_strptime(trim(map_keys(m)[1]), '%Y-%m-%d') AS DATE) AS dt,
         try_cast(trim(json_extract_string(map_values(m)[1], '$."25μ"')) AS DOUBLE) AS x
  FROM e),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY published DESC NULLS LAST, article_seq DESC, pos) AS rk
  FROM v WHERE dt IS NOT NULL),
o AS (
  SELECT r.dt, CASE WHEN isfinite(x) THEN x END AS price FROM r JOIN work_calendar c ON c.dt = r.dt AND c.is_workday = 1
  WHERE rk = 1),
s AS (
  SELECT c.dt, o.price FROM work_calendar c LEFT JOIN o USING (dt)
  WHERE c.is_workday = 1 AND c.dt BETWEEN (SELECT min(dt) FROM o) AND (SELECT max(dt) FROM o))
SELECT dt, 'PE缠绕膜' AS prod_name, '25μ' AS prod_standard, '元/吨' AS prod_unit,
       last_value(price IGNORE NULLS) OVER (ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prod_price
FROM s
