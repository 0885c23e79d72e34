-- PP film closing price per day, product and thickness (DuckDB).
WITH a AS (
  SELECT article_seq, data_list, try_strptime(trim(pub_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pp_reports WHERE report_type = '塑膜收盘价格表'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a),
v AS (
  SELECT published, article_seq, pos,
         CAST(try_strptime(trim(m['日期']), '%Y-%m-%d') AS DATE) AS dt,
         CASE WHEN m['产品'] = 'BOPP厚光膜' THEN 'BOPP光膜' ELSE m['产品'] END AS prod_name,
         m['规格'] AS prod_thicknesses, try_cast(trim(m['价格']) AS DOUBLE) AS x
  FROM e),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, prod_name, prod_thicknesses
                               ORDER BY published DESC NULLS LAST, article_seq DESC, pos DESC) AS rk
  FROM v WHERE dt IS NOT NULL)
SELECT dt, prod_name, prod_thicknesses, '元/吨' AS prod_unit, CASE WHEN isfinite(x) THEN x END AS prod_price
FROM r WHERE rk = 1
