-- PP status rows from the last 30 publication dates after 2021-03-08 (DuckDB).
WITH a AS (
  SELECT doc_id, data_list, CAST(try_strptime(trim(pub_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS dt
  FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
k AS (SELECT * FROM a WHERE dt > DATE '2021-03-08'),
days AS (SELECT dt FROM (SELECT DISTINCT dt FROM k) ORDER BY dt DESC LIMIT 30),
el AS (SELECT doc_id, dt, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM k WHERE dt IN (SELECT dt FROM days))
SELECT doc_id, CAST(row_pos AS INTEGER) AS row_pos, dt, coalesce(m['石化名称'], '') AS prod_factory
FROM el WHERE coalesce(m['石化名称'], '') <> '总计'
