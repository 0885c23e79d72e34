-- PP powder and propylene price per day, product and province (DuckDB).
WITH a AS (
  SELECT link, article_seq, data_list, CAST(try_strptime(trim(pub_time), '%Y-%m-%d') AS DATE) AS dt
  FROM pp_reports WHERE report_type = '聚丙烯粉料及上游丙烯价格一览'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a WHERE dt IS NOT NULL),
c AS (SELECT *, m['地区'] AS prod_area, unnest(map_entries(m)) AS kv FROM e),
v AS (
  SELECT dt, kv.key AS prod_name, prod_area, link AS url_link, pos, article_seq,
         try_cast(trim(CASE WHEN strpos(kv.value, '-') > 0 THEN split_part(kv.value, '-', 1) ELSE kv.value END)
                  AS DOUBLE) AS x
  FROM c WHERE kv.key <> '地区'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dt, prod_name, prod_area
                               ORDER BY url_link DESC, pos DESC, article_seq DESC) AS rk
  FROM v)
SELECT dt, prod_name, prod_area, '元/吨' AS prod_unit, CASE WHEN isfinite(x) THEN x END AS prod_price, url_link
FROM r WHERE rk = 1
