-- Producer inventory per day from the newest report (DuckDB).
WITH a AS (
  SELECT link, title, article_seq, data_list,
         try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pe_reports WHERE report_type = '石化库存'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a),
v AS (
  SELECT *, CAST(try_strptime(trim(map_keys(m)[1]), ['%Y/%m/%d', '%Y-%m-%d']) AS DATE) AS dt,
         try_cast(trim(map_values(m)[1]) AS DOUBLE) AS x
  FROM e),
r AS (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY published DESC NULLS LAST, article_seq DESC, pos) AS rk
  FROM v WHERE dt IS NOT NULL)
SELECT dt, CASE WHEN isfinite(x) THEN x END AS oil_repertory, link AS url_link, title FROM r WHERE rk = 1
