-- PP production share per use and day from the newest report, groups flattened (DuckDB).
WITH a AS (
  SELECT article_seq, data_list, try_strptime(trim(pub_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pp_reports WHERE report_type = '国内石化PP生产比例汇总'),
e AS (SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos FROM a WHERE CAST(published AS DATE) > DATE '2020-08-20'),
c AS (
  SELECT published, article_seq, pos, CAST(try_strptime(trim(m['日期']), '%Y/%m/%d') AS DATE) AS dt,
         unnest(map_entries(m)) AS kv, generate_subscripts(map_entries(m), 1) AS cpos
  FROM e),
g AS (
  SELECT published, article_seq, pos, cpos, dt,
         CASE WHEN kv.key IN ('均聚注塑', '共聚注塑', '纤维', '管材')
              THEN map_entries(TRY_CAST(json(kv.value) AS MAP(VARCHAR, VARCHAR)))
              ELSE [{'key': kv.key, 'value': kv.value}] END AS pairs
  FROM c WHERE dt IS NOT NULL AND kv.key <> '日期'),
f AS (SELECT *, unnest(pairs) AS pv, generate_subscripts(pairs, 1) AS spos FROM g),
r AS (
  SELECT dt, pv.key AS prod_standard, pv.value AS prod_percent,
         row_number() OVER (PARTITION BY dt, pv.key ORDER BY published DESC, article_seq DESC, pos, cpos, spos) AS rk
  FROM f)
SELECT dt, prod_standard,
       CASE WHEN prod_standard IN ('薄壁注塑', '普通均聚注塑') THEN '均聚注塑'
            WHEN prod_standard IN ('低熔注塑', '中熔注塑', '高熔注塑') THEN '共聚注塑'
            WHEN prod_standard IN ('低熔纤维', '高熔纤维') THEN '纤维'
            WHEN prod_standard IN ('PPR管材', 'PPB管材') THEN '管材'
            WHEN prod_standard = '停车' THEN '检修'
            ELSE prod_standard END AS parent_category,
       prod_percent
FROM r WHERE rk = 1
