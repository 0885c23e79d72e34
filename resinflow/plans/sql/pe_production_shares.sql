-- PE production share per use and day from the newest report (DuckDB).
WITH a AS (
  SELECT article_seq, data_list,
         try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM pe_reports WHERE report_type = '国内石化PE生产比例汇总'),
e AS (
  SELECT *, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS pos
  FROM a WHERE CAST(published AS DATE) > DATE '2020-08-20'),
c AS (
  SELECT published, article_seq, pos, CAST(try_strptime(trim(m['日期']), '%Y/%m/%d') AS DATE) AS dt,
         unnest(map_entries(m)) AS kv, generate_subscripts(map_entries(m), 1) AS cpos
  FROM e),
r AS (
  SELECT dt, kv.key AS prod_standard, regexp_replace(kv.value, '^\s+|\s+$', '', 'g') AS prod_percent,
         row_number() OVER (PARTITION BY dt, kv.key ORDER BY published DESC, article_seq DESC, pos, cpos) AS rk
  FROM c WHERE dt IS NOT NULL AND kv.key <> '日期')
SELECT dt, prod_standard,
       CASE WHEN prod_standard IN ('高压', '涂覆') THEN '高压'
            WHEN prod_standard IN ('80级管材', '100级管材', '地暖级管材') THEN '低压管材'
            WHEN prod_standard IN ('大中空', '小中空') THEN '低压中空'
            WHEN prod_standard IN ('低熔注塑', '高熔注塑') THEN '低压注塑'
            ELSE prod_standard END AS parent_category,
       prod_percent, '爬虫' AS remark
FROM r WHERE rk = 1
