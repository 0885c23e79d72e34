-- Headers of each report type with the span of days on which they occur (DuckDB).
WITH a AS (SELECT 'PE' AS polymer, * FROM pe_reports UNION ALL SELECT 'PP', * FROM pp_reports),
p AS (
  SELECT polymer, report_type, doc_id, data_list, CAST(try_strptime(
           coalesce(trim(replace(replace(upload_time, '[', ''), ']', '')), trim(pub_time)),
           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS d
  FROM a WHERE len(data_list) > 0),
span AS (SELECT polymer, report_type, min(d) AS lo, max(d) AS hi FROM p WHERE d IS NOT NULL GROUP BY ALL),
e AS (SELECT * EXCLUDE m, unnest(map_entries(m)) AS c FROM (SELECT polymer, report_type, doc_id, d, unnest(data_list) AS m FROM p WHERE d IS NOT NULL)),
h AS (
  SELECT polymer, report_type, CASE WHEN (contains(c.key, '月') AND contains(c.key, '日'))
           OR regexp_full_match(c.key, '\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d\d?') THEN '<date>' ELSE c.key END AS header,
         count(DISTINCT doc_id) AS n_articles, count(*) AS n_cells,
         count(*) FILTER (WHERE c.value IS NULL OR regexp_full_match(c.value, '\s*')) AS n_blank, min(d) AS first_day, max(d) AS last_day
  FROM e GROUP BY ALL)
SELECT h.*, CASE WHEN first_day > lo AND last_day < hi THEN 'passing' WHEN first_day > lo THEN 'new'
                 WHEN last_day < hi THEN 'gone' ELSE 'steady' END AS change
FROM h JOIN span USING (polymer, report_type)
