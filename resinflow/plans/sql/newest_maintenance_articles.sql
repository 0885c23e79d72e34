-- Newest maintenance reports: 10 PE and 20 PP by upload time (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, doc_id, article_seq, try_strptime(trim(upload_time), '%Y-%m-%d %H:%M:%S') AS published, 10 AS n
  FROM pe_reports WHERE report_type = 'PE国内企业装置检修'
  UNION ALL
  SELECT 'PP', doc_id, article_seq, try_strptime(trim(upload_time), '%Y-%m-%d %H:%M:%S'), 20
  FROM pp_reports WHERE report_type = '国内PP装置检修'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY polymer ORDER BY published DESC, article_seq DESC) AS rank
  FROM a WHERE published IS NOT NULL)
SELECT polymer, doc_id, published, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= n
