-- Last 30 status articles per collection by collection order (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, doc_id, article_seq FROM pe_reports WHERE report_type = '国内PE装置动态汇总'
  UNION ALL
  SELECT 'PP', doc_id, article_seq FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
r AS (SELECT *, row_number() OVER (PARTITION BY polymer ORDER BY article_seq DESC) AS rank FROM a)
SELECT polymer, doc_id, article_seq, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 30
