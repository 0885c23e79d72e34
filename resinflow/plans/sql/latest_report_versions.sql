-- Newest article(s) per report type and day (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, * FROM pe_reports UNION ALL SELECT 'PP', * FROM pp_reports),
p AS (
  SELECT polymer, report_type, doc_id, article_seq,
         try_strptime(coalesce(trim(replace(replace(upload_time, '[', ''), ']', '')), trim(pub_time)),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM a),
g AS (
  SELECT *, CAST(published AS DATE) AS report_day,
         max(published) OVER (PARTITION BY polymer, report_type, CAST(published AS DATE)) AS mx,
         count(*) OVER (PARTITION BY polymer, report_type, CAST(published AS DATE)) AS n_versions
  FROM p WHERE published IS NOT NULL)
SELECT polymer, report_type, report_day, doc_id, article_seq, published, n_versions FROM g WHERE published = mx
