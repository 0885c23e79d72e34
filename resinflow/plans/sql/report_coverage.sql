-- Report day span, counts and workdays without a report per type (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, * FROM pe_reports UNION ALL SELECT 'PP', * FROM pp_reports),
p AS (
  SELECT polymer, report_type, data_list,
         CAST(try_strptime(coalesce(trim(replace(replace(upload_time, '[', ''), ']', '')), trim(pub_time)),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS report_day
  FROM a),
s AS (
  SELECT polymer, report_type, min(report_day) AS first_day, max(report_day) AS last_day,
         count(*) AS n_articles, count(DISTINCT report_day) AS n_days,
         count(*) FILTER (WHERE coalesce(len(data_list), 0) = 0) AS n_empty
  FROM p WHERE report_day IS NOT NULL GROUP BY polymer, report_type),
m AS (
  SELECT s.polymer, s.report_type, count(*) AS missing
  FROM s JOIN work_calendar c ON c.is_workday = 1 AND c.dt BETWEEN s.first_day AND s.last_day
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.polymer = s.polymer AND p.report_type = s.report_type
                    AND p.report_day = c.dt)
  GROUP BY s.polymer, s.report_type)
SELECT s.*, coalesce(m.missing, 0) AS missing_workdays
FROM s LEFT JOIN m USING (polymer, report_type)
