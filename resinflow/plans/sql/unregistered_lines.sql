-- Reported plant lines missing from the line registry (DuckDB).
WITH a AS (
  SELECT 'PE' AS po_type, doc_id, article_seq, data_list, upload_time AS t, '厂家名称' AS k FROM pe_reports WHERE report_type = '国内PE装置动态汇总'
  UNION ALL
  SELECT 'PP', doc_id, article_seq, data_list, pub_time, '石化名称' FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
p AS (
  SELECT *, try_strptime(trim(replace(replace(t, '[', ''), ']', '')), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS published
  FROM a),
el AS (SELECT po_type, doc_id, article_seq, published, k, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM p),
named AS (SELECT *, m[k] AS raw_name FROM el),
al AS (SELECT po_type, alias_name, min(prod_factory) AS pf FROM plant_aliases GROUP BY po_type, alias_name),
canon AS (
  SELECT n.*, coalesce(al.pf, n.raw_name) AS prod_factory
  FROM named n LEFT JOIN al ON al.po_type = n.po_type AND al.alias_name = n.raw_name
  WHERE n.raw_name IS NOT NULL AND trim(n.raw_name) <> '' AND n.raw_name <> '总计'),
lines AS (
  SELECT *, 'line_' || CAST(row_number() OVER (PARTITION BY doc_id, prod_factory ORDER BY row_pos) AS VARCHAR) AS prod_line_id
  FROM canon)
SELECT po_type, prod_factory, prod_line_id, count(DISTINCT CAST(published AS DATE)) AS n_days,
       max(CAST(published AS DATE)) AS last_day
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM plant_lines r WHERE r.po_type = l.po_type AND r.prod_factory = l.prod_factory
                  AND r.prod_line_id = l.prod_line_id)
GROUP BY po_type, prod_factory, prod_line_id
