-- Canonical name of every plant name seen in status reports (DuckDB).
WITH a AS (
  SELECT 'PE' AS po_type, data_list, upload_time AS t, '厂家名称' AS k FROM pe_reports WHERE report_type = '国内PE装置动态汇总'
  UNION ALL
  SELECT 'PP', data_list, pub_time, '石化名称' FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
e AS (
  SELECT po_type, unnest(data_list)[k] AS raw_name,
         CAST(try_strptime(trim(replace(replace(t, '[', ''), ']', '')),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS d
  FROM a),
n AS (
  SELECT po_type, raw_name, count(*) AS n_rows, min(d) AS first_day, max(d) AS last_day
  FROM e WHERE raw_name IS NOT NULL AND trim(raw_name) <> '' AND raw_name <> '总计'
  GROUP BY po_type, raw_name),
al AS (SELECT po_type, alias_name, min(prod_factory) AS pf FROM plant_aliases GROUP BY po_type, alias_name)
SELECT n.po_type, n.raw_name, coalesce(al.pf, n.raw_name) AS prod_factory, n.n_rows, n.first_day, n.last_day
FROM n LEFT JOIN al ON al.po_type = n.po_type AND al.alias_name = n.raw_name
