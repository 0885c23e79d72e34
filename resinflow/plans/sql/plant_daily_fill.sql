-- PP plant lines' last reported note and use carried to every day up to 2026-12-31 (DuckDB).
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
  FROM canon),
obs AS (
  SELECT prod_factory, prod_line_id, CAST(published AS DATE) AS dt,
         coalesce(m[list_filter(map_keys(m), lambda x: contains(x, '月') AND contains(x, '日'))[1]], '') AS prod_brand,
         coalesce(m['用途'], '') AS prod_standard,
         row_number() OVER (PARTITION BY prod_factory, prod_line_id, CAST(published AS DATE)
                            ORDER BY published DESC, article_seq DESC) AS rk
  FROM lines WHERE po_type = 'PP' AND published IS NOT NULL AND CAST(published AS DATE) <= DATE '2026-12-31'),
o AS (SELECT * FROM obs WHERE rk = 1),
spine AS (
  SELECT prod_factory, prod_line_id, CAST(unnest(generate_series(min(dt), DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS dt
  FROM o GROUP BY prod_factory, prod_line_id),
j AS (SELECT s.*, o.prod_brand, o.prod_standard, o.rk IS NOT NULL AS seen FROM spine s LEFT JOIN o USING (prod_factory, prod_line_id, dt))
SELECT prod_factory, prod_line_id, dt,
       last_value(prod_brand IGNORE NULLS) OVER (PARTITION BY prod_factory, prod_line_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prod_brand,
       last_value(prod_standard IGNORE NULLS) OVER (PARTITION BY prod_factory, prod_line_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS prod_standard,
       CASE WHEN seen THEN '' ELSE '爬虫补前值' END AS remark
FROM j
