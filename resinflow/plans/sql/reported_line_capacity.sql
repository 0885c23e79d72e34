-- Annual and daily capacity of each reported status line (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, doc_id, data_list, '厂家名称' AS name_key FROM pe_reports WHERE report_type = '国内PE装置动态汇总'
  UNION ALL
  SELECT 'PP', doc_id, data_list, '石化名称' FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
e AS (SELECT polymer, doc_id, name_key, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM a),
v AS (
  SELECT polymer, doc_id, CAST(row_pos AS INTEGER) AS row_pos,
         try_cast(regexp_replace(m['产能'], '^\s+|\s+$', '', 'g') AS DOUBLE) AS x, m[name_key] AS nm
  FROM e),
w AS (SELECT *, CASE WHEN isfinite(x) THEN x ELSE -1.0 END AS annual FROM v WHERE nm IS NULL OR nm <> '总计')
SELECT polymer, doc_id, row_pos, annual AS annual_prod_capacity,
       CASE WHEN annual > 0 THEN annual / 330 ELSE annual END AS daily_prod_capacity
FROM w
