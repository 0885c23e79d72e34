-- PP maintenance capacity text split into line name and capacity (DuckDB).
WITH a AS (
  SELECT doc_id, unnest(data_list) AS t, generate_subscripts(data_list, 1) AS table_pos
  FROM pp_reports WHERE report_type = '国内PP装置检修'),
r AS (
  SELECT doc_id, table_pos, unnest(CAST(json(t['tb_data']) AS MAP(VARCHAR, VARCHAR)[])) AS row_map,
         generate_subscripts(CAST(json(t['tb_data']) AS MAP(VARCHAR, VARCHAR)[]), 1) AS row_pos
  FROM a),
v AS (SELECT doc_id, table_pos, row_pos, coalesce(row_map['停车产能'], '') AS raw FROM r)
SELECT doc_id, CAST(table_pos AS INTEGER) AS table_pos, CAST(row_pos AS INTEGER) AS row_pos, raw,
       regexp_replace(raw, '[^一-龥]', '', 'g') AS prod_line_name,
       try_cast(regexp_extract_all(raw, '\d+(\.\d+)?')[-1] AS DOUBLE) AS annual_prod_capacity
FROM v
