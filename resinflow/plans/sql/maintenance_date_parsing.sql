-- Start, end and length of every PP future maintenance plan (DuckDB).
WITH a AS (
  SELECT doc_id, data_list, year(try_strptime(trim(upload_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])) AS yr
  FROM pp_reports WHERE report_type = '国内PP装置检修'),
t AS (SELECT doc_id, yr, unnest(data_list) AS tb, generate_subscripts(data_list, 1) AS table_pos FROM a),
r AS (
  SELECT doc_id, yr, table_pos, unnest(CAST(json(tb['tb_data']) AS MAP(VARCHAR, VARCHAR)[])) AS row_map,
         generate_subscripts(CAST(json(tb['tb_data']) AS MAP(VARCHAR, VARCHAR)[]), 1) AS row_pos
  FROM t WHERE contains(tb['tb_title'], '表2')),
p AS (
  SELECT doc_id, CAST(table_pos AS INTEGER) AS table_pos, CAST(row_pos AS INTEGER) AS row_pos, yr,
         row_map['企业名称'] AS prod_factory,
         regexp_extract(row_map['停车时间'], '(\d{1,2})月(\d{1,2})日', ['m', 'd']) AS s,
         regexp_extract(row_map['开车时间/检修天数'], '(\d{1,2})月(\d{1,2})日', ['m', 'd']) AS e
  FROM r WHERE row_map['企业名称'] IS NULL OR row_map['企业名称'] <> '总计'),
sd AS (
  SELECT *, CASE WHEN coalesce(s.m, '') <> '' THEN CAST(try_strptime(CAST(yr AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) END AS start_dt
  FROM p),
ed AS (
  SELECT *, CASE WHEN coalesce(e.m, '') <> '' THEN CAST(try_strptime(
              CAST(CASE WHEN start_dt IS NOT NULL AND TRY_CAST(e.m AS INTEGER) < month(start_dt) THEN yr + 1 ELSE yr END AS VARCHAR)
              || '-' || e.m || '-' || e.d, '%Y-%m-%d') AS DATE) END AS end_dt
  FROM sd)
SELECT doc_id, table_pos, row_pos, prod_factory, start_dt AS maintenance_start_dt, end_dt AS maintenance_end_dt,
       CAST(date_diff('day', start_dt, end_dt) + 1 AS INTEGER) AS maintenance_days
FROM ed
