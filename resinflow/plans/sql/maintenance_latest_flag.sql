-- PE maintenance plans flagged when from the latest report date (DuckDB).
WITH a AS (
  SELECT doc_id, data_list, CAST(try_strptime(trim(upload_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS dt
  FROM pe_reports WHERE report_type = 'PE国内企业装置检修'),
e AS (SELECT doc_id, dt, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM a),
l AS (SELECT max(dt) AS latest FROM a)
SELECT doc_id, CAST(row_pos AS INTEGER) AS row_pos, dt, m['生产企业'] AS prod_factory,
       CASE WHEN dt = (SELECT latest FROM l) THEN 1 ELSE 0 END AS dt_future_type
FROM e WHERE m['生产企业'] IS NULL OR m['生产企业'] <> '总计'
