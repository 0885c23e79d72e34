-- PE maintenance plans expanded to their days with daily lost output (DuckDB).
WITH a AS (SELECT doc_id, data_list FROM pe_reports WHERE report_type = 'PE国内企业装置检修'),
el AS (SELECT doc_id, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM a),
f AS (
  SELECT doc_id, CAST(row_pos AS INTEGER) AS row_pos, m['生产企业'] AS prod_factory,
         trim(m['开始日期']) AS s, trim(m['结束日期']) AS e, try_cast(trim(m['装置能力']) AS DOUBLE) AS cap
  FROM el WHERE m['生产企业'] IS NULL OR m['生产企业'] <> '总计'),
parsed AS (
  SELECT *,
    coalesce(CAST(try_strptime(s, '%Y/%m/%d') AS DATE),
             CASE WHEN length(s) = 8 THEN CAST(try_strptime(s, '%Y%m%d') AS DATE) END,
             CASE WHEN regexp_full_match(s, '\d{4}年\d{1,2}月\d{1,2}日') THEN CAST(try_strptime(s, '%Y年%m月%d日') AS DATE) END,
             CASE WHEN regexp_full_match(s, '\d{2}年\d{1,2}月\d{1,2}日') THEN CAST(try_strptime('20' || s, '%Y年%m月%d日') AS DATE) END) AS sd,
    coalesce(CAST(try_strptime(e, '%Y/%m/%d') AS DATE),
             CASE WHEN length(e) = 8 THEN CAST(try_strptime(e, '%Y%m%d') AS DATE) END,
             CASE WHEN regexp_full_match(e, '\d{4}年\d{1,2}月\d{1,2}日') THEN CAST(try_strptime(e, '%Y年%m月%d日') AS DATE) END,
             CASE WHEN regexp_full_match(e, '\d{2}年\d{1,2}月\d{1,2}日') THEN CAST(try_strptime('20' || e, '%Y年%m月%d日') AS DATE) END) AS ed
  FROM f),
plans AS (SELECT * FROM parsed WHERE sd IS NOT NULL AND ed IS NOT NULL AND isfinite(cap) AND sd <= ed)
SELECT doc_id, row_pos, CAST(unnest(generate_series(sd, ed, INTERVAL 1 DAY)) AS DATE) AS dt, prod_factory,
       cap * 0.003 AS daily_loss
FROM plans
