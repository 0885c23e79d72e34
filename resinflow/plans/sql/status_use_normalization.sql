-- Normalised use and own-day grade of every status row (DuckDB).
WITH pe_rows AS (
  WITH a AS (
  SELECT doc_id, data_list, CAST(try_strptime(trim(replace(replace(upload_time, '[', ''), ']', '')),
                                     ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS published
  FROM pe_reports WHERE report_type = '国内PE装置动态汇总'),
el AS (SELECT doc_id, published, unnest(data_list) AS m, CAST(generate_subscripts(data_list, 1) AS INTEGER) AS row_pos FROM a),
ent AS (SELECT doc_id, published, row_pos, unnest(map_entries(m)) AS e, generate_subscripts(map_entries(m), 1) AS cpos FROM el),
cand AS (SELECT doc_id, published, row_pos, cpos, e.key AS header, e.value AS value FROM ent WHERE (contains(e.key, '月') AND contains(e.key, '日')) OR e.key = '装置动态'),
x AS (
  SELECT *,
         regexp_extract(header, '^\s*(\d{4})年(\d{1,2})月(\d{1,2})日\s*$', ['y', 'm', 'd']) AS f,
         regexp_extract(header, '^\s*(\d{1,2})月(\d{1,2})日\s*$', ['m', 'd']) AS s
  FROM cand),
c AS (
  SELECT *,
         CAST(try_strptime(f.y || '-' || f.m || '-' || f.d, '%Y-%m-%d') AS DATE) AS full_date,
         CAST(try_strptime(CAST(year(published) - 1 AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c0,
         CAST(try_strptime(CAST(year(published) AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c1,
         CAST(try_strptime(CAST(year(published) + 1 AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c2
  FROM x),
d AS (
  SELECT *, coalesce(abs(date_diff('day', published, c0)), 1 << 30) AS d0,
            coalesce(abs(date_diff('day', published, c1)), 1 << 30) AS d1,
            coalesce(abs(date_diff('day', published, c2)), 1 << 30) AS d2
  FROM c),
res AS (
  SELECT *, CASE WHEN f.y <> '' THEN full_date
                 WHEN s.m <> '' THEN CASE WHEN coalesce(c0, c1, c2) IS NULL THEN NULL
                                          WHEN d0 <= d1 AND d0 <= d2 THEN c0 WHEN d1 <= d2 THEN c1 ELSE c2 END
                 ELSE published END AS hdt
  FROM d),
own AS (
  SELECT doc_id, row_pos, value AS note,
         row_number() OVER (PARTITION BY doc_id, row_pos ORDER BY cpos) AS k
  FROM res WHERE header = '装置动态' OR hdt = published),
n AS (SELECT doc_id, row_pos, note FROM own WHERE k = 1),
s1 AS (
  SELECT *, CASE WHEN strpos(t0, '转') > 0 THEN substr(t0, strpos(t0, '转')) ELSE t0 END AS t1
  FROM (SELECT *, replace(note, '，', ',') AS t0 FROM n)),
s2 AS (SELECT *, (t1 IN ('0', '检修', '停车') OR contains(t1, '日停车') OR contains(t1, '日起停车检修') OR contains(t1, '起大修,计划检修至') OR regexp_matches(t1, ',计划检修[0-9]+天')) AS stopped, CASE WHEN strpos(t1, ',') > 0 THEN substr(t1, strpos(t1, ',') + 1) WHEN strpos(t1, '产') > 0 THEN substr(t1, strpos(t1, '产')) ELSE t1 END AS seg FROM s1),
s3 AS (
  SELECT *, CASE WHEN strpos(seg, '今日转') > 0 THEN substr(seg, strpos(seg, '今日转'))
                 WHEN strpos(seg, '后转') > 0 THEN substr(seg, strpos(seg, '后转')) ELSE seg END AS seg2
  FROM s2),
s4 AS (SELECT *, regexp_replace(seg2, '[^A-Za-z0-9-]', '', 'g') AS kept FROM s3)
  SELECT el.doc_id, el.row_pos, coalesce(el.m['用途'], '') AS u,
         coalesce(CASE WHEN s4.stopped THEN '' ELSE s4.kept END, '') AS g
  FROM el LEFT JOIN s4 USING (doc_id, row_pos)
  WHERE el.m['厂家名称'] IS NULL OR el.m['厂家名称'] <> '总计'),
pe_norm AS (SELECT 'PE' AS polymer, doc_id, row_pos, CASE WHEN u IN ('0', '停车', '开车中', '检修') THEN '' ELSE u END AS prod_standard, g AS prod_brand FROM pe_rows),
pp_rows AS (
  WITH a AS (
  SELECT doc_id, data_list, CAST(try_strptime(trim(replace(replace(pub_time, '[', ''), ']', '')),
                                     ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS published
  FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
el AS (SELECT doc_id, published, unnest(data_list) AS m, CAST(generate_subscripts(data_list, 1) AS INTEGER) AS row_pos FROM a),
ent AS (SELECT doc_id, published, row_pos, unnest(map_entries(m)) AS e, generate_subscripts(map_entries(m), 1) AS cpos FROM el),
cand AS (SELECT doc_id, published, row_pos, cpos, e.key AS header, e.value AS value FROM ent WHERE (contains(e.key, '月') AND contains(e.key, '日'))),
x AS (
  SELECT *,
         regexp_extract(header, '^\s*(\d{4})年(\d{1,2})月(\d{1,2})日\s*$', ['y', 'm', 'd']) AS f,
         regexp_extract(header, '^\s*(\d{1,2})月(\d{1,2})日\s*$', ['m', 'd']) AS s
  FROM cand),
c AS (
  SELECT *,
         CAST(try_strptime(f.y || '-' || f.m || '-' || f.d, '%Y-%m-%d') AS DATE) AS full_date,
         CAST(try_strptime(CAST(year(published) - 1 AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c0,
         CAST(try_strptime(CAST(year(published) AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c1,
         CAST(try_strptime(CAST(year(published) + 1 AS VARCHAR) || '-' || s.m || '-' || s.d, '%Y-%m-%d') AS DATE) AS c2
  FROM x),
d AS (
  SELECT *, coalesce(abs(date_diff('day', published, c0)), 1 << 30) AS d0,
            coalesce(abs(date_diff('day', published, c1)), 1 << 30) AS d1,
            coalesce(abs(date_diff('day', published, c2)), 1 << 30) AS d2
  FROM c),
res AS (
  SELECT *, CASE WHEN f.y <> '' THEN full_date
                 WHEN s.m <> '' THEN CASE WHEN coalesce(c0, c1, c2) IS NULL THEN NULL
                                          WHEN d0 <= d1 AND d0 <= d2 THEN c0 WHEN d1 <= d2 THEN c1 ELSE c2 END
                 ELSE published END AS hdt
  FROM d),
own AS (
  SELECT doc_id, row_pos, value AS note,
         row_number() OVER (PARTITION BY doc_id, row_pos ORDER BY cpos) AS k
  FROM res WHERE hdt = published),
n AS (SELECT doc_id, row_pos, note FROM own WHERE k = 1),
s1 AS (
  SELECT *, CASE WHEN strpos(t0, '转') > 0 THEN substr(t0, strpos(t0, '转')) ELSE t0 END AS t1
  FROM (SELECT *, replace(replace(note, '，', ','), '厂家PP装置计划', ',厂家PP装置计划') AS t0 FROM n)),
s2 AS (SELECT *, (t1 IN ('0', '检修', '停车') OR contains(t1, '日停车') OR regexp_matches(t1, '停车检修,计划.+天')) AS stopped, CASE WHEN strpos(t1, '产') = 0 THEN t1 WHEN strpos(t1, ',') BETWEEN 1 AND strpos(t1, '产') - 1 THEN '' WHEN strpos(substr(t1, strpos(t1, '产')), ',') > 0 THEN substr(substr(t1, strpos(t1, '产')), 1, strpos(substr(t1, strpos(t1, '产')), ',') - 1) ELSE substr(t1, strpos(t1, '产')) END AS seg FROM s1),
s3 AS (
  SELECT *, CASE WHEN strpos(seg, '今日转') > 0 THEN substr(seg, strpos(seg, '今日转'))
                 WHEN strpos(seg, '后转') > 0 THEN substr(seg, strpos(seg, '后转')) ELSE seg END AS seg2
  FROM s2),
s4 AS (SELECT *, regexp_replace(seg2, '[^A-Za-z0-9\-粉料]', '', 'g') AS kept FROM s3)
  SELECT el.doc_id, el.row_pos, coalesce(el.m['用途'], '') AS u,
         coalesce(CASE WHEN s4.stopped THEN '' ELSE CASE WHEN contains(s4.kept, '粉料') THEN '粉料' ELSE s4.kept END END, '') AS g
  FROM el LEFT JOIN s4 USING (doc_id, row_pos)
  WHERE el.m['石化名称'] IS NULL OR el.m['石化名称'] <> '总计'),
pp_norm AS (SELECT 'PP' AS polymer, doc_id, row_pos, CASE WHEN contains(u, '停车') THEN '停车' ELSE u END AS prod_standard, CASE WHEN contains(u, '停车') THEN '' ELSE g END AS prod_brand FROM pp_rows)
SELECT * FROM pe_norm UNION ALL SELECT * FROM pp_norm
