-- Grade in production named by each PP status note cell (DuckDB).
WITH a AS (SELECT doc_id, data_list FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
el AS (SELECT doc_id, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM a),
c AS (SELECT doc_id, row_pos, unnest(map_entries(m)) AS e FROM el),
n AS (
  SELECT doc_id, CAST(row_pos AS INTEGER) AS row_pos, e.key AS header, e.value AS note FROM c
  WHERE (contains(e.key, '月') AND contains(e.key, '日'))),
s1 AS (
  SELECT *, CASE WHEN strpos(t0, '转') > 0 THEN substr(t0, strpos(t0, '转')) ELSE t0 END AS t1
  FROM (SELECT *, replace(replace(note, '，', ','), '厂家PP装置计划', ',厂家PP装置计划') AS t0 FROM n)),
s2 AS (SELECT *, (t1 IN ('0', '检修', '停车') OR contains(t1, '日停车') OR regexp_matches(t1, '停车检修,计划.+天')) AS stopped, CASE WHEN strpos(t1, '产') = 0 THEN t1 WHEN strpos(t1, ',') BETWEEN 1 AND strpos(t1, '产') - 1 THEN '' WHEN strpos(substr(t1, strpos(t1, '产')), ',') > 0 THEN substr(substr(t1, strpos(t1, '产')), 1, strpos(substr(t1, strpos(t1, '产')), ',') - 1) ELSE substr(t1, strpos(t1, '产')) END AS seg FROM s1),
s3 AS (
  SELECT *, CASE WHEN strpos(seg, '今日转') > 0 THEN substr(seg, strpos(seg, '今日转'))
                 WHEN strpos(seg, '后转') > 0 THEN substr(seg, strpos(seg, '后转')) ELSE seg END AS seg2
  FROM s2),
s4 AS (SELECT *, regexp_replace(seg2, '[^A-Za-z0-9\-粉料]', '', 'g') AS kept FROM s3)
SELECT doc_id, row_pos, header, note, CASE WHEN stopped THEN '' ELSE CASE WHEN contains(kept, '粉料') THEN '粉料' ELSE kept END END AS grade FROM s4
