-- Grade in production named by each PE status note cell (DuckDB).
WITH a AS (SELECT doc_id, data_list FROM pe_reports WHERE report_type = '国内PE装置动态汇总'),
el AS (SELECT doc_id, unnest(data_list) AS m, generate_subscripts(data_list, 1) AS row_pos FROM a),
c AS (SELECT doc_id, row_pos, unnest(map_entries(m)) AS e FROM el),
n AS (
  SELECT doc_id, CAST(row_pos AS INTEGER) AS row_pos, e.key AS header,
    coalesce(CASE WHEN starts_with(ltrim(e.value), '[') AND json_valid(e.value)
                  THEN array_to_string(from_json(e.value, '["VARCHAR"]'), ', ') ELSE e.value END, '') AS note
  FROM c
  WHERE (contains(e.key, '月') AND contains(e.key, '日')) OR e.key = '装置动态'),
s1 AS (
  SELECT *, CASE WHEN strpos(t0, '转') > 0 THEN substr(t0, strpos(t0, '转')) ELSE t0 END AS t1
  FROM (SELECT *, replace(note, '，', ',') AS t0 FROM n)),
s2 AS (SELECT *, (t1 IN ('0', '检修', '停车') OR contains(t1, '日停车') OR contains(t1, '日起停车检修') OR contains(t1, '起大修,计划检修至') OR regexp_matches(t1, ',计划检修[0-9]+天')) AS stopped, CASE WHEN strpos(t1, ',') > 0 THEN substr(t1, strpos(t1, ',') + 1) WHEN strpos(t1, '产') > 0 THEN substr(t1, strpos(t1, '产')) ELSE t1 END AS seg FROM s1),
s3 AS (
  SELECT *, CASE WHEN strpos(seg, '今日转') > 0 THEN substr(seg, strpos(seg, '今日转'))
                 WHEN strpos(seg, '后转') > 0 THEN substr(seg, strpos(seg, '后转')) ELSE seg END AS seg2
  FROM s2),
s4 AS (SELECT *, regexp_replace(seg2, '[^A-Za-z0-9-]', '', 'g') AS kept FROM s3)
SELECT doc_id, row_pos, header, note, CASE WHEN stopped THEN '' ELSE kept END AS grade FROM s4
