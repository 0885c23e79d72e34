-- Status report date headers resolved to calendar dates (DuckDB).
WITH a AS (
  SELECT 'PE' AS polymer, doc_id, data_list, upload_time AS t FROM pe_reports WHERE report_type = '国内PE装置动态汇总'
  UNION ALL
  SELECT 'PP', doc_id, data_list, pub_time FROM pp_reports WHERE report_type = 'PP装置动态汇总'),
p AS (
  SELECT polymer, doc_id, data_list,
         CAST(try_strptime(trim(replace(replace(t, '[', ''), ']', '')),
                           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS DATE) AS published
  FROM a),
el AS (SELECT polymer, doc_id, published, unnest(data_list) AS m FROM p),
h AS (
  SELECT DISTINCT polymer, doc_id, published, k AS header
  FROM (SELECT polymer, doc_id, published, unnest(map_keys(m)) AS k FROM el)
  WHERE contains(k, '月') AND contains(k, '日')),
x AS (
  SELECT *,
         regexp_extract(header, '^\s*(\d{4})年(\d{1,2})月(\d{1,2})日\s*$', ['y', 'm', 'd']) AS f,
         regexp_extract(header, '^\s*(\d{1,2})月(\d{1,2})日\s*$', ['m', 'd']) AS s
  FROM h),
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
  FROM c)
SELECT polymer, doc_id, header, published,
       CASE WHEN f.y <> '' THEN full_date
            WHEN s.m <> '' THEN CASE WHEN coalesce(c0, c1, c2) IS NULL THEN NULL
                                     WHEN d0 <= d1 AND d0 <= d2 THEN c0 WHEN d1 <= d2 THEN c1 ELSE c2 END
            ELSE published END AS dt
FROM d
