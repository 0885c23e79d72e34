-- MD5 business hashkey of every spot price row (DuckDB).
WITH b AS (
  SELECT DISTINCT ON (book_id, row_pos) * FROM spot_workbooks),
lastrow AS (SELECT book_id, max(row_pos) AS last_row FROM b GROUP BY book_id),
hdr AS (
  SELECT book_id, e.key AS letter, e.value AS label
  FROM (SELECT book_id, unnest(map_entries(cells)) AS e FROM b WHERE row_pos = 12)
  WHERE e.key NOT IN ('A', 'B') AND e.value IS NOT NULL),
rows AS (
  SELECT b.book_id, b.saved_at, b.row_pos, b.cells, trim(b.cells['B']) AS d
  FROM b JOIN lastrow l USING (book_id)
  WHERE b.row_pos > 12 AND b.row_pos <= l.last_row - 11),
dated AS (
  SELECT *, coalesce(CAST(try_strptime(d, '%Y-%m-%d') AS DATE), CAST(try_strptime(d, '%m/%d/%Y') AS DATE),
                     CASE WHEN regexp_full_match(d, '\d+(\.\d+)?')
                          THEN DATE '1970-01-01' + CAST(floor(CAST(d AS DOUBLE)) AS INTEGER) - 25569 END) AS dt
  FROM rows),
cells AS (
  SELECT book_id, saved_at, row_pos, dt, e.key AS letter, try_cast(trim(e.value) AS DOUBLE) AS v
  FROM (SELECT *, unnest(map_entries(cells)) AS e FROM dated WHERE dt IS NOT NULL)
  WHERE e.key NOT IN ('A', 'B')),
labelled AS (
  SELECT c.*, h.label FROM cells c JOIN hdr h USING (book_id, letter) WHERE isfinite(c.v)),
win AS (
  SELECT label AS icis_column_name, dt, v AS icis_price,
         row_number() OVER (PARTITION BY label, dt ORDER BY saved_at DESC, book_id DESC, row_pos DESC, letter) AS rk
  FROM labelled)
SELECT icis_column_name, dt,
       md5('(''' || replace(replace(icis_column_name, '\', '\\'), '''', '\''') || ''', '''
           || strftime(dt, '%Y%m%d') || ''')') AS hashkey
FROM win WHERE rk = 1
